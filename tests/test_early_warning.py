"""Test how early-warning examples are partitioned across tasks."""

import random

import pytest

from crankwatch.models.early_warning import (
    SYMPTOM_DIRECTIONS,
    LoadRegression,
    build_warning_examples,
)
from crankwatch.settings import ROWS_PER_TASK
from crankwatch.sources.tables import read_readings
from tests.compare import assert_same_rows, count_shuffled_rows
from tests.fleet import make_noisy_values, reading, write_tables

MINUTES_PER_DAY = 24 * 60
LOAD_LINES = [LoadRegression(sensor, 0.0, 0.5, 0.4) for sensor in SYMPTOM_DIRECTIONS]


@pytest.fixture(scope="module")
def days_dir(tmp_path_factory) -> str:
    """Write readings spanning midnight for two engines. One logs less often and resumes after a multi-day gap."""
    rng = random.Random(1)
    engine_minutes = [("A", minute) for minute in range(2 * MINUTES_PER_DAY)]
    engine_minutes += [
        ("B", minute)
        for minute in (
            *range(MINUTES_PER_DAY - 300, MINUTES_PER_DAY + 300, 3),
            *range(4 * MINUTES_PER_DAY - 3, 4 * MINUTES_PER_DAY + 90, 3),
        )
    ]
    rows = [
        reading(
            i,
            minute,
            engine_id=engine_id,
            fault_injected=rng.random() < 0.2,
            **make_noisy_values(rng, rng.random())
        )
        for i, (engine_id, minute) in enumerate(engine_minutes)
    ]
    return write_tables(
        tmp_path_factory.mktemp("days"), {"engine_readings": rows + rows[::7]}
    )


def test_readings_are_shuffled_once(spark, days_dir):
    readings_df = read_readings(spark, days_dir)
    assert (
        sum(count_shuffled_rows(build_warning_examples(readings_df, LOAD_LINES)))
        < 1.1 * readings_df.count()
    )


@pytest.mark.parametrize("rows_per_task", [1000, 50])
def test_examples_are_unchanged_when_daily_rows_exceed_task_limit(
    spark, days_dir, rows_per_task
):
    small_task_session = spark.newSession()
    small_task_session.conf.set(ROWS_PER_TASK, rows_per_task)
    assert_same_rows(
        *(
            build_warning_examples(read_readings(session, days_dir), LOAD_LINES)
            for session in (small_task_session, spark)
        )
    )
