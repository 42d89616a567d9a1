"""Tests for low-latency streaming alarms: output, timing, restart recovery and state bounded by the open windows."""

import os
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest

from crankwatch.plans.catalog import QUERIES, load_expected_sql
from crankwatch.sources.tables import stream_readings
from crankwatch.streaming.paging import AlarmOutbox, LiveAlarm, WatermarkAlarm
from tests import fleet
from tests.compare import assert_same_rows, run_sql, to_pandas
from tests.feeds import append_table_file, delete_last_commit, minutes_since_start
from tests.fleet import FAULT_VALUES, START, at, reading

ALARM_JOBS = {"stream_alarm_outbox": AlarmOutbox, "stream_live_alarm": LiveAlarm}
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@contextmanager
def running(
    job: WatermarkAlarm, folder: Path
) -> Iterator[Callable[[list[dict]], tuple[pd.DataFrame, int]]]:
    """Start the job on an empty source and yield a function that processes a batch of readings.

    The function returns the notifications emitted so far and the number of rows in the state store.
    """
    data_dir = fleet.write_tables(folder, {})
    query = job.start(stream_readings(job.spark, data_dir), every="50 milliseconds")

    def process_batch(rows: list[dict]) -> tuple[pd.DataFrame, int]:
        append_table_file(data_dir, "engine_readings", str(time.monotonic_ns()), rows)
        # Wait twice: the first call may return after a directory listing that began before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
        return to_pandas(job.result()), sum(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )

    try:
        yield process_batch
    finally:
        query.stop()


def test_live_alarm_waits_for_watermark_and_never_updates_output(spark, tmp_path):
    batches = (
        [reading(0, **FAULT_VALUES), reading(14)],
        [reading(1), reading(16)],
        [reading(2)],
    )
    with running(
        LiveAlarm(spark, str(tmp_path / "output")), tmp_path / "data"
    ) as process_batch:
        assert [list(process_batch(rows)[0].avg_health_score) for rows in batches] == [
            [],
            [51.0],
            [51.0],
        ]


def test_window_deadline_is_inclusive_and_duplicates_count_once(spark, tmp_path):
    job = AlarmOutbox(spark, str(tmp_path / "output"))
    deadline_row = reading(2, received_at=at(6), **FAULT_VALUES)
    with running(job, tmp_path / "data") as process_batch:
        assert process_batch([reading(1), deadline_row, reading(9, 60, ts=None)])[
            0
        ].empty
        notifications, _ = process_batch(
            [
                deadline_row,
                {**deadline_row, "reading_id": 3},
                reading(4, received_at=at(6) + ONE_MICROSECOND),
            ]
        )
    assert notifications[["new_state", "readings"]].values.tolist() == [["ALARM", 3]]
    assert sorted(job.set_aside.read().select("reading_id", "reason").collect()) == [
        (4, "too_late"),
        (9, "no_time"),
    ]


def test_future_timestamp_does_not_close_windows_of_other_engines(spark, tmp_path):
    job = LiveAlarm(spark, str(tmp_path / "output"))
    rejected_rows = [
        reading(901, 3, received_at=at(66)),
        reading(902, 66, ts=None),
        reading(903, 4),
        reading(3, **FAULT_VALUES),
    ]
    with running(job, tmp_path / "data") as process_batch:
        assert process_batch([reading(900, 120, engine_id="B", received_at=START)])[
            0
        ].empty
        assert (
            len(
                process_batch(
                    [reading(minute, **FAULT_VALUES) for minute in range(55)]
                )[0]
            )
            == 8
        )
        for _ in range(2):
            windows, _ = process_batch(
                [
                    reading(66, engine_id="B"),
                    reading(53, **FAULT_VALUES),
                    *rejected_rows,
                ]
            )
            assert sorted(minutes_since_start(windows.window_start)) == list(
                range(0, 55, 5)
            ) and set(windows.readings) == {5}
    expected_late = [(reading_id, "too_late") for reading_id in (3, 53, 901, 903)]
    quarantined_df = job.set_aside.read().select("reading_id", "reason")
    assert sorted(quarantined_df.collect()) == sorted(
        [(900, "clock_ahead"), (902, "no_time"), *expected_late]
    )


@pytest.mark.parametrize("name", ALARM_JOBS)
def test_notifications_are_append_only_across_incremental_runs(
    name, spark, awkward_dir, tmp_path, alongside
):
    rows = sorted(
        fleet.make_edge_case_tables()["engine_readings"],
        key=lambda row: row["received_at"],
    )
    batch_size = len(rows) // 4 + 1

    def run(name: str) -> None:
        data_dir = fleet.write_tables(tmp_path / name / "data", {})
        output_dir = tmp_path / name / "output"
        emitted = set()
        for i in range(4):
            append_table_file(
                data_dir,
                "engine_readings",
                str(i),
                rows[i * batch_size : (i + 1) * batch_size] + rows[:20],
            )
            notifications = to_pandas(QUERIES[name](spark, data_dir, str(output_dir)))
            assert (
                emitted <= (emitted := set(notifications.itertuples(index=False)))
                and emitted
            )
            if i == 1:
                delete_last_commit(output_dir)
        assert_same_rows(notifications, run_sql(awkward_dir, load_expected_sql()[name]))

    alongside(run)


@pytest.mark.parametrize("name", ALARM_JOBS)
def test_out_of_order_file_backlog_matches_single_file_result(
    name, spark, awkward_dir, tmp_path, alongside
):
    def run(name: str) -> None:
        rows = fleet.make_edge_case_tables()["engine_readings"]
        backlog_dir = fleet.write_tables(tmp_path / name, {})
        for i, mtime in enumerate(
            random.Random(1).sample(range(10**9, 2 * 10**9), 1500)
        ):
            os.utime(
                append_table_file(
                    backlog_dir, "engine_readings", str(i), rows[i::1500]
                ),
                (mtime, mtime),
            )
        single_file_job, backlog_job = (
            ALARM_JOBS[name](spark, f"{tmp_path}/{name}/{subdir}")
            for subdir in ("one", "many")
        )
        expected = single_file_job.catch_up(stream_readings(spark, awkward_dir))
        assert_same_rows(
            backlog_job.catch_up(stream_readings(spark, backlog_dir)), expected
        )
        assert_same_rows(
            *(
                job.set_aside.read().select("reading_id", "reason")
                for job in (backlog_job, single_file_job)
            )
        )

    alongside(run)


@pytest.mark.parametrize("name", ALARM_JOBS)
def test_state_size_stays_constant_as_history_grows(name, spark, tmp_path, alongside):
    def make_readings(start_hour: int, end_hour: int) -> list[dict]:
        """Build readings for a different engine each hour, with 20 minutes of faults followed by recovery."""
        return [
            reading(
                minute,
                engine_id=f"E{minute // 60}",
                **(FAULT_VALUES if minute % 60 < 20 else {}),
            )
            for minute in range(60 * start_hour, 60 * end_hour)
        ]

    def run(name: str) -> None:
        with running(
            ALARM_JOBS[name](spark, f"{tmp_path}/{name}/output"),
            tmp_path / name / "data",
        ) as process_batch:
            (initial, initial_state_rows), (final, final_state_rows) = process_batch(
                make_readings(0, 3)
            ), process_batch(make_readings(3, 30))
        assert len(final) == 10 * len(initial) > 0
        assert 0 < final_state_rows == initial_state_rows <= 18

    alongside(run)


def test_streaming_command_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = fleet.write_tables(tmp_path / "data", {})
    output_dir = str(tmp_path / "output")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            QUERIES["stream_live_alarm"],
            spark,
            data_dir,
            output_dir,
            every="50 milliseconds",
        )
        try:
            for count in (1, 2):
                fault_and_watermark_rows = [
                    reading(20 * count, **FAULT_VALUES),
                    reading(20 * count + 16),
                ]
                append_table_file(
                    data_dir, "engine_readings", str(count), fault_and_watermark_rows
                )
                deadline = time.monotonic() + 120
                while LiveAlarm(spark, output_dir).result().count() < count:
                    assert future.running() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().count() == 2
