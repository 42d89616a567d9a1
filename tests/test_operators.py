"""Test that operators return correct results on skewed data and split hot keys across tasks."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from crankwatch.functions.clock import MINUTE
from crankwatch.operators import slices
from crankwatch.operators.cusum import detect_cusum_signals
from crankwatch.operators.frames import create_local_df
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.quantiles import find_row_at_percentile
from crankwatch.operators.running import with_ewma
from crankwatch.operators.slices import SLICE, with_slices
from crankwatch.operators.trailing import with_trailing_moments
from crankwatch.settings import (
    BROADCAST_BYTES,
    ENGINE_KEYS,
    READING_ORDER,
    ROWS_PER_TASK,
)
from tests.brute_force import cusum
from tests.compare import assert_same_rows, get_physical_plan, to_pandas
from tests.fleet import at


@pytest.fixture(scope="module")
def crowded(spark):
    """Return 30,000 readings for one engine and day, half at the same timestamp, with a target of 1,000 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "1000")
    return session.range(30_000).selectExpr(
        "if(id < 0, 'COLD', 'HOT') AS engine_id",
        "timestamp_seconds(if(id % 2 = 0, 9000, id)) AS ts",
        "id AS reading_id",
    )


def test_splits_skewed_day_into_balanced_ordered_slices(crowded):
    sliced_pdf = to_pandas(with_slices(crowded, ENGINE_KEYS)).sort_values(
        list(READING_ORDER)
    )
    assert len(sliced_pdf) == 30_000
    assert sliced_pdf[SLICE].is_monotonic_increasing
    assert sliced_pdf[SLICE].value_counts().max() < 2500


def test_heavily_duplicated_rows_are_deduplicated_before_slice_shuffle(crowded):
    duplicated_df = crowded.union(
        crowded.selectExpr("engine_id", "timestamp_seconds(1)", "1L")
    )
    for df, expected_shuffles in ((crowded, 1), (duplicated_df, 2)):
        sliced_df = with_slices(df, ENGINE_KEYS)
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*reading_id", get_physical_plan(sliced_df)
                )
            )
            == expected_shuffles
        )
        assert sliced_df.count() == 30_000


def test_slice_size_grows_to_respect_max_cuts(crowded, monkeypatch):
    monkeypatch.setattr(slices, "MAX_CUTS", 5)
    sliced_pdf = to_pandas(with_slices(crowded, ENGINE_KEYS)).sort_values(
        list(READING_ORDER)
    )
    assert sliced_pdf[SLICE].is_monotonic_increasing
    assert 3 <= sliced_pdf[SLICE].nunique() <= 6


@pytest.mark.parametrize(
    "limit, is_broadcast, n_slices",
    [
        (100_000, True, range(24, 38)),
        (1300, True, range(7, 14)),
        (500, False, range(24, 38)),
    ],
)
def test_slice_boundaries_are_broadcast_only_within_size_limit(
    spark, limit, is_broadcast, n_slices
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "100")
    session.conf.set(BROADCAST_BYTES, str(limit))
    df = session.range(3000).selectExpr(
        "if(id < 0, 'COLD', 'HOT') AS engine_id",
        "timestamp_seconds(id) AS ts",
        "id AS reading_id",
    )
    sliced_df = with_slices(df, ENGINE_KEYS)
    assert ("Broadcast" in get_physical_plan(sliced_df)) == is_broadcast
    slice_ids = to_pandas(sliced_df).sort_values("reading_id")[SLICE]
    assert len(slice_ids) == 3000 and slice_ids.is_monotonic_increasing
    assert slice_ids.nunique() in n_slices


def test_thousands_of_boundaries_in_one_bucket_keep_plan_small_and_results_correct(
    spark,
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "2")
    df = session.range(20_000).selectExpr(
        "id < 0 AS k", "timestamp_millis(id) AS ts", "double(id) AS x"
    )
    windowed_df = with_trailing_moments(df, ["k"], ["x"], MINUTE)
    assert len(get_physical_plan(windowed_df)) < 50_000
    result = to_pandas(windowed_df)
    assert len(result) == 20_000
    np.testing.assert_allclose(result.x_mean, result.x / 2)
    assert [
        find_row_at_percentile(df, ["x"], "int(x < 0)", percentile)
        for percentile in (0, 3)
    ] == [None, (599,)]


def test_lookup_supports_self_join_with_aqe_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.sql("SELECT bigint(NULL) AS k WHERE false").union(
        session.range(3).selectExpr("id AS k")
    )
    assert (
        Lookup(df.groupBy("k").count(), ["k"]).join(df.distinct(), "left").count() == 3
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, cramped_spark):
    for session, is_broadcast in ((spark, True), (cramped_spark, False)):
        joined_df = Lookup(
            session.range(3).selectExpr("id", "string(id) AS name"), ["id"]
        ).join(session.range(9))
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 3


def test_cusum_carries_state_across_arbitrary_slice_boundaries(spark):
    rng = random.Random(3)
    length = 600
    series = {
        "noise": [rng.gauss(0, 2.5) for _ in range(length)],
        "drift": [rng.gauss(-1.4, 1) for _ in range(length)],
        "stuck": [1.125] * length,
        "on_the_limit": [rng.choice([3.0, 3.0, 0.0, -6.0]) for _ in range(length)],
        "patchy": [
            rng.choice([np.nan, np.nan, 2.7, 1e15]) if i // 50 % 2 else np.nan
            for i in range(length)
        ],
    }
    slice_ids = np.cumsum([rng.random() < 0.08 for _ in range(length)]).tolist()
    rows = [
        ("A", slice_ids[i], at(i), i, *(z[i] for z in series.values()))
        for i in range(length)
    ]
    fields = ", ".join(f"{name} double" for name in series)
    sliced_df = create_local_df(
        spark,
        rows,
        f"engine_id string, {SLICE} bigint, ts timestamp, reading_id bigint, {fields}",
    )

    columns = ["sensor", "reading_id", "direction", "shift_sum"]
    expected = pd.DataFrame(
        [(name, *signal) for name, z in series.items() for signal in cusum(z)],
        columns=columns,
    )
    assert set(expected.sensor) == set(series)
    assert_same_rows(
        detect_cusum_signals(sliced_df, ENGINE_KEYS, list(series), 1.0, 10.0).select(
            *columns
        ),
        expected,
    )


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_ewma_matches_pandas_across_multiple_blocks(spark, alpha):
    df = spark.range(8000).selectExpr(
        "'A' AS engine_id",
        "timestamp_seconds(id * 60) AS ts",
        "id AS reading_id",
        "double(id * 37 % 101) AS x",
    )
    result = to_pandas(
        with_ewma(with_slices(df, ENGINE_KEYS), ENGINE_KEYS, READING_ORDER, "x", alpha)
    ).sort_values("ts")
    assert len(result) == 8000
    np.testing.assert_allclose(
        result.smoothed, result.x.ewm(alpha=alpha, adjust=False).mean(), atol=1e-11
    )


def test_outlier_does_not_affect_trailing_moments_after_leaving_window(spark):
    values = [("A", at(minute), 1e18 if minute == 3 else 4.21) for minute in range(30)]
    df = create_local_df(spark, values, "k string, ts timestamp, x double")
    rows_after_outlier = (
        with_trailing_moments(df, ["k"], ["x"], 10 * MINUTE)
        .orderBy("ts")
        .collect()[13:]
    )
    assert {
        (row.x_count, row.x_mean, row.x_variance) for row in rows_after_outlier
    } == {(10, 4.21, 0.0)}
