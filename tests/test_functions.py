"""Test the SQL expression builders against Python's arithmetic, datetime handling and URL decoding."""

import math
import statistics
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crankwatch.functions import clock, numeric, text
from crankwatch.functions.moments import Moments, sample_std
from crankwatch.operators.frames import create_local_df

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate_expr(spark, expression: str, schema: str, rows) -> list:
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).selectExpr(expression).collect()
    ]


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [(1.5,), (-1e308,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    assert evaluate_expr(spark, numeric.finite_or_null("x"), "x double", values) == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_exact_ratio_rounds_half_to_even(spark):
    pairs = [
        (num, denom)
        for num in (*range(60), 10**15 + 1)
        for denom in (1, 3, 4, 8, 20, 40)
    ]
    expected = [float(round(Fraction(*pair), 1)) for pair in pairs]
    ratios = evaluate_expr(
        spark, numeric.exact_ratio("a", "b", 1), "a bigint, b bigint", [*pairs, (1, 0)]
    )
    assert ratios == [*expected, None]


def test_rounding_with_tolerance_treats_near_ties_as_ties(spark):
    values = [
        (0.0025 + 5e-10,),
        (0.0025 + 5e-9,),
        (0.0035 - 5e-10,),
        (-0.0025 - 5e-10,),
    ]
    assert evaluate_expr(
        spark, numeric.round_half_even_with_tolerance("x", 3), "x double", values
    ) == [0.002, 0.003, 0.004, -0.002]


def test_date_functions_use_utc_across_dst_and_before_epoch(spark):
    timestamps = [
        datetime(2026, 11, 1, tzinfo=UTC)
        + timedelta(minutes=25 * step, microseconds=-1)
        for step in range(20)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC))
    expression = f"struct({clock.utc_date('ts')}, {clock.format_utc('ts')})"
    expected = [(ts.date(), f"{ts:%Y-%m-%d %H:%M:%S}") for ts in timestamps]
    assert evaluate_expr(spark, expression, "ts timestamp", zip(timestamps)) == expected


def test_to_micros_requires_positive_duration():
    with pytest.raises(ValueError, match="positive"):
        clock.to_micros(timedelta(0))


KEY_PIECES = st.sampled_from(
    [*"%+aé25F", "%25", "%C3", "%A9", "%ed", "%A0", "%80", "%F0", "%9F"]
)


@few_examples
@given(
    keys=st.lists(
        st.lists(KEY_PIECES, min_size=1, max_size=8).map("".join),
        min_size=150,
        max_size=150,
    )
)
def test_url_decode_key_matches_unquote_plus(spark, keys):
    keys = [*keys, "%ED%A0%80", "%F0%9F%98%80", "%E2%82", "%-1", ""]
    assert evaluate_expr(
        spark, text.url_decode_key("key"), "key string", zip(keys)
    ) == list(map(unquote_plus, keys))


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.master}", "line\nbreak", "\\u0041"]
)
def test_string_literal_escapes_special_characters(spark, value):
    assert spark.range(1).selectExpr(text.string_literal(value)).first()[0] == value


@few_examples
@given(
    left=st.lists(st.floats(-1e3, 1e3), max_size=9),
    right=st.lists(st.floats(-1e3, 1e3), min_size=2, max_size=9),
)
def test_merged_moments_match_statistics_of_combined_values(spark, left, right):
    df = create_local_df(
        spark,
        [*((x, None) for x in left), *((None, y) for y in right)],
        "x double, y double",
    )
    merged = Moments.of("x").merge(Moments.of("y"))
    values = left + right
    expected = (len(values), statistics.fmean(values), statistics.stdev(values))
    assert tuple(
        df.selectExpr(merged.size, merged.mean, merged.std).first()
    ) == pytest.approx(expected, abs=1e-9)


def test_sample_std_is_zero_for_equal_values_across_partitions(spark):
    df = spark.range(0, 30_011, numPartitions=7).selectExpr(
        "(id % 997) / 100 + 70 AS x"
    )
    std_df = spark.sql(
        f"SELECT {sample_std('x')} AS std FROM {{rows}} GROUP BY x", rows=df
    )
    assert {row.std for row in std_df.collect()} == {0.0}
