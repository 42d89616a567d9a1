"""Test dropout interpolation across time bucket boundaries and its shuffle volume."""

from datetime import timedelta

import pytest

from crankwatch.analysis.dropouts import interpolate_dropouts
from tests.compare import count_shuffled_rows
from tests.fleet import make_df, reading

MINUTES_PER_DAY = 24 * 60


def test_interpolation_shuffles_readings_once_and_fills_all_gaps_in_large_bucket(spark):
    rows = [
        reading(i, i / 10, rpm=None if i % 5 in (1, 2) else float(i))
        for i in range(6000)
    ]
    interpolated_df = interpolate_dropouts(make_df(spark, rows))
    assert sum(count_shuffled_rows(interpolated_df)) < 1.1 * len(rows)
    assert [row.rpm for row in sorted(interpolated_df.collect())] == pytest.approx(
        range(len(rows))
    )


@pytest.mark.parametrize(
    ("minutes", "longest_gap", "expected"),
    [
        ((MINUTES_PER_DAY - 30, MINUTES_PER_DAY - 15, MINUTES_PER_DAY), 30, 15.0),
        ((MINUTES_PER_DAY - 1, MINUTES_PER_DAY + 28, MINUTES_PER_DAY + 29), 30, 29.0),
        ((MINUTES_PER_DAY - 31, MINUTES_PER_DAY - 15, MINUTES_PER_DAY), 30, None),
        (
            (MINUTES_PER_DAY / 2, 1.5 * MINUTES_PER_DAY, 3.5 * MINUTES_PER_DAY),
            3 * MINUTES_PER_DAY,
            10.0,
        ),
    ],
)
def test_gaps_are_interpolated_across_midnight(spark, minutes, longest_gap, expected):
    rows = [
        reading(i, minute, rpm=rpm)
        for i, (minute, rpm) in enumerate(zip(minutes, (0.0, None, 30.0)))
    ]
    interpolated_df = interpolate_dropouts(
        make_df(spark, rows), timedelta(minutes=longest_gap)
    )
    assert [row.rpm for row in sorted(interpolated_df.collect())] == [0, expected, 30]
