"""Tests for merging corrected readings: shuffle counts and timestamps with more versions than fit in one task."""

from crankwatch.jobs.history import CurrentReadings
from tests.fleet import at, make_df, reading


def test_merge_shuffles_readings_once(sharding_spark, tmp_path, shuffles_per_write):
    current = CurrentReadings(sharding_spark, str(tmp_path))
    current.merge(
        make_df(
            sharding_spark,
            [reading(1), reading(1), reading(2), reading(3, engine_id="B")],
        )
    )
    current.merge(
        make_df(sharding_spark, [reading(1), reading(0, 2, received_at=at(9))])
    )
    assert sorted(current.read().select("reading_id", "versions").collect()) == [
        (0, 2),
        (1, 1),
        (3, 1),
    ]
    assert shuffles_per_write == [1, 1]


def test_merge_counts_all_versions_of_skewed_timestamp(cramped_spark, tmp_path):
    rows = [reading(i, 0, received_at=at(i % 100)) for i in range(300)]
    current = CurrentReadings(cramped_spark, str(tmp_path))
    for batch in (rows[:200], [*rows[100:], reading(400)]):
        current.merge(make_df(cramped_spark, batch))
    assert sorted(current.read().select("reading_id", "versions").collect()) == [
        (299, 300),
        (400, 1),
    ]
