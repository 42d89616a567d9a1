"""Tests for shuffle volume when building hourly patterns per engine."""

import random

from crankwatch.models.sequences import build_hourly_patterns
from tests.compare import count_shuffled_rows
from tests.fleet import make_df, make_noisy_values, reading


def test_slot_and_minute_aggregations_share_one_shuffle(spark):
    rng = random.Random(1)
    rows = [
        reading(i, fault_injected=i in (61, 62), **make_noisy_values(rng, rng.random()))
        for i in range(1200)
    ]
    patterns_df = build_hourly_patterns(make_df(spark, rows + rows[:100]))
    assert sum(count_shuffled_rows(patterns_df)) < 1.1 * len(rows)
    counts = patterns_df.orderBy("hour_start").select("readings", "faults").collect()
    assert counts == [(60, 0), (60, 2), *[(60, 0)] * 18]
