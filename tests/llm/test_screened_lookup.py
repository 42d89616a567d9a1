"""Tests that a Bloom-filtered join matches a regular join and shuffles only candidate rows."""

from collections import Counter

import pytest

from crankwatch.llm.screened_lookup import BloomFilteredLookup
from crankwatch.settings import get_broadcast_threshold_bytes


def make_every_tenth_id_lookup(spark, n_keys: int) -> BloomFilteredLookup:
    return BloomFilteredLookup(spark.range(0, 10 * n_keys, 10), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_regular_join_with_nulls_duplicates_and_clashing_columns(
    screening_spark, alongside, how
):
    def check(how):
        lookup_df = screening_spark.range(600).selectExpr(
            "nullif(id % 500 * 3, 9) AS key", "id AS fact"
        )
        probe_df = screening_spark.range(3000).selectExpr(
            "id AS block", "int(nullif(id % 2000, 6)) AS key", "'' AS bitmap"
        )
        lookup = BloomFilteredLookup(lookup_df, ["key"])
        assert not lookup.is_broadcast and lookup.screen
        assert Counter(lookup.join(probe_df, how).collect()) == Counter(
            probe_df.join(lookup_df, "key", how).collect()
        )

    alongside(check)


@pytest.mark.parametrize("n_keys, false_share", [(2000, 0.01), (20_000, 0.3)])
def test_bloom_filter_fits_broadcast_threshold_without_false_negatives(
    screening_spark, alongside, n_keys, false_share
):
    def check(n_keys, false_share):
        lookup = make_every_tenth_id_lookup(screening_spark, n_keys)
        candidates_df, _ = lookup.split(screening_spark.range(10 * n_keys))
        true_positives, false_positives = candidates_df.selectExpr(
            "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
        ).first()
        assert true_positives == n_keys and false_positives < false_share * 9 * n_keys
        assert lookup.screen.bitmaps.selectExpr("sum(length(bitmap))").first()[
            0
        ] <= get_broadcast_threshold_bytes(screening_spark)

    alongside(check)


def test_falls_back_to_regular_join_with_too_many_keys_for_bloom_filter(
    screening_spark,
):
    lookup = make_every_tenth_id_lookup(screening_spark, 100_000)
    assert lookup.screen is None
    assert lookup.join(screening_spark.range(1000), "left_anti").count() == 900
