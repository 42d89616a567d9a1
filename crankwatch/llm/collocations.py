"""Collocation mining: find phrases whose parts rarely occur separately."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, make_valid_utf8

from crankwatch.llm.columns import sanitize_text
from crankwatch.llm.phrase_counts import count_phrases
from crankwatch.operators.frames import aggregate, top_n_per_group
from crankwatch.staging import StagingArea, stage

UNKNOWN_LANGUAGE = "und"

_PHRASE_KEY = ["lang", "phrase"]
_RANK_ORDER = ("score DESC", "a DESC", "phrase")

# Number of partial top-k lists merged at a time.
_FAN_IN = 16


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
    top: int = 2000,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return the ``top`` collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are split into segments on line breaks and ``.,;:!?``, then into words on spaces and tabs, with A-Z
    lowercased. A phrase of 2 to ``max_words`` words is a candidate if it occurs ``a >= min_count`` times within
    segments, including overlaps. For each two-way split of a phrase, ``l`` and ``r`` are the counts of the left and
    right parts, and the Dice coefficient is ``2a / (l + r)``. ``score`` is the minimum over all splits, in integer
    millionths, with ties going to the first split. ``n`` is the total word count for the language.

    A phrase is dropped if a longer phrase containing it has at least ``absorbed_percent`` percent of its count.
    Results are ranked by descending score, then descending count, then phrase in byte order.

    Null texts are treated as empty and null languages as ``und``. Duplicate rows are counted separately, texts are
    never truncated, and no other columns are read. Empty input and languages with no frequent phrases produce no rows.
    """
    if max_words < 2 or min_count < 1 or top < 1:
        raise ValueError("max_words must be at least 2, and min_count and top positive")
    language = coalesce(
        make_valid_utf8(col(lang).cast("string")), lit(UNKNOWN_LANGUAGE)
    )
    texts_df = docs.select(language.alias("lang"), sanitize_text(text).alias("text"))
    with StagingArea(docs.sparkSession) as staging:
        counts_df = count_phrases(texts_df, max_words, min_count, staging)
        phrases_df = counts_df.selectExpr(
            *_PHRASE_KEY, "count AS a", "split(phrase, ' ') AS words"
        ).filter("size(words) > 1")
        scored_df = _score_phrases(
            _drop_subsumed_phrases(phrases_df, absorbed_percent), counts_df, staging
        )
        totals_df = counts_df.filter("phrase = ''").selectExpr("lang", "count AS n")
        ranked_df = _get_top_k_per_language(scored_df, top, counts_df.count()).join(
            totals_df, "lang"
        )
        return stage(
            ranked_df.selectExpr(
                "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
            )
        )


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS decimal(20, 0))"


def _drop_subsumed_phrases(phrases_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Checking one-word extensions is enough, as they have the highest counts."""
    subphrases_expr = (
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    subphrases_df = phrases_df.filter("size(words) > 2").selectExpr(
        "lang", "a", f"explode({subphrases_expr}) AS part"
    )
    extension_counts_df = aggregate(
        subphrases_df, ["lang", "array_join(part, ' ') AS phrase"], "max(a) AS longer"
    )
    is_subsumed = f"100 * {_cast_to_decimal('longer')} >= {threshold_percent:d} * {_cast_to_decimal('a')}"
    return (
        phrases_df.join(extension_counts_df, _PHRASE_KEY, "left")
        .filter(f"({is_subsumed}) IS NOT TRUE")
        .drop("longer")
    )


def _score_phrases(
    phrases_df: DataFrame, counts_df: DataFrame, staging: StagingArea
) -> DataFrame:
    """Score each phrase by its minimum Dice coefficient over all splits.

    Common words skew the join key. Both sides of the join are staged so that Spark can split skewed partitions.
    """
    splits_df = phrases_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    )
    parts_expr = "array(slice(words, 1, cut), slice(words, cut + 1, size(words)))"
    parts_df = splits_df.selectExpr(
        *_PHRASE_KEY, "a", "cut", f"posexplode({parts_expr}) AS (side, part)"
    )
    parts_df = staging.stage(parts_df.withColumn("part", array_join("part", " ")))
    joined_df = parts_df.join(
        counts_df.withColumnRenamed("phrase", "part"), ["lang", "part"]
    ).repartition(*_PHRASE_KEY)
    split_counts_df = aggregate(
        joined_df,
        [*_PHRASE_KEY, "a", "cut"],
        "min_by(count, side) AS l",
        "max_by(count, side) AS r",
    )
    score_expr = f"(2000000 * {_cast_to_decimal('a')}) DIV ({_cast_to_decimal('l')} + r) AS score"
    min_scores_df = aggregate(
        split_counts_df,
        [*_PHRASE_KEY, "a"],
        f"min(struct({score_expr}, cut, l, r)) AS weakest",
    )
    return min_scores_df.select(*_PHRASE_KEY, "a", "weakest.*")


def _get_top_k_per_language(df: DataFrame, top: int, max_rows: int) -> DataFrame:
    """Select the top phrases per hash bucket and merge in rounds, so no task ranks more than ``_FAN_IN`` lists."""
    n_buckets = math.ceil(max_rows / top)
    while n_buckets > _FAN_IN:
        n_buckets = math.ceil(n_buckets / _FAN_IN)
        df = top_n_per_group(
            df, ["lang", f"pmod(xxhash64(phrase), {n_buckets})"], _RANK_ORDER, top
        ).drop("place")
    return top_n_per_group(df, ["lang"], _RANK_ORDER, top)
