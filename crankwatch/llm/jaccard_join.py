"""Near-duplicate detection using the connected components of an exact Jaccard join on word shingles.

Documents are deduplicated by shingle set, and sets that provably have no match are pruned. The rest are joined
through a token-group matrix. Exact duplicates are never expanded into pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from crankwatch.llm.columns import sanitize_text
from crankwatch.llm.components import find_connected_components
from crankwatch.llm.screened_lookup import BloomFilteredLookup
from crankwatch.llm.shingles import (
    SET_KEY_COLUMNS,
    summarize_shingle_set,
    count_exclusive_shingles,
)
from crankwatch.llm.token_group_matrix import find_spanning_edges
from crankwatch.operators.frames import aggregate
from crankwatch.staging import StagingArea, stage


def find_near_duplicate_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer ``key``, ``n_shingles`` and ``component_id`` (its component's smallest key).

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``threshold``. The
    comparison uses integer arithmetic so that pairs exactly at the threshold match. A text that is null or has no
    words has an empty set and no links. Rows with a null key are excluded from matching and get a null component.
    Rows with the same key share a component, and each is matched on its own text. Texts are never truncated, empty
    input yields empty output, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive and threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    is_eligible = "doc_id IS NOT NULL AND n_shingles > 0"

    def summarize_texts(df: DataFrame, **options) -> DataFrame:
        with_set = df.select(
            "doc_id",
            summarize_shingle_set(col("text"), shingle_words, **options).alias("set"),
        )
        return with_set.select("doc_id", "set.*")

    with StagingArea(docs.sparkSession) as staging:
        summaries = staging.stage(summarize_texts(texts))
        distinct_sets = aggregate(
            summaries.filter(is_eligible),
            [*SET_KEY_COLUMNS, "n_shingles"],
            "min(doc_id) AS first_id",
        )

        total_shingles = summaries.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
        set_stats = distinct_sets.join(
            count_exclusive_shingles(
                texts, shingle_words, min_similarity, total_shingles
            ),
            "set_key",
            "left",
        )
        candidates = set_stats.filter(
            f"{min_similarity.denominator} * (n_shingles - coalesce(n_private, 0)) >= {min_similarity.numerator} * n_shingles"
        )
        candidate_texts = BloomFilteredLookup(
            candidates.selectExpr("first_id AS doc_id"), ["doc_id"]
        ).join(texts, "left_semi")
        shingle_sets = staging.stage(
            summarize_texts(candidate_texts, with_shingles=True).withColumn(
                "node", monotonically_increasing_id()
            )
        )

        roots = find_connected_components(
            find_spanning_edges(shingle_sets, min_similarity, staging), staging
        ).toDF("first_id", "root")
        set_roots = distinct_sets.join(roots, "first_id", "left").selectExpr(
            *SET_KEY_COLUMNS, "coalesce(root, first_id) AS root"
        )
        components = summaries.join(set_roots, SET_KEY_COLUMNS, "left").select(
            col("doc_id").alias(key),
            "n_shingles",
            expr(f"if({is_eligible}, root, doc_id) AS component_id"),
        )
        return stage(components)


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **similarity_options
) -> DataFrame:
    """Return the documents with the smallest key in each component, preserving all columns.

    Rows with a null key or no words are kept, as are all rows that share a retained key.
    ``similarity_options`` are passed to ``find_near_duplicate_components``.
    """
    components = find_near_duplicate_components(docs, key=key, **similarity_options)
    duplicate_lookup = BloomFilteredLookup(
        components.filter(col(key) != col("component_id")).select(key), [key]
    )
    return duplicate_lookup.join(docs, "left_anti").select(
        *(docs[name] for name in docs.columns)
    )
