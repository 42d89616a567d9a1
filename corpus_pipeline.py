"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. All but the last return only the columns of ``documents``. Every stage processes texts of any length without
truncation, processes duplicate rows individually, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from crankwatch.llm.decontamination import with_contamination
from crankwatch.llm.jaccard_join import drop_near_duplicates
from crankwatch.llm.quality_classifier import with_quality_scores
from crankwatch.llm.queries import (
    SECRET_VOCABULARY,
    fit_on_training_fold,
    with_round_trip_digests,
)
from crankwatch.llm.secret_scan import with_secrets
from crankwatch.llm.tables import read_table
from crankwatch.staging import StagingArea, stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, treating null text as empty. Keep all if there are no labels.

    Raises ``ValueError`` if all labels are negative, since the classifier would then reject every document.
    """
    model = fit_on_training_fold(spark, docs, sf_dir)
    if model.classes is None and model.prior_log_odds < 0:
        raise ValueError(
            "the labels mark no document as good, so the classifier cannot tell which to keep"
        )
    return (
        with_quality_scores(docs.select(*COLUMNS), model)
        .filter("predicted = 1")
        .select(*COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Rows with no words or a null id are always kept, as are rows that share the id of a retained document.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching benchmark items, and drop documents in which more than half the words match.

    Uncontaminated documents, including those with null or empty text, pass through unchanged.
    """
    contamination_df = with_contamination(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(contamination_df.filter("2 * n_hit <= n_words"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped, and those without secrets are unchanged."""
    return _replace_text(
        with_secrets(docs.select(*COLUMNS), SECRET_VOCABULARY), "redacted_text"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return with_round_trip_digests(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``. Each result is written to the shared directory as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage_fn) = PIPELINE_STAGES
    with StagingArea(spark) as staging_area:
        for _, stage_fn in cleaning_stages:
            docs = staging_area.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Return the document columns with ``text`` taken from ``new_text_col``, updating ``n_chars`` for changed rows."""
    n_chars = when(col(new_text_col) != col("text"), length(new_text_col)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": col(new_text_col), "n_chars": n_chars}).select(
        *COLUMNS
    )
