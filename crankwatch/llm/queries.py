"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from crankwatch.llm.bpe import with_token_ids
from crankwatch.llm.chat_format import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from crankwatch.llm.collocations import mine_collocations
from crankwatch.llm.columns import sanitize_text
from crankwatch.llm.decontamination import with_contamination
from crankwatch.llm.jaccard_join import find_near_duplicate_components
from crankwatch.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_scores,
)
from crankwatch.llm.quality_rules import plan_cascade, with_rule_verdicts
from crankwatch.llm.secret_scan import PATTERN_KINDS, with_secrets
from crankwatch.llm.sharding import assign_shards
from crankwatch.llm.substring_dedup import with_repeats_removed
from crankwatch.llm.tables import read_table, read_texts
from crankwatch.llm.token_counts import with_token_counts
from crankwatch.llm.warc import fetch_captures, write_archive
from crankwatch.operators.frames import aggregate
from crankwatch.session import new_work_dir

# File names within $TOKENIZER_DIR.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"

# Deterministic 20% holdout split. These documents' labels are never used for training.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def token_counts(spark: SparkSession, data_dir: str, *, limit: int = 512) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    counts_df = with_token_counts(read_texts(spark, data_dir), COUNTING_TOKENIZER)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def fit_on_training_fold(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on ``docs``, excluding the held-out labels."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, its prediction at threshold 0.3 and its holdout flag."""
    docs = read_texts(spark, data_dir)
    scored_df = with_quality_scores(
        docs, fit_on_training_fold(spark, docs, data_dir), threshold=0.3
    )
    return scored_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words per document covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    docs = read_texts(spark, data_dir)
    return with_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def compute_chat_digests(turns: DataFrame, **format_options) -> DataFrame:
    """Format the conversations, then hash the turns and loss-masked text parsed back from the output.

    Single-part conversations are hashed before the shuffle. Partial digests cannot be merged, so the parts of
    a split conversation are collected into one row before hashing.
    """
    formatted_df = format_conversations(turns, **format_options)
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        "is_split",
        length("formatted").alias("n_chars"),
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
    ).selectExpr(
        "*",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS transcript",
    )

    def build_digest_expr(column: str) -> str:
        parts_expr = f"sort_array(collect_list(if(is_split, struct(part, {column}), NULL))).{column}"
        return f"coalesce(max(if(is_split, NULL, sha2({column}, 256))), sha2(array_join({parts_expr}, ''), 256))"

    return aggregate(
        parsed_df,
        ["conv_id"],
        "sum(size(turns)) AS n_turns",
        f"{build_digest_expr('transcript')} AS turns_sha256",
        "sum(length(loss)) AS loss_chars",
        f"{build_digest_expr('loss')} AS loss_sha256",
        "sum(n_chars) AS formatted_chars",
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 24, law: str = "bytes"
) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and length.

    Duplicate texts are colocated. ``grown_shard`` is null because changing the shard count requires a full reshard.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), n_shards, law=law, group_copies=True
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit(law).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_components(
        read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Archive all pages, then fetch each one through the capture index and summarize the returned record."""
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = output or new_work_dir(spark, "archive")
    write_archive(pages_df, archive_dir, min_revisit_bytes=1000)
    return fetch_captures(pages_df, archive_dir).selectExpr(
        "page_id",
        "bigint(octet_length(html)) AS payload_bytes",
        "sha1(html) AS payload_digest",
        "record_type",
        "refers_to",
    )


def with_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``, returning ``doc_id``, ``n_tokens``, digests of both results and ``token_ids``."""
    return with_token_ids(
        docs.select("doc_id", "text"), ENCODING_TOKENIZER, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return with_round_trip_digests(read_texts(spark, data_dir)).drop("token_ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secrets(read_texts(spark, data_dir), SECRET_VOCABULARY).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes all quality rules."""
    docs = read_texts(spark, data_dir)
    return with_rule_verdicts(docs, plan_cascade(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to four-word phrases that occur at least 30 times."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), max_words=4, min_count=30, top=2000
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words per document covered by a 13-gram from an earlier document, and hash the remaining words."""
    docs = read_texts(spark, data_dir)
    normalized_text = trim(
        regexp_replace(sanitize_text("kept_text"), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return with_repeats_removed(docs, window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
