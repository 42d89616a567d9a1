"""Queries over object store listings and event notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame

from crankwatch.functions.clock import elapsed_micros, to_micros, format_utc
from crankwatch.functions.numeric import round_half_even
from crankwatch.functions.text import string_literal
from crankwatch.operators.frames import aggregate
from crankwatch.sinks.lake import PROCESSED_PREFIX, RAW_PREFIX
from crankwatch.sources.uploads import IS_CSV

OBJECT_KEY = ("bucket_name", "object_key")


def has_prefix(prefix: str) -> str:
    """Return a SQL predicate that checks whether ``object_key`` starts with the literal ``prefix``."""
    return f"startswith(object_key, {string_literal(prefix)})"


def output_key(output_prefix: str = PROCESSED_PREFIX) -> str:
    """Return a SQL expression for the key of an object's processed output."""
    return f"replace(object_key, {string_literal(RAW_PREFIX)}, {string_literal(output_prefix)})"


def list_uploads(
    objects: DataFrame, prefix: str = RAW_PREFIX, recent: timedelta = timedelta(days=7)
) -> DataFrame:
    """List the objects under ``prefix``, flagging those modified within ``recent`` of the latest object overall."""
    max_last_modified = objects.selectExpr("max(last_modified)").scalar()
    return (
        objects.filter(has_prefix(prefix))
        .withColumn("newest", max_last_modified)
        .selectExpr(
            *OBJECT_KEY,
            f"{round_half_even('size_bytes / 1024D', 1)} AS size_kb",
            f"{format_utc('last_modified')} AS last_modified",
            f"{elapsed_micros('last_modified', 'newest')} <= {to_micros(recent)}L AS is_recent",
        )
    )


def get_latest_csv(objects: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return each bucket's latest CSV and CSV count under ``prefix``, breaking ties by smallest key."""
    return aggregate(
        objects.filter(has_prefix(prefix)).filter(IS_CSV),
        ["bucket_name"],
        "min(struct(-unix_micros(last_modified), object_key, size_bytes, last_modified)) AS newest",
        "count(*) AS csv_objects",
    ).selectExpr(
        "bucket_name",
        "newest.object_key",
        "newest.size_bytes",
        "newest.last_modified",
        "csv_objects",
    )


def find_unprocessed_uploads(
    objects: DataFrame, output_prefix: str = PROCESSED_PREFIX
) -> DataFrame:
    """Return the raw CSV files whose processed output is missing or stale (older than the raw file)."""
    raw_df = (
        objects.filter(has_prefix(f"{RAW_PREFIX}/"))
        .filter(IS_CSV)
        .selectExpr(
            *OBJECT_KEY,
            f"{output_key(output_prefix)} AS output_key",
            "last_modified AS raw_modified",
        )
    )
    outputs_df = objects.filter(has_prefix(f"{output_prefix}/")).selectExpr(
        "bucket_name", "object_key AS output_key", "last_modified AS output_modified"
    )
    return (
        raw_df.join(outputs_df, ["bucket_name", "output_key"], "left")
        .filter("output_modified IS NULL OR output_modified < raw_modified")
        .selectExpr(
            *OBJECT_KEY,
            "output_key",
            "if(output_modified IS NULL, 'missing', 'stale') AS reason",
            "raw_modified",
            "output_modified",
        )
    )


def audit_notifications(notifications: DataFrame, uploads: DataFrame) -> DataFrame:
    """Reconcile upload and notification counts, classifying each object as unknown_object, missed, repeated or ok."""
    events_df = uploads.selectExpr(*OBJECT_KEY, "true AS is_upload").unionByName(
        notifications.dropna(subset=list(OBJECT_KEY)).selectExpr(
            *OBJECT_KEY, "false AS is_upload"
        )
    )
    return aggregate(
        events_df,
        OBJECT_KEY,
        "count_if(is_upload) AS uploads",
        "count_if(NOT is_upload) AS notices",
    ).selectExpr(
        "*",
        "CASE WHEN uploads = 0 THEN 'unknown_object' WHEN notices < uploads THEN 'missed' "
        "WHEN notices > uploads THEN 'repeated' ELSE 'ok' END AS finding",
    )
