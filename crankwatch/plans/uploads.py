"""Query plans for uploaded files, S3 event notifications and the object store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis import enrichment, storage
from crankwatch.functions.clock import DAY
from crankwatch.jobs.file_store import FileStore
from crankwatch.jobs.loading import load_uploads
from crankwatch.jobs.monitoring import monitor_uploads
from crankwatch.jobs.uploads import process_notifications
from crankwatch.operators.frames import expand_per_sensor
from crankwatch.session import new_work_dir
from crankwatch.sinks.lake import PROCESSED_PREFIX, RAW_PREFIX
from crankwatch.sources.notices import parse_s3_notifications
from crankwatch.sources.tables import read_specs, read_table
from crankwatch.sources.uploads import IS_CSV, build_quality_report


def load_readings_csv(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Load the uploaded CSV files into one typed table and quarantine invalid rows."""
    return load_uploads(
        read_table(spark, data_dir, "upload_files"),
        output or new_work_dir(spark, "loaded"),
    )


def monitor_uploaded_runs(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Run the full monitoring job on each uploaded CSV, using a baseline fitted on that file's initial readings."""
    uploads = read_table(spark, data_dir, "upload_files")
    return monitor_uploads(
        uploads,
        output or new_work_dir(spark, "monitoring"),
        specs=read_specs(spark, data_dir),
    )


def store_uploaded_files(
    spark: SparkSession, data_dir: str, output: str = "", prefix: str = RAW_PREFIX
) -> DataFrame:
    """Store uploads by date in two batches (before and after noon UTC), and list all stored versions."""
    uploads = read_table(spark, data_dir, "upload_files")
    store = FileStore(spark, output or new_work_dir(spark, "files"), prefix)
    is_morning = f"pmod(unix_micros(uploaded_at), {DAY}L) < {DAY // 2}L"
    store.load(uploads.filter(is_morning))
    store.load(uploads.filter(f"NOT {is_morning}"))
    return store.catalogue()


def csv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing sensors, malformed rows and timestamp ordering for each uploaded CSV."""
    return build_quality_report(
        read_table(spark, data_dir, "upload_files").filter(IS_CSV)
    )


def enrich_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each row of every readable upload with its health score, status and static-baseline z-scores."""
    enriched_df = enrichment.get_enriched_lines(
        read_table(spark, data_dir, "upload_files"), read_specs(spark, data_dir)
    )
    return enriched_df.selectExpr(
        "upload_id",
        "timestamp_text",
        "health_score",
        "health_status",
        *expand_per_sensor("<s>_zscore"),
        "processed_at",
    )


def _build_file_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = read_table(spark, data_dir, "upload_files")
    return enrichment.summarize_files(
        enrichment.enrich_files(uploads, read_specs(spark, data_dir))
    )


def upload_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each upload version with its outcome, mean and minimum score, and status counts."""
    return _build_file_summaries(spark, data_dir).drop(
        "uploaded_at", "error", "processed_at", "critical_sensors"
    )


def upload_critical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and magnitude of critical values per upload and sensor."""
    return enrichment.summarize_critical_sensors(_build_file_summaries(spark, data_dir))


def process_upload_events(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    output_prefix: str = PROCESSED_PREFIX,
) -> DataFrame:
    """Enrich and store the files referenced by S3 notifications, and report the outcome of each record."""
    events = read_table(spark, data_dir, "upload_events")
    uploads = read_table(spark, data_dir, "upload_files")
    output = output or new_work_dir(spark, "notices")
    return process_notifications(
        events, uploads, output, output_prefix, read_specs(spark, data_dir)
    )


def upload_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with S3 events to find missing, duplicate and orphaned notifications."""
    notifications = parse_s3_notifications(read_table(spark, data_dir, "upload_events"))
    return storage.audit_notifications(
        notifications, read_table(spark, data_dir, "upload_files")
    )


def list_recent_uploads(
    spark: SparkSession, data_dir: str, days: float = 7.0
) -> DataFrame:
    """List all objects under the raw prefix, flagging those from the last ``days`` days."""
    return storage.list_uploads(
        read_table(spark, data_dir, "stored_objects"), recent=timedelta(days=days)
    )


def latest_csv_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw CSV object in each bucket."""
    return storage.get_latest_csv(read_table(spark, data_dir, "stored_objects"))


def unprocessed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of raw files whose processed copy is missing or stale."""
    return storage.find_unprocessed_uploads(
        read_table(spark, data_dir, "stored_objects")
    )
