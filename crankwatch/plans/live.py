"""Streaming job entry points. By default, each job processes all available source data and then stops.

Given a trigger interval ``every``, such as ``'10 seconds'``, the job keeps processing new data until it is stopped.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.baselines import Baselines
from crankwatch.functions.clock import timestamp_literal
from crankwatch.functions.health import STATUS_COUNT_COLUMNS
from crankwatch.jobs.detection import load_baselines, store_baselines
from crankwatch.session import new_work_dir
from crankwatch.settings import SENSORS
from crankwatch.sources.tables import (
    read_readings,
    read_specs,
    stream_readings,
    stream_table,
    filter_timestamped,
)
from crankwatch.streaming.alarms import HealthAlarm, MetricAlarm
from crankwatch.streaming.alerts import AlertBursts, AnomalyDetector, EngineStateTracker
from crankwatch.streaming.ingest import (
    ReadingIngest,
    UploadAuditor,
    UploadProcessor,
    UploadReprocessor,
)
from crankwatch.streaming.job import has_started
from crankwatch.streaming.paging import AlarmOutbox, LiveAlarm
from crankwatch.streaming.statistics import (
    MetricPublisher,
    RunningBaselines,
    SlidingStats,
)

LIVE_FROM = datetime(2026, 3, 1, tzinfo=UTC)


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Deduplicate the readings stream and ingest it into a date-partitioned table."""
    ingested_df = ReadingIngest(spark, output or new_work_dir(spark, "ingest")).run(
        stream_readings(spark, data_dir), every
    )
    return ingested_df.selectExpr(
        "reading_id",
        "engine_id",
        "run_id",
        "ts",
        "reading_date",
        *SENSORS,
        "fault_injected",
    )


def stream_process_uploads(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Enrich files as they arrive and return a manifest of their latest versions."""
    job = UploadProcessor(
        spark, output or new_work_dir(spark, "uploads"), read_specs(spark, data_dir)
    )
    metric_columns = [
        "total_rows",
        "avg_health_score",
        "min_health_score",
        *STATUS_COUNT_COLUMNS.values(),
    ]
    manifest = job.run(stream_table(spark, data_dir, "upload_files"), every)
    return manifest.selectExpr(
        "bucket_name", "object_key", "upload_id", "outcome", *metric_columns
    )


def stream_reprocess_replaced_files(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Reprocess a file whenever its object key is overwritten, and log the changes in each new version."""
    job = UploadReprocessor(
        spark, output or new_work_dir(spark, "reprocessed"), read_specs(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "upload_files"), every)


def stream_failed_uploads(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Record each upload's outcome on arrival, and keep an audit log of unreadable uploads and what resolved them."""
    job = UploadAuditor(
        spark,
        output or new_work_dir(spark, "failed-uploads"),
        read_specs(spark, data_dir),
    )
    return job.run(stream_table(spark, data_dir, "upload_files"), every)


def stream_alarm_outbox(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Emit a low-latency, immutable notification whenever an engine's alarm is raised or cleared."""
    job = AlarmOutbox(
        spark,
        output or new_work_dir(spark, "alarm-outbox"),
        read_specs(spark, data_dir),
    )
    return job.run(stream_readings(spark, data_dir), every)


def stream_health_alarm(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Score the readings stream and record each engine's alarm state transitions, corrected for late data."""
    job = HealthAlarm(
        spark,
        output or new_work_dir(spark, "health-alarm"),
        read_specs(spark, data_dir),
    )
    return job.run(stream_readings(spark, data_dir), every)


def stream_live_alarm(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    every: str = "",
    wait_minutes: int = 10,
) -> DataFrame:
    """Emit each low-health window once, as soon as its allowed lateness has elapsed."""
    specs = read_specs(spark, data_dir)
    allowed_lateness = timedelta(minutes=wait_minutes)
    job = LiveAlarm(
        spark, output or new_work_dir(spark, "live-alarm"), specs, allowed_lateness
    )
    return job.run(stream_readings(spark, data_dir), every)


def stream_metric_alarm_windows(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Evaluate the alarm on the metric stream and count the points that arrived too late to be included."""
    job = MetricAlarm(spark, output or new_work_dir(spark, "metric-alarm"))
    return job.run(stream_table(spark, data_dir, "metric_points"), every)


def stream_reading_metrics(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Publish the readings stream as metric points and return hourly statistics per metric."""
    job = MetricPublisher(
        spark, output or new_work_dir(spark, "metric-feed"), read_specs(spark, data_dir)
    )
    return job.run(stream_readings(spark, data_dir), every)


def stream_detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    every: str = "",
    live_from: datetime = LIVE_FROM,
) -> DataFrame:
    """Fit baselines once on readings received before ``live_from``, and flag anomalies in the stream from then on."""
    output = output or new_work_dir(spark, "anomaly-watch")
    if not has_started(spark, output):
        history = filter_timestamped(read_readings(spark, data_dir)).filter(
            f"received_at < {timestamp_literal(live_from)}"
        )
        store_baselines(Baselines.fit(history.distinct()), output)
    stream_df = stream_readings(spark, data_dir).filter(
        f"received_at >= {timestamp_literal(live_from)}"
    )
    return AnomalyDetector(spark, output, load_baselines(spark, output)).run(
        stream_df, every
    )


def stream_engine_state(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Track each engine's latest health and flag engines that have stopped reporting."""
    job = EngineStateTracker(
        spark,
        output or new_work_dir(spark, "engine-state"),
        read_specs(spark, data_dir),
    )
    return job.run(stream_readings(spark, data_dir), every)


def stream_running_baselines(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Incrementally update each engine's baselines from the fault-free readings in the stream."""
    job = RunningBaselines(spark, output or new_work_dir(spark, "baselines"))
    return job.run(stream_readings(spark, data_dir), every)


def stream_sliding_sensor_stats(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Compute each sensor's mean and dispersion over one-hour windows that slide every 15 minutes."""
    job = SlidingStats(spark, output or new_work_dir(spark, "sliding-stats"))
    return job.run(stream_readings(spark, data_dir), every)


def stream_alert_bursts(
    spark: SparkSession, data_dir: str, output: str = "", every: str = ""
) -> DataFrame:
    """Sessionize closely spaced alerts into bursts, with one ticket per burst."""
    job = AlertBursts(
        spark,
        output or new_work_dir(spark, "alert-bursts"),
        read_specs(spark, data_dir),
    )
    return job.run(stream_readings(spark, data_dir), every)
