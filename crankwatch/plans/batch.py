"""Batch jobs that write reports, metrics and tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis import dropouts
from crankwatch.functions.clock import timestamp_literal
from crankwatch.functions.health import mean_score
from crankwatch.jobs import archive, metrics, reports
from crankwatch.jobs.history import CurrentReadings, ScoredHistory
from crankwatch.jobs.monitoring import run_monitoring
from crankwatch.jobs.rescoring import (
    ScoreVersions,
    summarize_status_changes,
    widen_optimal_to_normal_range,
)
from crankwatch.jobs.retention import RetainedReadings
from crankwatch.operators.frames import aggregate
from crankwatch.plans.inputs import read_scored_readings
from crankwatch.session import new_work_dir
from crankwatch.settings import SENSORS
from crankwatch.sinks.files import save_output
from crankwatch.sinks.lake import RAW_PREFIX
from crankwatch.sources.tables import read_readings, read_specs, read_table

SECOND_LOAD_FROM = datetime(2026, 3, 2, 12, tzinfo=UTC)


def batch_monitoring_run(
    spark: SparkSession, data_dir: str, output: str = "", publish_metrics: bool = True
) -> DataFrame:
    """Run the load, detection, scoring and export steps on every recorded run, and return per-run results."""
    readings = read_table(spark, data_dir, "engine_readings")
    specs = read_specs(spark, data_dir)
    results = run_monitoring(
        readings, output or new_work_dir(spark, "monitoring"), publish_metrics, specs
    )
    return results.drop("is_judged")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write all dashboard tables and return summary metrics per engine."""
    readings = read_readings(spark, data_dir)
    specs = read_specs(spark, data_dir)
    return reports.refresh_dashboard(
        readings, output or new_work_dir(spark, "dashboard"), specs
    )


def daily_engine_reports(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write one report per engine and day, and return their summary metrics."""
    return reports.write_daily_reports(
        read_scored_readings(spark, data_dir), output or new_work_dir(spark, "reports")
    ).selectExpr(
        "engine_id",
        "report_date",
        "period_start",
        "period_end",
        "total_readings",
        "fault_events",
        "min_health_score",
        "avg_health_score",
        "score_tier",
    )


def publish_reading_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Publish up to five metric points for every reading."""
    return metrics.publish_reading_metrics(
        read_scored_readings(spark, data_dir), output or new_work_dir(spark, "metrics")
    )


def publish_session_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Publish the end-of-run metric points for every run."""
    published = metrics.publish_session_metrics(
        read_scored_readings(spark, data_dir), output or new_work_dir(spark, "metrics")
    )
    return published.drop("published_at")


def write_partitioned_lake(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    prefix: str = RAW_PREFIX,
    load: str = "",
) -> DataFrame:
    """Write raw readings as CSV partitioned by upload date, then read back and summarise each partition."""
    readings = read_table(spark, data_dir, "engine_readings")
    lake = archive.store_raw_readings(
        readings, output or new_work_dir(spark, "lake"), prefix, load
    )
    return archive.summarize_day_partitions(lake)


def monthly_lake_average(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    year: int = 2026,
    month: int = 3,
    load: str = "",
) -> DataFrame:
    """Write scored readings partitioned by upload date, then query the lake for one month's mean score."""
    lake = archive.store_scored_readings(
        read_scored_readings(spark, data_dir),
        output or new_work_dir(spark, "lake"),
        load=load,
    )
    return archive.query_monthly_average(lake, year, month)


def archive_latest_runs(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Archive and tag each engine's most recent run."""
    archived = archive.archive_latest_runs(
        read_scored_readings(spark, data_dir), output or new_work_dir(spark, "archive")
    )
    return archived.drop("run", "source")


def backfill_late_days(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    split: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load readings received before ``split``, backfill the rest, and report how each day changed."""
    scored = read_scored_readings(spark, data_dir)
    in_first_load = f"received_at < {timestamp_literal(split)}"
    history = ScoredHistory(spark, output or new_work_dir(spark, "history"))
    history.load(scored.filter(in_first_load))
    history.load(scored.filter(f"NOT {in_first_load}"))
    return aggregate(
        history.read(),
        ["reading_date"],
        f"count_if({in_first_load}) AS first_load_rows",
        "count(*) AS final_rows",
        f"{mean_score()} AS avg_health_score",
    ).selectExpr(
        "*",
        "CASE first_load_rows WHEN final_rows THEN 'kept' WHEN 0 THEN 'added' ELSE 'rewritten' END AS day_change",
    )


def upsert_corrected_readings(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    split: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load readings received before ``split``, upsert the rest, and return the current row per engine and timestamp."""
    readings = read_readings(spark, data_dir)
    current = CurrentReadings(spark, output or new_work_dir(spark, "history"))
    current.merge(readings.filter(f"received_at < {timestamp_literal(split)}"))
    current.merge(readings.filter(f"received_at >= {timestamp_literal(split)}"))
    return current.read().selectExpr(
        "engine_id",
        "ts",
        "reading_id",
        *SENSORS,
        "fault_injected",
        "received_at",
        "versions",
    )


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    split: datetime = SECOND_LOAD_FROM,
    first_expiry: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    expiry: datetime = datetime(2026, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Run two load-and-expire cycles, keeping only hourly rollups of expired days, and return full-history statistics."""
    readings = read_readings(spark, data_dir)
    store = RetainedReadings(spark, output or new_work_dir(spark, "retained"))
    store.load(readings.filter(f"received_at < {timestamp_literal(split)}"))
    store.expire(first_expiry.date())
    store.load(readings.filter(f"received_at >= {timestamp_literal(split)}"))
    store.expire(expiry.date())
    return store.statistics()


def rescore_stored_history(
    spark: SparkSession, data_dir: str, output: str = "", new_specs_from: str = ""
) -> DataFrame:
    """Store the scored readings, rescore them with new sensor specs, and summarise the status changes.

    The new specs are read from ``sensor_specs`` in the ``new_specs_from`` directory. They default to the current specs,
    with each optimal range widened to the normal range.
    """
    specs = read_specs(spark, data_dir)
    store = ScoreVersions(spark, output or new_work_dir(spark, "score-versions"))
    new_specs = (
        read_specs(spark, new_specs_from)
        if new_specs_from
        else widen_optimal_to_normal_range(specs)
    )
    old_version = store.add_version(specs)
    store.load(read_readings(spark, data_dir))
    new_version = store.roll_out(new_specs)
    return summarize_status_changes(store.read(old_version), store.read(new_version))


def fill_sensor_dropouts(
    spark: SparkSession, data_dir: str, output: str = "", max_gap_minutes: int = 30
) -> DataFrame:
    """Interpolate and flag short sensor dropouts, and write ``repaired_readings`` with original and updated scores."""
    filled = dropouts.interpolate_dropouts(
        read_readings(spark, data_dir), timedelta(minutes=max_gap_minutes)
    )
    scored = dropouts.with_original_and_filled_scores(
        filled, read_specs(spark, data_dir)
    )
    repaired = save_output(
        scored, output or new_work_dir(spark, "repaired"), "repaired_readings"
    )
    return repaired.select(
        "reading_id",
        "engine_id",
        "ts",
        *SENSORS,
        "filled_sensors",
        "original_score",
        "health_score",
    )
