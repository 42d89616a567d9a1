"""Data profiling, time series statistics and approximate aggregations over the readings."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis import profiling, sketches, time_series
from crankwatch.jobs import loading, reports
from crankwatch.plans.inputs import read_scored_readings
from crankwatch.session import new_work_dir
from crankwatch.sources.tables import read_readings, read_specs, table_path

STUDY_START = datetime(2026, 2, 23, 10, tzinfo=UTC)
STUDY_END = datetime(2026, 3, 2, 10, tzinfo=UTC)


def inspect_dataset(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Validate the readings schema, then report nulls, statistics and range violations per engine and sensor."""
    raw_readings = spark.read.parquet(table_path(data_dir, "engine_readings"))
    return loading.inspect_dataset(
        raw_readings,
        output or new_work_dir(spark, "inspection"),
        read_specs(spark, data_dir),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, time range and fault rate per engine."""
    return profiling.dataset_summary(read_readings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null timestamps, sensor values and labels per engine and column."""
    return profiling.null_counts(
        read_readings(spark, data_dir), loading.NULLABLE_COLUMNS
    )


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each sensor's distribution in fault, normal and unlabelled readings."""
    return profiling.describe_by_label(read_readings(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the normal range in readings labelled fault-free."""
    return profiling.range_violations(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations per engine during normal operation."""
    return profiling.compute_sensor_correlations(read_readings(spark, data_dir))


def time_slice(
    spark: SparkSession,
    data_dir: str,
    start: datetime = STUDY_START,
    end: datetime = STUDY_END,
) -> DataFrame:
    """Return all readings in the given time range."""
    return profiling.time_slice(read_readings(spark, data_dir), start, end).drop(
        "run_id", "received_at"
    )


def rolling_sensor_stats(
    spark: SparkSession, data_dir: str, window_minutes: float = 60.0
) -> DataFrame:
    """Return each reading with its sensors' rolling mean and dispersion over the last ``window_minutes``."""
    return time_series.compute_rolling_stats(
        read_readings(spark, data_dir), timedelta(minutes=window_minutes)
    )


def resample_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each run to five-minute sensor means, including empty intervals."""
    return time_series.resample(read_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps within runs where the logger missed readings."""
    return time_series.reading_gaps(read_readings(spark, data_dir))


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Find streaks in which a sensor reported a constant value."""
    return time_series.stuck_sensors(read_readings(spark, data_dir), min_readings)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrival of readings per engine."""
    return time_series.late_arrival_audit(read_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles per engine and sensor in a single pass."""
    return sketches.estimate_sensor_quantiles(read_readings(spark, data_dir))


def approx_weekly_health_percentiles(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Estimate the lower tail and median of fleet health over a rolling week, from stored daily histograms."""
    return reports.update_weekly_health_percentiles(
        read_scored_readings(spark, data_dir),
        output or new_work_dir(spark, "percentiles"),
    )


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting engines and monitored engine-minutes by day, by month and overall."""
    return sketches.estimate_fleet_coverage(read_readings(spark, data_dir))


def approx_frequent_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: engine sensors that account for at least one percent of the fleet's critical values."""
    return sketches.find_critical_heavy_hitters(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )
