"""Low-health alarm queries over historical data."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis import alarms
from crankwatch.plans.inputs import read_scored_readings
from crankwatch.sources.tables import read_table


def low_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which an engine's mean score was below 60."""
    return alarms.get_low_health_windows(read_scored_readings(spark, data_dir))


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's historical alarm state transitions, to audit or rebuild the live notifications."""
    return alarms.get_alarm_transitions(read_scored_readings(spark, data_dir))


def fault_alarm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the alarm detected each recorded fault episode, and the detection latency."""
    return alarms.fault_alarm_coverage(read_scored_readings(spark, data_dir))


def metric_alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alarm incident history from published metrics."""
    return alarms.find_alarm_incidents(read_table(spark, data_dir, "metric_points"))


def alarm_sensor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raised alarm with the latest sensor metrics for the notification message."""
    return alarms.get_alarm_sensor_context(read_table(spark, data_dir, "metric_points"))
