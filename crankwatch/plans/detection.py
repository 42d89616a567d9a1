"""Query plans for baseline fitting, anomaly detection and detector evaluation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis import anomalies, baselines, evaluation
from crankwatch.analysis.baselines import (
    Baselines,
    InitialWindowBaselines,
    with_group_zscores,
)
from crankwatch.jobs import detection
from crankwatch.operators.frames import expand_per_sensor
from crankwatch.session import new_work_dir
from crankwatch.settings import Thresholds
from crankwatch.sources.tables import read_readings, read_specs, filter_timestamped


def fit_baselines(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Fit each engine's baselines on its initial window of readings and save them."""
    fitted_baselines = InitialWindowBaselines(read_readings(spark, data_dir))
    return detection.store_baselines(
        fitted_baselines, output or new_work_dir(spark, "baselines")
    )


def _load_or_fit_baselines(readings: DataFrame, baselines_from: str) -> Baselines:
    if baselines_from:
        return detection.load_baselines(readings.sparkSession, baselines_from)
    return InitialWindowBaselines(readings)


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    baselines_from: str = "",
    threshold: float = Thresholds.warning,
) -> DataFrame:
    """Compute per-sensor z-scores and anomaly flags for each reading against its engine's baselines.

    The baselines are refitted unless ``baselines_from`` points to the output directory of ``fit_baselines``.
    """
    readings = filter_timestamped(read_readings(spark, data_dir))
    zscored_df = _load_or_fit_baselines(readings, baselines_from).with_zscores(readings)
    anomaly_exprs = anomalies.anomaly_columns(
        zscored_df, Thresholds(threshold, threshold)
    )
    return zscored_df.selectExpr("reading_id", "engine_id", "ts", *anomaly_exprs)


def anomaly_events(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    baselines_from: str = "",
    warning: float = Thresholds.warning,
    critical: float = Thresholds.critical,
) -> DataFrame:
    """Write an event for each warning or critical sensor value, partitioned by severity."""
    readings = read_readings(spark, data_dir)
    fitted_baselines = _load_or_fit_baselines(readings, baselines_from)
    output = output or new_work_dir(spark, "anomalies")
    return detection.write_anomaly_events(
        readings, fitted_baselines, output, Thresholds(warning, critical)
    )


def static_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-scores against the static baselines, for engines that have no history yet."""
    zscored_df = anomalies.with_static_zscores(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )
    return zscored_df.selectExpr(
        "reading_id", "engine_id", "ts", *expand_per_sensor("<s>_zscore")
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each engine's anomalies, per sensor and overall."""
    return anomalies.anomaly_report(with_group_zscores(read_readings(spark, data_dir)))


def first_critical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five critical events in each engine's report and a count of the remaining ones."""
    zscored_df = with_group_zscores(read_readings(spark, data_dir))
    return anomalies.get_first_critical_events(zscored_df, read_specs(spark, data_dir))


def adaptive_baseline_anomalies(
    spark: SparkSession, data_dir: str, window_minutes: float = 60.0
) -> DataFrame:
    """Detect anomalies against a rolling baseline (by default the engine's previous hour) that adapts to ageing."""
    return anomalies.detect_adaptive_anomalies(
        read_readings(spark, data_dir), timedelta(minutes=window_minutes)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive anomalies into transient or sustained episodes."""
    return anomalies.anomaly_episodes(read_readings(spark, data_dir))


def sustained_shift_signals(
    spark: SparkSession, data_dir: str, slack: float = 1.0, limit: float = 10.0
) -> DataFrame:
    """Detect small, persistent shifts using cumulative sums (CUSUM) of z-scores."""
    return anomalies.sustained_shift_signals(
        read_readings(spark, data_dir), slack, limit
    )


def detector_holdout_check(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Evaluate the detector against the recorded faults on a holdout set."""
    return detection.evaluate_on_holdout(
        read_readings(spark, data_dir), output or new_work_dir(spark, "holdout")
    )


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's precision and recall at thresholds from 1 to 6."""
    return evaluation.sweep_thresholds(
        InitialWindowBaselines(read_readings(spark, data_dir)).held_out()
    )


def static_versus_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare which values the static and fitted baselines flag as critical."""
    zscored_df = with_group_zscores(read_readings(spark, data_dir))
    return evaluation.compare_static_and_fitted_baselines(
        zscored_df, read_specs(spark, data_dir)
    )


def refit_static_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the static baselines on the whole fleet and report false alarms before and after."""
    return baselines.refit_static_baselines(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )
