"""Query plans for health scores and their aggregates."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis import health_history, health_summaries, scoring
from crankwatch.operators.frames import expand_per_sensor
from crankwatch.plans.inputs import read_scored_readings
from crankwatch.sources.tables import read_readings, read_specs


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's sensor scores, penalty, health score and status."""
    scored_df = scoring.with_score_breakdown(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )
    return scored_df.selectExpr(
        "reading_id",
        "engine_id",
        "ts",
        *expand_per_sensor("<s>_score"),
        "penalty",
        "health_score",
        "health_status"
    )


def health_scores_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health scores without penalizing a run for sensors that its logger lacks."""
    scored_df = scoring.with_health_of_fitted_sensors(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )
    return scored_df.selectExpr(
        "reading_id",
        "engine_id",
        "run_id",
        "fitted_sensors",
        "health_score",
        "health_status",
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per engine with its mean score, minimum score and reading counts by status."""
    return health_summaries.summarize_scores(read_scored_readings(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each engine's readings for all five statuses."""
    return health_summaries.status_distribution(read_scored_readings(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return each engine's latest readings with a status of CAUTION or worse."""
    return health_summaries.recent_alerts(read_scored_readings(spark, data_dir), count)


def watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute handover statistics per engine and four-hour watch."""
    return health_summaries.summarize_watches(read_scored_readings(spark, data_dir))


def score_loss_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each engine's health score loss by sensor to guide maintenance."""
    return scoring.compute_score_loss_by_sensor(
        read_readings(spark, data_dir), read_specs(spark, data_dir)
    )


def worst_engines_daily(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank each day's lowest-scoring engines, with the fleet mean for comparison."""
    return health_summaries.rank_worst_engines_daily(
        read_scored_readings(spark, data_dir), count
    )


def health_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up health and fault totals per engine and for the fleet, by day, by month and overall."""
    return health_summaries.build_calendar_rollup(read_scored_readings(spark, data_dir))


def fault_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each engine's faults by type and report the health score for each type."""
    return health_summaries.count_faults_by_type(read_scored_readings(spark, data_dir))


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total duration and number of contiguous intervals per engine and status."""
    return health_history.time_in_status(read_scored_readings(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide status transition matrix."""
    return health_history.status_transitions(read_scored_readings(spark, data_dir))


def smoothed_health(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Apply exponential smoothing to each engine's score to dampen spikes and reveal sustained decline."""
    return health_history.smoothed_health(read_scored_readings(spark, data_dir), alpha)


def health_timeline_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most four readings per engine and hour while preserving the chart's shape."""
    return health_history.downsample_timeline(read_scored_readings(spark, data_dir))
