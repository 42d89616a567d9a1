"""Convert readings to named metric points and validate the points received by the alarm service."""

from pyspark.sql import DataFrame

from crankwatch.functions.health import mean_score
from crankwatch.functions.numeric import finite_or_null
from crankwatch.operators.frames import aggregate, stack_expr
from crankwatch.settings import READING_ORDER, RUN_KEYS
from crankwatch.sources.tables import filter_timestamped

# Published metric names and the dimension that identifies the engine.
HEALTH_METRIC = "HealthScore"
SENSOR_METRICS = {
    "temperature_exhaust": "ExhaustTemperature",
    "pressure_lube": "LubeOilPressure",
    "vibration_rms": "VibrationRMS",
    "rpm": "EngineRPM",
}
ENGINE_DIMENSION = "EngineId"

POINT_ORDER = ("ts", "point_id")

_NO_UNIT = "'None'"
_POINT_COLUMNS = ("metric_name", "metric_value", "unit")


def build_reading_metrics(scored_df: DataFrame) -> DataFrame:
    """Build one point per reading and non-null metric. A null ``ts`` falls back to ``received_at``."""
    metric_names = {"health_score": HEALTH_METRIC, **SENSOR_METRICS}
    point_exprs = [
        [repr(name), column, _NO_UNIT]
        for column, name in metric_names.items()
        if column in scored_df.columns
    ]
    return scored_df.selectExpr(
        "reading_id",
        "engine_id",
        "coalesce(ts, received_at) AS ts",
        stack_expr(point_exprs, _POINT_COLUMNS),
        "received_at",
    ).filter("metric_value IS NOT NULL")


def session_metrics(scored_df: DataFrame) -> DataFrame:
    """Build each run's summary metrics: mean and minimum score, fault count and the last reading's sensor values."""
    return explode_run_summary_metrics(
        aggregate(
            filter_timestamped(scored_df),
            ["run_id", "engine_id"],
            f"{run_summary_struct(scored_df)} AS closing",
        )
    )


def run_summary_struct(scored_df: DataFrame) -> str:
    """Return an aggregate expression that collects a run's summary values into a struct."""
    sensors = [sensor for sensor in SENSOR_METRICS if sensor in scored_df.columns]
    is_fault = "fault_injected" if "fault_injected" in scored_df.columns else "false"
    return (
        f"struct({mean_score()} AS mean, min(health_score) AS lowest, double(count_if({is_fault})) AS faults, "
        f"max(struct({', '.join([*READING_ORDER, *sensors])})) AS last)"
    )


def explode_run_summary_metrics(runs: DataFrame) -> DataFrame:
    """Explode each run's ``closing`` column, built by ``run_summary_struct``, into metric points."""
    sensors = runs.select("closing.last.*").drop(*READING_ORDER).columns
    point_exprs = [
        [repr(HEALTH_METRIC), "closing.mean", _NO_UNIT],
        [repr(f"{HEALTH_METRIC}Min"), "closing.lowest", _NO_UNIT],
        ["'AnomalyCount'", "closing.faults", "'Count'"],
        *(
            [repr(f"{SENSOR_METRICS[sensor]}Last"), f"closing.last.{sensor}", _NO_UNIT]
            for sensor in sensors
        ),
    ]
    return runs.selectExpr(*RUN_KEYS, stack_expr(point_exprs, _POINT_COLUMNS)).filter(
        "metric_value IS NOT NULL"
    )


def validate_metric_points(points: DataFrame) -> DataFrame:
    """Extract each point's ``engine_id`` and set ``flaw`` to the reason the alarm cannot use it, if any."""
    engine_id_expr = f"get(dimensions.dim_value, int(array_position(dimensions.dim_name, '{ENGINE_DIMENSION}')) - 1)"
    return points.selectExpr(
        "point_id",
        f"{engine_id_expr} AS engine_id",
        "metric_name",
        "metric_value",
        "ts",
        "received_at",
    ).selectExpr(
        "*",
        "CASE WHEN engine_id IS NULL THEN 'no_engine' WHEN ts IS NULL THEN 'no_time' "
        f"WHEN {finite_or_null('metric_value')} IS NULL THEN 'no_value' END AS flaw",
    )


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Return the metric points that have an engine ID, a timestamp and a finite value."""
    return validate_metric_points(points).filter("flaw IS NULL").drop("flaw")
