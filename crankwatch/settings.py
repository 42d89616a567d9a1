"""Sensor specs, detection thresholds and the session options that limit task sizes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

SENSORS = (
    "rpm",
    "temperature_exhaust",
    "temperature_cooling",
    "pressure_lube",
    "pressure_fuel",
    "vibration_rms",
)

ENGINE_KEYS = ("engine_id",)
RUN_KEYS = ("engine_id", "run_id")
READING_ORDER = ("ts", "reading_id")


@dataclass(frozen=True)
class SensorSpec:
    """Scoring and anomaly detection parameters for one sensor; one row of the ``sensor_specs`` table."""

    sensor: str
    unit: str
    report_order: int
    score_order: int
    weight: float
    optimal_low: float
    optimal_high: float
    normal_low: float
    normal_high: float
    static_mean: float
    static_std: float

    def __post_init__(self) -> None:
        if not self.optimal_low < self.optimal_high:
            raise ValueError(
                f"{self.sensor}: the optimal range must have a positive width"
            )
        if not self.static_std > 0:
            raise ValueError(f"{self.sensor}: static_std must be positive")


Specs = Mapping[str, SensorSpec]

# Default specs for a slow-speed diesel engine: unit, report order, score order, weight,
# optimal range, normal range, and the static baseline's mean and standard deviation.
DEFAULT_SPECS: Specs = {
    spec.sensor: spec
    for spec in (
        SensorSpec("rpm", "rpm", 1, 5, 0.10, 90.0, 100.0, 85.0, 105.0, 95.06, 5.72),
        SensorSpec(
            "temperature_exhaust",
            "°C",
            2,
            1,
            0.25,
            330.0,
            370.0,
            320.0,
            380.0,
            350.0,
            17.0,
        ),
        SensorSpec(
            "temperature_cooling", "°C", 3, 4, 0.15, 72.0, 82.0, 70.0, 85.0, 77.58, 4.35
        ),
        SensorSpec("pressure_lube", "bar", 4, 2, 0.25, 3.8, 4.8, 3.5, 5.0, 4.22, 0.43),
        SensorSpec("pressure_fuel", "bar", 5, 6, 0.05, 8.5, 9.5, 8.0, 10.0, 8.99, 0.58),
        SensorSpec("vibration_rms", "mm/s", 6, 3, 0.20, 1.5, 3.0, 1.2, 3.5, 2.39, 0.55),
    )
}


@dataclass(frozen=True)
class Thresholds:
    """Absolute z-score thresholds for the warning and critical severities."""

    warning: float = 2.0
    critical: float = 3.0

    def __post_init__(self) -> None:
        if not 0 < self.warning <= self.critical:
            raise ValueError("thresholds must satisfy 0 < warning <= critical")


DEFAULT_THRESHOLDS = Thresholds()

ROWS_PER_TASK = "spark.crankwatch.rowsPerTask"
BROADCAST_BYTES = "spark.crankwatch.broadcastBytes"
TABLE_SHARDS = "spark.crankwatch.tableShards"
SHARD_BYTES = "spark.crankwatch.shardBytes"


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for one engine, run or sensor. Larger groups are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_initial_shard_count(spark: SparkSession) -> int:
    """Return the number of shards per period for a new table. Defaults to one per 32 cluster cores."""
    return int(
        spark.conf.get(
            TABLE_SHARDS, str(max(1, spark.sparkContext.defaultParallelism // 32))
        )
    )


def get_max_shard_bytes(spark: SparkSession) -> int:
    """Return the mean shard size above which an update splits a period into more shards."""
    return int(spark.conf.get(SHARD_BYTES, str(128 * 1024 * 1024)))
