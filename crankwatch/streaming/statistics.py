"""Streaming statistics, updated incrementally by merging each micro-batch into stored aggregates."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.baselines import IS_NORMAL
from crankwatch.analysis.metrics import SENSOR_METRICS, build_reading_metrics
from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import HOUR, period_start, utc_date
from crankwatch.functions.moments import Moments
from crankwatch.functions.numeric import round_half_even_with_tolerance
from crankwatch.jobs.metrics import READING_POINT_FIELDS
from crankwatch.operators.frames import aggregate, expand_per_sensor, stack_sensors_expr
from crankwatch.session import cached
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, SENSORS, Specs
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.tables import filter_timestamped
from crankwatch.streaming.job import (
    DELIVERY_COLUMNS,
    AppendOnlyTable,
    StreamJob,
    merge_batch_aggregates,
    sums,
)

_STORED_MOMENTS = Moments.named("value")
_STORED_FIELDS = (
    "value_count bigint, value_mean double, value_variance double, batch_id bigint"
)
_MOMENT_MERGE_EXPRS = dict(
    zip(_STORED_MOMENTS, Moments.named("old.value").merge(Moments.named("new.value")))
)


def _compute_sensor_moments(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Compute moments per group and sensor using the stored column names, omitting sensors with no values."""
    wide = aggregate(
        readings, keys, *expand_per_sensor(*Moments.of("<s>").aliased("<s>"))
    )
    unpivot_expr = stack_sensors_expr(dict(zip(_STORED_MOMENTS, Moments.named("<s>"))))
    return wide.selectExpr(*keys, unpivot_expr).filter(f"{_STORED_MOMENTS.size} > 0")


class RunningBaselines(StreamJob):
    """Maintains the count, mean and variance of fault-free values per engine and sensor in ``running_baselines``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.seen = AppendOnlyTable(spark, f"{output}/seen")
        fields = f"engine_id string, sensor string, {_STORED_FIELDS}"
        self.baselines = PartitionedTable(
            spark,
            f"{output}/running_baselines",
            fields,
            shard_by=ENGINE_KEYS,
            by_period=False,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_NORMAL).selectExpr(*DELIVERY_COLUMNS, *SENSORS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.seen.first_deliveries(batch, batch_id) as new_readings:
            batch_stats = _compute_sensor_moments(new_readings, list(ENGINE_KEYS))
            merge_batch_aggregates(
                self.baselines, batch_stats, batch_id, _MOMENT_MERGE_EXPRS
            )

    def result(self) -> DataFrame:
        """Return the baselines in the schema expected by ``Baselines.from_table``."""
        return self.baselines.read().selectExpr(
            "engine_id",
            "sensor",
            _STORED_MOMENTS.size,
            f"{_STORED_MOMENTS.mean} AS baseline_mean",
            f"{_STORED_MOMENTS.std} AS baseline_std",
        )


class SlidingStats(StreamJob):
    """Maintains each sensor's moments over sliding windows in ``sliding_stats``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, output)
        self.window = f"window(ts, '{length}', '{slide}')"
        self.seen = AppendOnlyTable(spark, f"{output}/seen")
        self.windows = PartitionedTable(
            spark,
            f"{output}/sliding_stats",
            f"engine_id string, sensor string, window_start timestamp, {_STORED_FIELDS}, day date",
            shard_by=ENGINE_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped(stream).selectExpr(*DELIVERY_COLUMNS, *SENSORS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.seen.first_deliveries(batch, batch_id) as new_readings:
            windowed = new_readings.selectExpr(
                "engine_id", *SENSORS, f"{self.window}.start AS window_start"
            )
            batch_stats = _compute_sensor_moments(
                windowed, ["engine_id", "window_start"]
            )
            stats_with_day = batch_stats.selectExpr(
                "*", f"{utc_date('window_start')} AS day"
            )
            merge_batch_aggregates(
                self.windows, stats_with_day, batch_id, _MOMENT_MERGE_EXPRS
            )

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "engine_id",
            "sensor",
            "window_start",
            _STORED_MOMENTS.size,
            f"{round_half_even_with_tolerance(_STORED_MOMENTS.mean, 6, within=5e-11)} AS mean_value",
            f"{round_half_even_with_tolerance(_STORED_MOMENTS.std, 6, within=5e-11)} AS std_value",
        )


class MetricPublisher(StreamJob):
    """Appends each reading's metric points to ``metrics`` once and maintains their aggregates in ``hourly_metrics``."""

    def __init__(self, spark: SparkSession, output: str, specs: Specs = DEFAULT_SPECS):
        super().__init__(spark, output, specs)
        self.points = AppendOnlyTable(
            spark, f"{output}/metrics", f"{READING_POINT_FIELDS}, day date"
        )
        self.hours = PartitionedTable(
            spark,
            f"{output}/hourly_metrics",
            "engine_id string, metric_name string, hour_start timestamp, sample_count bigint, value_sum double, "
            "min_value double, max_value double, batch_id bigint, day date",
            shard_by=ENGINE_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_health(filter_timestamped(stream), self.specs).selectExpr(
            *DELIVERY_COLUMNS, "health_score", *SENSOR_METRICS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_exprs = {
            **sums(["sample_count", "value_sum"]),
            "min_value": "least(old.min_value, new.min_value)",
            "max_value": "greatest(old.max_value, new.max_value)",
        }
        # Every reading produces a health score point, so the metrics table itself can be used for deduplication.
        with cached(self.points.unseen(batch, batch_id)) as new_readings:
            points = build_reading_metrics(new_readings).selectExpr(
                "*", f"{utc_date('ts')} AS day"
            )
            batch_stats = aggregate(
                points,
                [
                    "engine_id",
                    "metric_name",
                    f"{period_start('ts', HOUR)} AS hour_start",
                    "day",
                ],
                "count(*) AS sample_count",
                "sum(metric_value) AS value_sum",
                "min(metric_value) AS min_value",
                "max(metric_value) AS max_value",
            )
            merge_batch_aggregates(self.hours, batch_stats, batch_id, merge_exprs)
            self.points.append(points, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "engine_id",
            "metric_name",
            "hour_start",
            "sample_count",
            "value_sum / sample_count AS mean_value",
            "min_value",
            "max_value",
        )
