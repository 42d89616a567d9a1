"""Streaming jobs for live monitoring: anomaly detection, alert sessionization and each engine's latest state."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.anomalies import (
    anomaly_events,
    count_sensors_reaching_threshold,
)
from crankwatch.analysis.baselines import Baselines
from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import (
    MINUTE,
    SECOND,
    elapsed_micros,
    to_micros,
    period_index,
    add_micros,
    utc_date,
)
from crankwatch.functions.health import IS_ALERT, health_status
from crankwatch.operators.frames import aggregate, filter_without_pushdown
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    SENSORS,
    Specs,
    Thresholds,
)
from crankwatch.sinks.table import PartitionedTable, period_of
from crankwatch.sources.tables import filter_timestamped
from crankwatch.streaming.job import (
    DELIVERY_COLUMNS,
    AppendOnlyTable,
    StreamJob,
    merge_batch_aggregates,
)

log = logging.getLogger(__name__)

BURST_GAP = 10 * MINUTE


class AnomalyDetector(StreamJob):
    """Scores the stream against fixed ``baselines`` and appends each anomaly to ``anomalies`` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        baselines: Baselines,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, output)
        self.baselines = baselines
        self.thresholds = thresholds
        self.anomalies = AppendOnlyTable(
            spark,
            f"{output}/anomalies",
            "reading_id bigint, sensor string, engine_id string, ts timestamp, sensor_value double, zscore double, "
            "severity string, day date",
            found_by="ts",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped(stream).selectExpr(*DELIVERY_COLUMNS, *SENSORS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.baselines.is_empty:
            log.warning(
                "no engine has a baseline, so nothing in batch %d can be flagged",
                batch_id,
            )
            return
        # Duplicates score identically, so it is enough to deduplicate flagged readings against the stored events.
        zscored = self.baselines.with_zscores(batch)
        flagged = filter_without_pushdown(
            zscored,
            f"{count_sensors_reaching_threshold(zscored, self.thresholds.warning)} > 0",
        )
        events = anomaly_events(
            self.anomalies.unseen(flagged, batch_id), self.thresholds
        )
        self.anomalies.append(
            events.selectExpr("*", f"{utc_date('ts')} AS day"), batch_id
        )

    def result(self) -> DataFrame:
        return self.anomalies.read().drop("day")


class AlertBursts(StreamJob):
    """Groups an engine's alerts that are at most ten minutes apart into sessions, one row each in ``bursts``.

    Bursts are partitioned by end day. New alerts can only extend or merge bursts that end shortly before
    them or later, so earlier days are never read, and only partitions with a nearby burst are rewritten.
    """

    def __init__(self, spark: SparkSession, output: str, specs: Specs = DEFAULT_SPECS):
        super().__init__(spark, output, specs)
        self.seen = AppendOnlyTable(spark, f"{output}/seen")
        self.bursts = PartitionedTable(
            spark,
            f"{output}/bursts",
            "engine_id string, start_ts timestamp, end_ts timestamp, alerts bigint, min_health_score double, "
            "batch_id bigint, end_day date",
            shard_by=ENGINE_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        alerts = filter_without_pushdown(
            with_health(filter_timestamped(stream), self.specs), IS_ALERT
        )
        return alerts.selectExpr(*DELIVERY_COLUMNS, "health_score")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.seen.first_deliveries(batch, batch_id) as new_alerts:
            self._extend(new_alerts, batch_id)

    def result(self) -> DataFrame:
        return self.bursts.read().drop("batch_id", "end_day")

    def _extend(self, alerts: DataFrame, batch_id: int) -> None:
        # Alerts in one gap-sized time bucket always share a burst, so pre-aggregate to at most 144 rows per engine-day.
        partial_bursts = aggregate(
            alerts,
            ["engine_id", f"{period_index('ts', BURST_GAP)} AS period"],
            "min(ts) AS start_ts",
            "max(ts) AS end_ts",
            "count(*) AS alerts",
            "min(health_score) AS min_health_score",
            f"{batch_id}L AS batch_id",
        )

        def merge_bursts(existing: DataFrame) -> DataFrame:
            # On replay, a burst with this batch's ID already includes the partial bursts in its time range.
            periods = f"sequence({period_index('start_ts', BURST_GAP)}, {period_index('end_ts', BURST_GAP)})"
            applied = existing.filter(f"batch_id = {batch_id}").selectExpr(
                "engine_id", f"explode({periods}) AS period"
            )
            pending = partial_bursts.join(
                applied, ["engine_id", "period"], "left_anti"
            ).drop("period")
            return _merge_spans_into_sessions(
                pending.unionByName(existing.drop("end_day"))
            )

        self.bursts.rewrite(
            self._partitions_near(alerts) if self.bursts.periods() else set(),
            merge_bursts,
        )

    def _partitions_near(self, alerts: DataFrame) -> set[str]:
        """Return the partitions with a burst within ``BURST_GAP`` of any daily range of its engine's new alerts."""
        time_ranges = aggregate(
            alerts,
            ["engine_id", "day"],
            f"{add_micros('min(ts)', -BURST_GAP)} AS earliest",
            f"{add_micros('max(ts)', BURST_GAP)} AS latest",
        )
        start_partitions = self.bursts.partitions_of(
            time_ranges.selectExpr("engine_id", f"{utc_date('earliest')} AS end_day")
        )
        days = [
            day
            for day in self.bursts.periods()
            if start_partitions and day >= period_of(min(start_partitions))
        ]
        candidates = self.bursts.read(self.bursts.same_shards(start_partitions, days))
        overlapping = candidates.join(time_ranges, "engine_id").filter(
            "start_ts <= latest AND end_ts >= earliest"
        )
        return self.bursts.partitions_of(overlapping)


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    gap_micros = f"({elapsed_micros('start_ts', 'end_ts')} + {BURST_GAP})"
    gap_duration = f"make_interval(0, 0, 0, 0, 0, int({gap_micros} DIV {MINUTE}), decimal({gap_micros} % {MINUTE}) / {SECOND})"
    return aggregate(
        spans,
        ["engine_id", f"session_window(start_ts, {gap_duration})"],
        "min(start_ts) AS start_ts",
        "max(end_ts) AS end_ts",
        "sum(alerts) AS alerts",
        "min(min_health_score) AS min_health_score",
        "max(batch_id) AS batch_id",
    ).selectExpr("*", f"{utc_date('end_ts')} AS end_day")


class EngineStateTracker(StreamJob):
    """Maintains one row per engine in ``engine_state`` with its latest reading and last alert timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        silent_after: timedelta = timedelta(hours=8),
    ):
        super().__init__(spark, output, specs)
        self.silent_after = silent_after
        self.state = PartitionedTable(
            spark,
            f"{output}/engine_state",
            "engine_id string, latest struct<ts: timestamp, reading_id: bigint, health_score: double>, "
            "last_alert_ts timestamp, batch_id bigint",
            shard_by=ENGINE_KEYS,
            by_period=False,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_health(filter_timestamped(stream), self.specs).selectExpr(
            "engine_id", "ts", "reading_id", "health_score"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Max aggregates are unaffected by duplicates and arrival order, so no deduplication is needed.
        delta = aggregate(
            batch,
            ENGINE_KEYS,
            "max(struct(ts, reading_id, health_score)) AS latest",
            f"max(if({IS_ALERT}, ts, NULL)) AS last_alert_ts",
        )
        merge_exprs = {
            name: f"greatest(old.{name}, new.{name})"
            for name in ("latest", "last_alert_ts")
        }
        merge_batch_aggregates(self.state, delta, batch_id, merge_exprs)

    def result(self) -> DataFrame:
        """Return each engine's state, marked silent if it lags the fleet's latest reading by over ``silent_after``."""
        engines = self.state.read()
        return engines.withColumn(
            "fleet_ts", engines.selectExpr("max(latest.ts)").scalar()
        ).selectExpr(
            "engine_id",
            "latest.reading_id",
            "latest.ts",
            "latest.health_score",
            f"{health_status('latest.health_score')} AS health_status",
            "last_alert_ts",
            f"{elapsed_micros('latest.ts', 'fleet_ts')} > {to_micros(self.silent_after)}L AS is_silent",
        )
