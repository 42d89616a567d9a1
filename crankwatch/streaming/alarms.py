"""Maintain the low-health alarm history for live feeds, correcting it when late data arrives."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.alarms import (
    WINDOW_END,
    WINDOW_KEY,
    WINDOW_START,
    alarm_state,
    is_below_alarm_threshold,
)
from crankwatch.analysis.metrics import HEALTH_METRIC, validate_metric_points
from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import MINUTE, elapsed_micros
from crankwatch.functions.health import SCORE_HUNDREDTHS, mean_score
from crankwatch.operators.frames import aggregate, over
from crankwatch.session import cached, run_concurrently
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, Specs
from crankwatch.sinks.table import PartitionedTable, period_of
from crankwatch.sources.tables import filter_timestamped
from crankwatch.streaming.job import (
    DELIVERY_COLUMNS,
    ROW_DAY_EXPR,
    AppendOnlyTable,
    StreamJob,
    merge_batch_aggregates,
    sums,
)

ALLOWED_LATENESS = 10 * MINUTE

_ENGINE_DAY_KEYS = ["engine_id", "day"]
_MONTH_EXPR = "trunc(day, 'MONTH') AS month"


class HealthAlarm(StreamJob):
    """Writes a row to ``notifications`` for every window in which an engine's alarm changes state.

    ``windows`` holds the underlying aggregates. A late reading updates its window and may also change the
    notification for the engine's next window, which can be days later. ``closing_states`` holds each engine's
    end-of-day state, so only the affected days are recomputed.
    """

    def __init__(self, spark: SparkSession, output: str, specs: Specs = DEFAULT_SPECS):
        super().__init__(spark, output, specs)
        key_fields = "engine_id string, window_start timestamp"
        self.seen = AppendOnlyTable(spark, f"{output}/seen")
        window_schema = f"{key_fields}, readings bigint, hundredths bigint, batch_id bigint, day date"
        closing_schema = (
            "engine_id string, day date, is_low boolean, batch_id bigint, month date"
        )
        notification_schema = f"{key_fields}, new_state string, readings bigint, avg_health_score double, day date"
        self.windows = PartitionedTable(
            spark, f"{output}/windows", window_schema, shard_by=ENGINE_KEYS
        )
        self.closing_states = PartitionedTable(
            spark, f"{output}/closing_states", closing_schema, shard_by=ENGINE_KEYS
        )
        self.notifications = PartitionedTable(
            spark, f"{output}/notifications", notification_schema, shard_by=ENGINE_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_health(filter_timestamped(stream), self.specs).selectExpr(
            *DELIVERY_COLUMNS, f"{SCORE_HUNDREDTHS} AS hundredths"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.seen.first_deliveries(batch, batch_id) as new_readings:
            delta = aggregate(
                new_readings,
                ["engine_id", WINDOW_START, "day"],
                "count(*) AS readings",
                "sum(hundredths) AS hundredths",
            )
            merge_batch_aggregates(
                self.windows, delta, batch_id, sums(["readings", "hundredths"])
            )
            self._close_days(self.windows.partitions_of(new_readings), batch_id)
            self._notify(self._states_around(new_readings, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.notifications.read().drop("day")

    def _windows_of(self, partitions: set[str]) -> DataFrame:
        return (
            self.windows.read(partitions)
            .selectExpr(
                "*", f"{mean_score('hundredths', 'readings')} AS avg_health_score"
            )
            .selectExpr(
                "*", f"{is_below_alarm_threshold('avg_health_score')} AS is_low"
            )
        )

    def _close_days(self, partitions: set[str], batch_id: int) -> None:
        last_state_exprs = [
            "max_by(is_low, window_start) AS is_low",
            "max(batch_id) AS batch_id",
        ]
        states = aggregate(
            self._windows_of(partitions), _ENGINE_DAY_KEYS, *last_state_exprs
        )
        self.closing_states.upsert(
            states.filter(f"batch_id = {batch_id}").selectExpr("*", _MONTH_EXPR),
            _ENGINE_DAY_KEYS,
        )

    def _states_around(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        """Read the closing states of shards with new readings, from the last stored month before the oldest reading.

        Earlier months are read only if an engine has no prior day in that range, because it is new or was long idle.
        """
        table = self.closing_states
        changed = table.partitions_of(new_readings.selectExpr("engine_id", _MONTH_EXPR))
        months = table.periods()
        older_months = [
            month for month in months if changed and month < period_of(min(changed))
        ][:-1]
        states = table.read(table.same_shards(changed, months[len(older_months) :]))
        first_days = aggregate(states, ENGINE_KEYS, "min_by(batch_id, day) AS batch_id")
        if older_months and not first_days.filter(f"batch_id = {batch_id}").isEmpty():
            return table.read(table.same_shards(changed, months))
        return states

    def _notify(self, states: DataFrame, batch_id: int) -> None:
        window_spec = over(ENGINE_KEYS, ["day"])
        affected_days = states.selectExpr(
            *_ENGINE_DAY_KEYS,
            f"lag(is_low, 1, false) {window_spec} AS opens_low",
            f"{batch_id} IN (batch_id, lag(batch_id) {window_spec}) AS is_affected",
        ).filter("is_affected")
        with cached(affected_days):
            transitions = (
                self._windows_of(self.windows.partitions_of(affected_days))
                .join(affected_days, _ENGINE_DAY_KEYS)
                .selectExpr(
                    "*",
                    f"coalesce(lag(is_low) {over(_ENGINE_DAY_KEYS, ['window_start'])}, opens_low) AS was_low",
                )
                .filter("is_low != was_low")
                .selectExpr("*", f"{alarm_state('avg_health_score')} AS new_state")
                .selectExpr(*self.notifications.columns)
            )
            self.notifications.merge(
                affected_days,
                lambda existing: existing.join(
                    affected_days, _ENGINE_DAY_KEYS, "left_anti"
                ).unionByName(transitions),
            )


class MetricAlarm(StreamJob):
    """Evaluates the alarm on published scores, accepting points up to ten minutes after their window ends.

    Lateness is based on each point's own ``received_at``, so replays and backlogs do not affect it. ``windows``
    holds each window's aggregates and state, and ``set_aside`` quarantines late and invalid points with a reason.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        delivery_schema = (
            "point_id bigint, engine_id string, received_at timestamp, day date"
        )
        self.seen = AppendOnlyTable(spark, f"{output}/seen", delivery_schema)
        self.set_aside = AppendOnlyTable(
            spark,
            f"{output}/set_aside",
            "point_id bigint, engine_id string, metric_value double, ts timestamp, received_at timestamp, "
            "reason string, day date",
        )
        self.windows = PartitionedTable(
            spark,
            f"{output}/windows",
            "engine_id string, window_start timestamp, timely_points bigint, late_points bigint, score_sum double, "
            "alarm_state string, batch_id bigint, day date",
            shard_by=ENGINE_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = f"{elapsed_micros(WINDOW_END, 'received_at')} > {ALLOWED_LATENESS}"
        return (
            validate_metric_points(stream.filter(f"metric_name = '{HEALTH_METRIC}'"))
            .selectExpr("*", WINDOW_START, f"{ROW_DAY_EXPR} AS day")
            .selectExpr(
                "* EXCEPT (metric_name, flaw)",
                f"coalesce(flaw, if({is_late}, 'late', NULL)) AS reason",
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_exprs = sums(["timely_points", "late_points", "score_sum"])
        merge_exprs["alarm_state"] = alarm_state(
            f"try_divide({merge_exprs['score_sum']}, {merge_exprs['timely_points']})"
        )

        with self.seen.first_deliveries(batch, batch_id) as new_points:
            delta = aggregate(
                new_points.filter("reason IS NULL OR reason = 'late'"),
                [*WINDOW_KEY, "day"],
                "count_if(reason IS NULL) AS timely_points",
                "count(reason) AS late_points",
                "sum(if(reason IS NULL, metric_value, 0D)) AS score_sum",
            ).selectExpr(
                "*",
                f"{alarm_state('try_divide(score_sum, timely_points)')} AS alarm_state",
            )
            run_concurrently(
                self.spark,
                lambda: merge_batch_aggregates(
                    self.windows, delta, batch_id, merge_exprs
                ),
                lambda: self.set_aside.append(
                    new_points.filter("reason IS NOT NULL"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            *WINDOW_KEY,
            "timely_points",
            "late_points",
            "try_divide(score_sum, timely_points) AS avg_health_score",
            "alarm_state",
        )
