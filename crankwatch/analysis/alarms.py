"""Low-health alarms, raised when an engine's five-minute mean score is below 60. Duplicate rows count once."""

from pyspark.sql import DataFrame

from crankwatch.analysis.metrics import (
    HEALTH_METRIC,
    POINT_ORDER,
    SENSOR_METRICS,
    filter_valid_points,
)
from crankwatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    period_start,
    add_micros,
)
from crankwatch.functions.health import round_for_comparison, mean_score
from crankwatch.operators.frames import aggregate
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.running import with_preceding_max
from crankwatch.operators.slices import (
    with_daily_slices,
    with_slices,
    deduplicate_with_locality,
)
from crankwatch.operators.spells import FIRST_READING, StreakAggregate, find_streaks
from crankwatch.session import materialize
from crankwatch.settings import ENGINE_KEYS, READING_ORDER, RUN_KEYS
from crankwatch.sources.tables import filter_timestamped

ALARM_WINDOW_MICROS = 5 * MINUTE
ALARM_THRESHOLD = 60
CONTEXT_LOOKBACK = HOUR

WINDOW_START = f"{period_start('ts', ALARM_WINDOW_MICROS)} AS window_start"
WINDOW_END = add_micros("window_start", ALARM_WINDOW_MICROS)
WINDOW_KEY = ("engine_id", "window_start")


def is_below_alarm_threshold(mean_expr: str) -> str:
    """Return a SQL predicate for a window mean strictly below the alarm threshold of 60."""
    return f"({round_for_comparison(mean_expr)} < {ALARM_THRESHOLD})"


def alarm_state(mean_expr: str) -> str:
    """Return a SQL expression for the state: ``'ALARM'``, ``'OK'``, or ``'INSUFFICIENT_DATA'`` for a null mean."""
    return f"CASE WHEN {mean_expr} IS NULL THEN 'INSUFFICIENT_DATA' WHEN {is_below_alarm_threshold(mean_expr)} THEN 'ALARM' ELSE 'OK' END"


def aggregate_health_windows(scored: DataFrame) -> DataFrame:
    """Return the reading count, mean score and minimum score per engine and non-empty tumbling window."""
    deduplicated_df = deduplicate_with_locality(
        filter_timestamped(scored).selectExpr(
            "engine_id", *READING_ORDER, "health_score"
        )
    )
    return aggregate(
        deduplicated_df.selectExpr("*", WINDOW_START),
        WINDOW_KEY,
        f"{WINDOW_END} AS window_end",
        "count(*) AS readings",
        f"{mean_score()} AS avg_health_score",
        "min(health_score) AS min_health_score",
    )


def get_low_health_windows(scored: DataFrame) -> DataFrame:
    """Return the windows whose mean score is below the alarm threshold."""
    return aggregate_health_windows(scored).filter(
        is_below_alarm_threshold("avg_health_score")
    )


def get_alarm_transitions(scored: DataFrame) -> DataFrame:
    """Return the windows where an engine's alarm state changes. Engines start OK, and empty windows are ignored."""
    windows = with_daily_slices(aggregate_health_windows(scored), "window_start")
    # Pack the start time with the state in the lowest bit, so the max over preceding windows gives the previous state.
    start_and_state = f"2 * unix_seconds(window_start) + int({is_below_alarm_threshold('avg_health_score')})"
    return (
        with_preceding_max(
            materialize(windows), ENGINE_KEYS, ["window_start"], start_and_state
        )
        .filter(
            f"int({is_below_alarm_threshold('avg_health_score')}) != pmod(coalesce(earlier_max, 0), 2)"
        )
        .selectExpr(
            *WINDOW_KEY,
            f"{alarm_state('avg_health_score')} AS new_state",
            "readings",
            "avg_health_score",
        )
    )


def fault_alarm_coverage(scored: DataFrame) -> DataFrame:
    """Return each episode of consecutive recorded faults in a run, with the first alarm covering any of its readings."""
    alarm_lookup = Lookup(
        get_low_health_windows(scored).selectExpr(*WINDOW_KEY, "window_end"), WINDOW_KEY
    )
    sliced_df = with_slices(
        filter_timestamped(scored).selectExpr(
            *RUN_KEYS, *READING_ORDER, "fault_injected"
        ),
        RUN_KEYS,
    )
    episodes = find_streaks(
        alarm_lookup.join(sliced_df.selectExpr("*", WINDOW_START), "left"),
        RUN_KEYS,
        "if(fault_injected, true, NULL)",
        [FIRST_READING, StreakAggregate("alarm_at", "min", "window_end")],
    )
    return episodes.selectExpr(
        *RUN_KEYS,
        "first_reading_id",
        "start_ts",
        "end_ts",
        "length AS readings",
        "alarm_at",
        f"{elapsed_micros('start_ts', 'alarm_at')} / {SECOND} AS delay_seconds",
    )


def _find_low_health_intervals(points: DataFrame) -> DataFrame:
    """Find streaks of low-health windows in the published scores, timestamped by window end."""
    scores = filter_valid_points(points).filter(f"metric_name = '{HEALTH_METRIC}'")
    windows = aggregate(
        deduplicate_with_locality(
            scores.drop("metric_name", "received_at"), order=POINT_ORDER
        ).selectExpr("*", WINDOW_START),
        ["engine_id", f"{WINDOW_END} AS window_end"],
        "avg(metric_value) AS mean",
    )
    return find_streaks(
        with_daily_slices(windows, "window_end"),
        ENGINE_KEYS,
        f"if({is_below_alarm_threshold('mean')}, true, NULL)",
        [
            StreakAggregate("first_mean", "first", "mean"),
            StreakAggregate("worst_mean", "min", "mean"),
        ],
        order=["window_end"],
    )


def find_alarm_incidents(points: DataFrame) -> DataFrame:
    """Return each incident in the published scores, with its open and clear times and its lowest window mean."""
    return _find_low_health_intervals(points).selectExpr(
        "engine_id",
        "start_ts AS opened_at",
        "next_ts AS cleared_at",
        f"{elapsed_micros('start_ts', 'next_ts')} DIV {MINUTE} AS duration_minutes",
        "length AS low_windows",
        "worst_mean AS worst_avg",
    )


def get_alarm_sensor_context(points: DataFrame) -> DataFrame:
    """Return each raised alarm with the latest value of each sensor metric in the preceding hour.

    Points are pre-aggregated per window, so an alarm joins at most twelve rows regardless of the reporting rate.
    """
    latest_metrics = aggregate(
        filter_valid_points(points).filter(
            f"metric_name IN ({', '.join(map(repr, SENSOR_METRICS.values()))})"
        ),
        [WINDOW_START, "engine_id"],
        *(
            f"max(struct(ts, point_id, metric_value)) FILTER (WHERE metric_name = '{metric}') AS {sensor}"
            for sensor, metric in SENSOR_METRICS.items()
        ),
    )
    window_starts = ", ".join(
        add_micros("start_ts", -offset)
        for offset in range(
            ALARM_WINDOW_MICROS, CONTEXT_LOOKBACK + 1, ALARM_WINDOW_MICROS
        )
    )
    alarms = _find_low_health_intervals(points).selectExpr(
        "engine_id",
        "start_ts AS alarm_at",
        "first_mean",
        f"explode(array({window_starts})) AS window_start",
    )
    return aggregate(
        alarms.join(latest_metrics, list(WINDOW_KEY), "left"),
        ["engine_id", "alarm_at"],
        "max(first_mean) AS avg_health_score",
        *(f"max({sensor}).metric_value AS {sensor}" for sensor in SENSOR_METRICS),
    )
