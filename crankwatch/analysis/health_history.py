"""Time-series analysis of health scores. Duplicate rows count once."""

from pyspark.sql import DataFrame

from crankwatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    period_index,
)
from crankwatch.functions.health import status_name, status_rank
from crankwatch.functions.numeric import round_half_even_with_tolerance
from crankwatch.operators.frames import aggregate, over, stack_expr
from crankwatch.operators.running import with_ewma
from crankwatch.operators.slices import with_slices
from crankwatch.operators.spells import find_streaks
from crankwatch.settings import ENGINE_KEYS, READING_ORDER, RUN_KEYS
from crankwatch.sources.tables import filter_timestamped


def _build_score_series(scored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return with_slices(
        filter_timestamped(scored).selectExpr(*keys, *READING_ORDER, "health_score"),
        keys,
    )


def time_in_status(scored: DataFrame) -> DataFrame:
    """Return the streak count, total duration and longest streak duration per engine and status.

    A reading lasts until the next one, capped at one minute; a longer gap ends the streak.
    """
    streaks = find_streaks(
        _build_score_series(scored, ENGINE_KEYS),
        ENGINE_KEYS,
        status_rank("health_score"),
        max_gap=MINUTE,
    )
    duration_expr = f"{elapsed_micros('start_ts', 'end_ts')} + least({elapsed_micros('end_ts', 'next_ts')}, {MINUTE}L)"
    return aggregate(
        streaks,
        ["engine_id", f"{status_name('state')} AS health_status"],
        "count(*) AS spells",
        f"sum({duration_expr}) / {SECOND} AS total_seconds",
        f"max({duration_expr}) / {SECOND} AS longest_spell_seconds",
    )


def status_transitions(scored: DataFrame) -> DataFrame:
    """Return the count, distinct engine count and probability of each status transition within runs."""
    streaks = find_streaks(
        _build_score_series(scored, RUN_KEYS), RUN_KEYS, status_rank("health_score")
    )
    transitions_expr = stack_expr(
        [["state", "length - 1"], ["next_state", "1L"]], ["to_state", "steps"]
    )
    transitions = streaks.selectExpr("engine_id", "state", transitions_expr).filter(
        "to_state IS NOT NULL AND steps > 0"
    )
    return aggregate(
        transitions,
        [
            f"{status_name('state')} AS from_status",
            f"{status_name('to_state')} AS to_status",
        ],
        "sum(steps) AS transitions",
        "count(DISTINCT engine_id) AS engines",
    ).selectExpr(
        "*", f"transitions / sum(transitions) {over(['from_status'])} AS probability"
    )


def smoothed_health(scored: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each reading with its engine's exponentially smoothed score (EWMA), carried across runs and gaps."""
    smoothed_df = with_ewma(
        _build_score_series(scored, ENGINE_KEYS),
        ENGINE_KEYS,
        READING_ORDER,
        "health_score",
        alpha,
    )
    rounded_expr = round_half_even_with_tolerance("smoothed", 6, within=5e-11)
    return smoothed_df.selectExpr(
        "reading_id",
        "engine_id",
        "ts",
        "health_score",
        f"{rounded_expr} AS smoothed_score",
    )


def downsample_timeline(scored: DataFrame) -> DataFrame:
    """Downsample for line charts, keeping the first, last, lowest- and highest-scoring reading per engine and hour."""
    return explode_timeline_points(aggregate_hourly_timeline(scored))


def aggregate_hourly_timeline(scored: DataFrame, *extra_agg_exprs: str) -> DataFrame:
    """Return an array of timeline ``points`` and any extra aggregates per engine and ``hour``."""
    point_expr = "struct(ts, reading_id, health_score) AS point"
    point_agg_exprs = [
        "min(point)",
        "max(point)",
        "min(struct(health_score, point)).point",
        "min(struct(-health_score, point)).point",
    ]
    return aggregate(
        filter_timestamped(scored).selectExpr("*", point_expr),
        [f"{period_index('ts', HOUR)} AS hour", "engine_id"],
        f"array_distinct(array({', '.join(point_agg_exprs)})) AS points",
        *extra_agg_exprs,
    )


def explode_timeline_points(hourly_df: DataFrame) -> DataFrame:
    """Explode the output of ``aggregate_hourly_timeline`` into one row per point."""
    return hourly_df.selectExpr("engine_id", "inline_outer(points)").selectExpr(
        "reading_id", "engine_id", "ts", "health_score"
    )
