"""Health score summaries by engine, run and period. Input rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crankwatch.functions.clock import (
    HOUR,
    calendar_labels,
    elapsed_micros,
    period_start,
    utc_date,
    format_utc,
)
from crankwatch.functions.health import (
    IS_ALERT,
    SCORE_HUNDREDTHS,
    STATUS_COUNT_COLUMNS,
    STATUSES,
    round_for_comparison,
    kpi_status,
    mean_score,
    report_tier,
    rounded_mean_score,
    status_counts,
)
from crankwatch.functions.numeric import exact_ratio
from crankwatch.operators.frames import (
    aggregate,
    filter_without_pushdown,
    top_n_per_group,
    over,
    stack_expr,
)
from crankwatch.session import materialize
from crankwatch.settings import ENGINE_KEYS
from crankwatch.sources.tables import filter_timestamped

WATCH_DURATION = 4 * HOUR
RECENT_ALERT_COUNT = 15
ALERT_SENSORS = ("temperature_exhaust", "pressure_lube", "vibration_rms")

# SQL predicate that identifies each fault type.
FAULT_CONDITIONS = {
    "overheating": "temperature_exhaust >= 410",
    "low_lube_pressure": "pressure_lube <= 2.5",
    "high_vibration": "vibration_rms >= 7",
}


def status_distribution(
    scored_df: DataFrame, keys: Sequence[str] = ENGINE_KEYS
) -> DataFrame:
    """Return each group's reading count and percentage for all five statuses, including zero counts."""
    if "health_status" not in scored_df.columns:
        raise ValueError(
            "the readings have no health_status; score them with with_health first"
        )
    return unpivot_status_counts(aggregate(scored_df, keys, *status_counts()), keys)


def unpivot_status_counts(
    counts_df: DataFrame, keys: Sequence[str] = ENGINE_KEYS
) -> DataFrame:
    """Unpivot the five pre-aggregated status counts into the ``status_distribution`` schema."""
    unpivot_expr = stack_expr(
        [
            [repr(status), str(rank), STATUS_COUNT_COLUMNS[status]]
            for rank, status in enumerate(STATUSES, start=1)
        ],
        ["health_status", "status_order", "readings"],
    )
    return counts_df.selectExpr(
        *keys, unpivot_expr, f"{' + '.join(STATUS_COUNT_COLUMNS.values())} AS total"
    ).selectExpr(
        "* EXCEPT (total)",
        f"{exact_ratio('100 * readings', 'total', 1)} AS share_percent",
    )


def summarize_scores(
    scored_df: DataFrame, keys: Sequence[str] = ENGINE_KEYS
) -> DataFrame:
    """Return the reading count, mean and minimum score, and status counts for each group."""
    return aggregate(
        scored_df, keys, "count(health_score) AS readings", *score_agg_exprs()
    )


def score_agg_exprs() -> list[str]:
    """Return aggregate expressions for the mean score (two decimals), minimum score and five status counts."""
    return [
        f"{rounded_mean_score()} AS avg_health_score",
        "min(health_score) AS min_health_score",
        *status_counts(),
    ]


def recent_alerts(scored_df: DataFrame, count: int = RECENT_ALERT_COUNT) -> DataFrame:
    """Return each engine's latest ``count`` readings with status CAUTION or worse, numbered oldest first."""
    output_columns = [
        "reading_id",
        "ts",
        "health_score",
        "health_status",
        *ALERT_SENSORS,
    ]
    alerts_df = filter_without_pushdown(
        filter_timestamped(scored_df), IS_ALERT
    ).selectExpr("engine_id", *output_columns)
    return top_n_per_group(
        alerts_df, ENGINE_KEYS, ["ts DESC", "reading_id DESC"], count
    ).selectExpr(
        "engine_id",
        f"row_number() {over(ENGINE_KEYS, ['place DESC'])} AS alert_no",
        *output_columns,
    )


def summarize_watches(scored_df: DataFrame) -> DataFrame:
    """Summarize each engine's four-hour watches, with the time of the lowest score and the previous watch's mean."""
    # Pack the score and the offset within the watch into one number, so min() finds the earliest lowest score.
    packed_score_offset = f"{SCORE_HUNDREDTHS} * {WATCH_DURATION}L + pmod(unix_micros(ts), {WATCH_DURATION}L)"
    watches_df = aggregate(
        filter_timestamped(scored_df),
        ["engine_id", f"{period_start('ts', WATCH_DURATION)} AS watch_start"],
        "count(*) AS readings",
        f"count_if({IS_ALERT}) AS alert_readings",
        "min(health_score) AS min_health_score",
        f"min({packed_score_offset}) % {WATCH_DURATION}L AS worst_offset",
        f"{mean_score()} AS avg_health_score",
    )
    engine_window = over(ENGINE_KEYS, ["watch_start"])
    is_consecutive = f"{elapsed_micros(f'lag(watch_start) {engine_window}', 'watch_start')} = {WATCH_DURATION}L"
    return watches_df.selectExpr(
        "* EXCEPT (worst_offset, avg_health_score)",
        "timestamp_micros(unix_micros(watch_start) + worst_offset) AS worst_ts",
        "avg_health_score",
        f"{kpi_status('avg_health_score')} AS kpi_status",
        f"if({is_consecutive}, lag(avg_health_score) {engine_window}, NULL) AS previous_avg",
    )


def compute_daily_stats(scored_df: DataFrame) -> DataFrame:
    """Compute the report period, summary statistics, score tier and status counts per engine and UTC day."""
    return aggregate(
        filter_timestamped(scored_df),
        ["engine_id", f"{utc_date('ts')} AS report_date"],
        f"{format_utc('min(ts)')} AS period_start",
        f"{format_utc('max(ts)')} AS period_end",
        "count(*) AS total_readings",
        "count_if(fault_injected) AS fault_events",
        "min(health_score) AS min_health_score",
        f"{mean_score()} AS avg_health_score",
        f"{report_tier(mean_score())} AS score_tier",
        *status_counts(),
    )


def _aggregate_by_engine_day(scored_df: DataFrame) -> DataFrame:
    return aggregate(
        filter_timestamped(scored_df),
        ["engine_id", f"{utc_date('ts')} AS reading_date"],
        "count(*) AS readings",
        "count_if(fault_injected) AS faults",
        "min(health_score) AS min_health_score",
        f"sum({SCORE_HUNDREDTHS}) AS hundredths",
    )


def rank_worst_engines_daily(scored_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` engines with the lowest mean score each day, along with the fleet mean."""
    daily_df = materialize(_aggregate_by_engine_day(scored_df))
    fleet_avg_df = aggregate(
        daily_df,
        ["reading_date"],
        f"{mean_score('sum(hundredths)', 'sum(readings)')} AS fleet_avg",
    )
    engine_avg_df = daily_df.selectExpr(
        "*", f"{mean_score('hundredths', 'readings')} AS avg_health_score"
    )
    return (
        top_n_per_group(
            engine_avg_df,
            ["reading_date"],
            [round_for_comparison("avg_health_score"), "engine_id"],
            count,
        )
        .join(fleet_avg_df, "reading_date")
        .selectExpr(
            "reading_date",
            "place",
            "engine_id",
            "readings",
            "avg_health_score",
            "fleet_avg",
        )
    )


def build_calendar_rollup(scored_df: DataFrame) -> DataFrame:
    """Compute daily, monthly and overall totals per engine and for the fleet (null ``engine_id``).

    The levels are rolled up from daily totals, so each reading is aggregated only once.
    """
    levels_df = (
        _aggregate_by_engine_day(scored_df)
        .selectExpr(
            "* EXCEPT (engine_id)", "explode(array(engine_id, NULL)) AS engine_id"
        )
        .selectExpr("*", f"explode({calendar_labels('reading_date')}) AS period_label")
    )
    return aggregate(
        levels_df,
        ["engine_id", "period_label"],
        "sum(readings) AS readings",
        "sum(faults) AS faults",
        "min(min_health_score) AS min_health_score",
        f"{mean_score('sum(hundredths)', 'sum(readings)')} AS avg_health_score",
    ).selectExpr("*", f"{kpi_status('avg_health_score')} AS kpi_status")


def count_faults_by_type(scored_df: DataFrame) -> DataFrame:
    """Count each engine's recorded faults by type: a ``FAULT_CONDITIONS`` key, ``combined`` or ``unclear``."""
    match_count = " + ".join(
        f"if({condition}, 1, 0)" for condition in FAULT_CONDITIONS.values()
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in FAULT_CONDITIONS.items()
    )
    fault_counts_df = aggregate(
        scored_df.filter("fault_injected"),
        [
            "engine_id",
            f"CASE WHEN {match_count} > 1 THEN 'combined' {when_clauses} ELSE 'unclear' END AS fault_type",
        ],
        "count(*) AS readings",
        f"{mean_score()} AS avg_health_score",
    )
    return fault_counts_df.selectExpr(
        "* EXCEPT (avg_health_score)",
        f"readings / sum(readings) {over(ENGINE_KEYS)} AS fault_share",
        "avg_health_score",
    )
