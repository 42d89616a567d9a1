"""Jobs that build the dashboard datasets, daily reports and weekly percentiles."""

from pyspark.sql import DataFrame

from crankwatch.analysis import sketches
from crankwatch.analysis.anomalies import count_sensors_reaching_threshold
from crankwatch.analysis.baselines import with_group_zscores
from crankwatch.analysis.health_history import (
    aggregate_hourly_timeline,
    explode_timeline_points,
)
from crankwatch.analysis.health_summaries import (
    RECENT_ALERT_COUNT,
    compute_daily_stats,
    recent_alerts,
    unpivot_status_counts,
)
from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import HOUR, period_index, utc_date
from crankwatch.functions.health import (
    IS_ALERT,
    SCORE_HUNDREDTHS,
    STATUS_COUNT_FIELDS,
    STATUS_COUNT_COLUMNS,
    kpi_status,
    mean_score,
    status_counts,
)
from crankwatch.jobs.monitoring import build_enriched_export
from crankwatch.operators.frames import aggregate, over
from crankwatch.operators.lookup import Lookup
from crankwatch.session import run_concurrently
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    Specs,
    Thresholds,
)
from crankwatch.sinks.exports import save_export
from crankwatch.sinks.files import save_output
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.tables import SENSOR_FIELDS, filter_timestamped
from crankwatch.staging import StagingArea

_DAILY_STATS_FIELDS = (
    "engine_id string, period_start string, period_end string, total_readings bigint, fault_events bigint, "
    f"min_health_score double, avg_health_score double, score_tier string, {STATUS_COUNT_FIELDS}, report_date date"
)
_TIMELINE_FIELDS = f"engine_id string, ts timestamp, health_score double, {SENSOR_FIELDS}, fault_injected boolean, report_date date"
_HISTOGRAM_FIELDS = "histogram map<int, bigint>, reading_date date"


def refresh_dashboard(
    readings: DataFrame,
    output: str,
    specs: Specs = DEFAULT_SPECS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write every engine's ``headline``, ``status_counts``, ``recent_alerts``, ``timeline`` and CSV ``export``.

    All outputs share one input file listing and one set of baselines, so they are consistent. Returns the headline.
    Every reading is scored twice: once for the export and once for the hourly aggregates. The aggregates feed the
    headline and timeline, and narrow the search for recent alerts to a few hours.
    """
    spark = readings.sparkSession
    scored = with_health(with_group_zscores(readings), specs)

    def save_headline_stats(hourly_totals: DataFrame) -> DataFrame:
        headline = save_output(
            _compute_headline_stats(hourly_totals), output, "headline"
        )
        save_output(unpivot_status_counts(headline), output, "status_counts")
        return headline.drop(*STATUS_COUNT_COLUMNS.values())

    def save_alerts(hourly_totals: DataFrame) -> None:
        save_output(
            recent_alerts(
                with_health(
                    _filter_to_recent_alert_range(readings, hourly_totals), specs
                )
            ),
            output,
            "recent_alerts",
        )

    def save_summaries() -> DataFrame:
        with StagingArea(spark) as staging:
            hourly_totals = staging.stage(_compute_hourly_totals(scored, thresholds))
            return run_concurrently(
                spark,
                lambda: save_headline_stats(hourly_totals),
                lambda: save_alerts(hourly_totals),
                lambda: save_output(
                    explode_timeline_points(hourly_totals), output, "timeline"
                ),
            )[0]

    export = build_enriched_export(scored, thresholds)
    return run_concurrently(
        spark, save_summaries, lambda: save_export(export, output, "export")
    )[0]


def _compute_hourly_totals(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    return aggregate_hourly_timeline(
        scored.selectExpr(
            "*",
            f"{count_sensors_reaching_threshold(scored, thresholds.critical)} AS critical_values",
        ),
        "count(*) AS readings",
        "count_if(fault_injected) AS faults",
        f"count_if({IS_ALERT}) AS alerts",
        "sum(critical_values) AS critical_values",
        "min(health_score) AS lowest",
        f"sum({SCORE_HUNDREDTHS}) AS hundredths",
        *status_counts(),
    )


def _compute_headline_stats(hourly_totals: DataFrame) -> DataFrame:
    mean_expr = mean_score("sum(hundredths)", "sum(readings)")
    return aggregate(
        hourly_totals,
        ENGINE_KEYS,
        "sum(readings) AS total_readings",
        "sum(faults) AS fault_events",
        "sum(critical_values) AS critical_anomalies",
        "min(lowest) AS min_health_score",
        f"{mean_expr} AS avg_health_score",
        f"{kpi_status(mean_expr)} AS kpi_status",
        *(f"sum({column}) AS {column}" for column in STATUS_COUNT_COLUMNS.values()),
    )


def _filter_to_recent_alert_range(
    readings: DataFrame, hourly_totals: DataFrame
) -> DataFrame:
    """Filter each engine's readings to the range of hours that contains its recent alerts."""
    later_alerts_expr = (
        f"sum(alerts) {over(ENGINE_KEYS, ['hour DESC'])} - alerts AS later"
    )
    alert_hours = (
        hourly_totals.filter("alerts > 0")
        .selectExpr(*ENGINE_KEYS, "hour", later_alerts_expr)
        .filter(f"later < {RECENT_ALERT_COUNT}")
    )
    hour_ranges = Lookup(
        aggregate(
            alert_hours,
            ENGINE_KEYS,
            "min(hour) AS first_hour",
            "max(hour) AS last_hour",
        ),
        ENGINE_KEYS,
    )
    return hour_ranges.join(readings).filter(
        f"{period_index('ts', HOUR)} BETWEEN first_hour AND last_hour"
    )


def write_daily_reports(scored: DataFrame, output: str) -> DataFrame:
    """Upsert each engine's daily ``reports/figures`` and ``reports/timelines``, and return the daily stats.

    Both tables are partitioned by date. Only reports for the engines and days in ``scored`` are replaced.
    """
    spark = scored.sparkSession
    report_keys = ["engine_id", "report_date"]
    daily_stats = PartitionedTable(
        spark, f"{output}/reports/figures", _DAILY_STATS_FIELDS, shard_by=ENGINE_KEYS
    )
    timelines = PartitionedTable(
        spark,
        f"{output}/reports/timelines",
        _TIMELINE_FIELDS,
        sort_by=[*ENGINE_KEYS, "ts"],
        shard_by=ENGINE_KEYS,
    )
    run_concurrently(
        spark,
        lambda: daily_stats.upsert(compute_daily_stats(scored), report_keys),
        lambda: timelines.upsert(
            filter_timestamped(scored).selectExpr(
                "*", f"{utc_date('ts')} AS report_date"
            ),
            report_keys,
        ),
    )
    return daily_stats.read()


def update_weekly_health_percentiles(scored: DataFrame, output: str) -> DataFrame:
    """Upsert ``daily_histograms`` from ``scored``, then compute all weekly percentiles from the stored histograms.

    ``scored`` must contain complete days: each day's histogram overwrites the stored one, so a late-arriving
    reading requires reprocessing its entire day.
    """
    histograms = PartitionedTable(
        scored.sparkSession, f"{output}/daily_histograms", _HISTOGRAM_FIELDS
    )
    histograms.upsert(sketches.build_daily_score_histograms(scored), ["reading_date"])
    return sketches.compute_rolling_percentiles(histograms.read())
