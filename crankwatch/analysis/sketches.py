"""Bounded-size sketches and histograms for datasets too large to sort. Input rows are not deduplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crankwatch.functions.clock import MINUTE, calendar_labels, period_index, utc_date
from crankwatch.functions.health import SCORE_HUNDREDTHS
from crankwatch.functions.numeric import double
from crankwatch.functions.zscores import is_static_critical
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    over,
    get_sensor_columns,
    stack_sensors_expr,
)
from crankwatch.session import materialize
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, Specs
from crankwatch.sources.tables import filter_timestamped

SENSOR_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
HEALTH_PERCENTILES = {"p02": 0.02, "p10": 0.1, "p50": 0.5}

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_sensor_quantiles(
    readings: DataFrame,
    quantiles: Sequence[float] = SENSOR_QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate quantiles per engine and sensor, with a relative rank error of at most ``rank_error``."""
    sensors = get_sensor_columns(readings)
    quantiles_expr = f"array({', '.join(map(double, quantiles))})"
    estimates_df = aggregate(
        readings,
        ENGINE_KEYS,
        *expand_per_sensor(
            "count(<s>) AS <s>_count",
            f"percentile_approx(<s>, {quantiles_expr}, {round(1 / rank_error)}) AS <s>_estimates",
            sensors=sensors,
        ),
    )
    unpivot_expr = stack_sensors_expr(
        {"value_count": "<s>_count", "estimates": "<s>_estimates"}, sensors
    )
    return (
        estimates_df.selectExpr("engine_id", unpivot_expr)
        .selectExpr("*", "posexplode(estimates) AS (i, estimate)")
        .selectExpr(
            "engine_id",
            "sensor",
            f"get({quantiles_expr}, i) AS quantile",
            "value_count",
            "estimate",
        )
    )


def estimate_fleet_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct engines and engine-minutes by day, month and overall.

    The distinct counts come from merging daily HyperLogLog sketches.
    """
    daily_sketches_df = aggregate(
        filter_timestamped(readings),
        [f"{utc_date('ts')} AS day"],
        "count(*) AS readings",
        f"hll_sketch_agg(xxhash64(engine_id), {_HLL_PRECISION}) AS engines",
        f"hll_sketch_agg(xxhash64(engine_id, {period_index('ts', MINUTE)}), {_HLL_PRECISION}) AS engine_minutes",
    )
    return aggregate(
        daily_sketches_df.selectExpr(
            "*", f"explode({calendar_labels('day')}) AS period_label"
        ),
        ["period_label"],
        "sum(readings) AS readings",
        "hll_sketch_estimate(hll_union_agg(engines)) AS engines",
        "hll_sketch_estimate(hll_union_agg(engine_minutes)) AS engine_minutes",
    )


def find_critical_heavy_hitters(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS, min_percent: int = 1
) -> DataFrame:
    """Return the engine-sensor pairs that account for at least ``min_percent`` of the fleet's critical values.

    The counts are exact: six counters per engine combine map-side as efficiently as a sketch would.
    """
    sensors = get_sensor_columns(readings)
    counts_df = aggregate(
        readings,
        ENGINE_KEYS,
        *(f"count_if({is_static_critical(specs[s])}) AS {s}" for s in sensors),
    )
    nonzero_counts_df = materialize(
        counts_df.selectExpr(
            "engine_id", stack_sensors_expr({"estimated_criticals": "<s>"}, sensors)
        ).filter("estimated_criticals > 0")
    )
    fleet_total = nonzero_counts_df.selectExpr("sum(estimated_criticals)").scalar()
    return nonzero_counts_df.withColumn("fleet_criticals", fleet_total).filter(
        f"100 * estimated_criticals >= {min_percent} * fleet_criticals"
    )


def build_daily_score_histograms(scored_df: DataFrame) -> DataFrame:
    """Build one histogram per day: a map from score (in hundredths) to reading count, with at most 10,001 entries."""
    counts_df = aggregate(
        filter_timestamped(scored_df),
        [f"{utc_date('ts')} AS reading_date", f"int({SCORE_HUNDREDTHS}) AS score"],
        "count(*) AS size",
    )
    return aggregate(
        counts_df,
        ["reading_date"],
        "map_from_entries(collect_list(struct(score, size))) AS histogram",
    )


def compute_rolling_percentiles(
    histograms: DataFrame,
    window_days: int = 7,
    percentiles: Mapping[str, float] = HEALTH_PERCENTILES,
) -> DataFrame:
    """Compute score percentiles over the ``window_days`` days ending on each day that has a histogram."""
    exploded_df = histograms.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    ).selectExpr("date_add(reading_date, age) AS reading_date", "age", "histogram")
    cumulative_df = aggregate(
        exploded_df.repartition("reading_date").selectExpr(
            "reading_date", "age", "explode(histogram) AS (score, size)"
        ),
        ["reading_date", "score"],
        "sum(size) AS size",
        "min(age) AS age",
    ).selectExpr(
        "*",
        f"sum(size) {over(['reading_date'], ['score'])} AS at_or_below",
        f"sum(size) {over(['reading_date'])} AS total",
    )
    percentile_exprs = (
        f"min(if(at_or_below >= {double(quantile)} * total, score, NULL)) / 100D AS {name}"
        for name, quantile in percentiles.items()
    )
    percentiles_df = aggregate(
        cumulative_df,
        ["reading_date"],
        "min(age) AS age",
        "sum(size) AS readings",
        *percentile_exprs,
    )
    return percentiles_df.filter("age = 0").drop("age")
