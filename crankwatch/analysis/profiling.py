"""Data profiling and quality checks for sensor readings."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from crankwatch.analysis.baselines import IS_NORMAL
from crankwatch.functions.clock import HOUR, elapsed_micros, timestamp_literal
from crankwatch.functions.moments import sample_std
from crankwatch.functions.numeric import double, exact_ratio, round_half_even
from crankwatch.operators.correlation import compute_pairwise_correlations
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    get_sensor_columns,
    stack_expr,
    stack_sensors_expr,
)
from crankwatch.operators.quantiles import compute_exact_quantiles
from crankwatch.session import materialize, run_concurrently
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, Specs

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_STATISTIC_AGGS = {
    "value_count": "count(<s>)",
    "mean_value": "avg(<s>)",
    "std_value": sample_std("<s>"),
    "min_value": "min(<s>)",
    "max_value": "max(<s>)",
}
_QUALITY_CHECK_AGGS = {
    "null_count": "count_if(<s> IS NULL)",
    "normal_min": f"min(if({IS_NORMAL}, <s>, NULL))",
    "normal_max": f"max(if({IS_NORMAL}, <s>, NULL))",
    "violations": f"count_if({IS_NORMAL} AND <s>_outside)",
}
_SUMMARY_AGGS = {
    "total_readings": "count(*)",
    "start_time": "min(ts)",
    "end_time": "max(ts)",
    "duration_hours": exact_ratio(elapsed_micros("min(ts)", "max(ts)"), f"{HOUR}L", 1),
    "fault_count": "count_if(fault_injected)",
    "fault_rate": exact_ratio("count_if(fault_injected)", "count(fault_injected)", 4),
}


class InspectionReports(NamedTuple):
    """Reports returned by ``inspect_readings``."""

    sensors: DataFrame
    overview: DataFrame
    null_counts: DataFrame


def time_slice(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the readings with ``ts`` between ``start`` and ``end``, inclusive."""
    return readings.filter(
        f"ts >= {timestamp_literal(start)} AND ts <= {timestamp_literal(end)}"
    )


def unpivot_sensors(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot sensor columns into rows of ``keys``, ``sensor`` and ``value``, dropping null values."""
    return readings.unpivot(
        list(keys), get_sensor_columns(readings), "sensor", "value"
    ).filter("value IS NOT NULL")


def dataset_summary(
    readings: DataFrame, keys: Sequence[str] = ENGINE_KEYS
) -> DataFrame:
    """Return each group's reading count, time range, fault count and fault rate among labelled readings."""
    return aggregate(readings, keys, *_alias_aggregates(_SUMMARY_AGGS))


def null_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ENGINE_KEYS
) -> DataFrame:
    """Return the ``null_count`` for each group and column."""
    return _unpivot_null_counts(
        aggregate(df, keys, *_null_count_exprs(columns)), columns, keys
    )


def describe_sensors(
    readings: DataFrame, keys: Sequence[str], *, few_groups: bool = False
) -> DataFrame:
    """Compute the count, mean, std, minimum, exact quartiles and maximum per group and sensor.

    Set ``few_groups`` to skip a shuffle when the keys have low cardinality regardless of fleet size.
    """
    sensors = get_sensor_columns(readings)
    stats_df = aggregate(
        readings,
        keys,
        *expand_per_sensor(
            *_alias_aggregates(_STATISTIC_AGGS, "<s>_"), sensors=sensors
        ),
    )
    return _unpivot_sensor_stats(
        stats_df, _compute_quartiles(readings, keys, few_groups), keys, sensors
    )


def describe_by_label(readings: DataFrame) -> DataFrame:
    """Run ``describe_sensors`` over the whole fleet, grouped into fault, normal and unlabelled readings."""
    label_expr = "CASE fault_injected WHEN true THEN 'fault' WHEN false THEN 'normal' ELSE 'unlabelled' END"
    return describe_sensors(
        readings.selectExpr("*", f"{label_expr} AS label_group"),
        ["label_group"],
        few_groups=True,
    )


def inspect_readings(
    readings: DataFrame, nullable_columns: Sequence[str], specs: Specs = DEFAULT_SPECS
) -> InspectionReports:
    """Build three per-engine reports in two passes: one for the quartiles and one for all other aggregates.

    ``sensors`` has each sensor's null count and statistics, and whether its fault-free values are in the normal range.
    ``overview`` matches the output of ``dataset_summary``, and ``null_counts`` covers ``nullable_columns``.
    """
    sensors = get_sensor_columns(readings)
    out_of_range = {
        s: f"{s} < {double(specs[s].normal_low)} OR {s} > {double(specs[s].normal_high)}"
        for s in sensors
    }
    flagged_df = readings.selectExpr(
        "*", *(f"{out_of_range[s]} AS {s}_outside" for s in sensors)
    )
    sensor_aggs = expand_per_sensor(
        *_alias_aggregates(_STATISTIC_AGGS | _QUALITY_CHECK_AGGS, "<s>_"),
        sensors=sensors,
    )
    stats_df, quartiles_df = run_concurrently(
        readings.sparkSession,
        lambda: materialize(
            aggregate(
                flagged_df,
                ENGINE_KEYS,
                *_alias_aggregates(_SUMMARY_AGGS),
                *sensor_aggs,
                *_null_count_exprs(nullable_columns),
            )
        ),
        lambda: _compute_quartiles(readings, ENGINE_KEYS),
    )
    sensor_report_df = _unpivot_sensor_stats(
        stats_df, quartiles_df, ENGINE_KEYS, sensors, list(_QUALITY_CHECK_AGGS)
    ).selectExpr(
        "engine_id",
        "sensor",
        "null_count",
        "* EXCEPT (engine_id, sensor, null_count)",
        "if(violations = 0, 'OK', 'NOT OK') AS verdict",
    )
    return InspectionReports(
        sensor_report_df,
        stats_df.select(*ENGINE_KEYS, *_SUMMARY_AGGS),
        _unpivot_null_counts(stats_df, nullable_columns, ENGINE_KEYS),
    )


def _alias_aggregates(aggregates: Mapping[str, str], prefix: str = "") -> list[str]:
    return [f"{sql} AS {prefix}{name}" for name, sql in aggregates.items()]


def _null_count_exprs(columns: Sequence[str]) -> list[str]:
    return [f"count_if({column} IS NULL) AS {column}" for column in columns]


def _unpivot_null_counts(
    counts_df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return counts_df.unpivot(list(keys), list(columns), "column_name", "null_count")


def _compute_quartiles(
    readings: DataFrame, keys: Sequence[str], few_groups: bool = False
) -> DataFrame:
    """Compute exact quartiles per group and sensor.

    Readings are stored in arrival order, so each scan task would hold value counts for every group at once.
    Rebalancing by key first limits each task to a few groups and splits skewed groups across tasks.
    """
    if keys and not few_groups:
        readings = readings.select(*keys, *get_sensor_columns(readings)).hint(
            "rebalance", *keys
        )
    return compute_exact_quantiles(
        unpivot_sensors(readings, keys), [*keys, "sensor"], "value", QUARTILES
    )


def _unpivot_sensor_stats(
    stats_df: DataFrame,
    quartiles_df: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    extra_stats: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the ``<sensor>_<name>`` columns to one row per group and sensor, then join the quartiles."""
    long_df = stats_df.selectExpr(
        *keys,
        stack_sensors_expr(
            {name: f"<s>_{name}" for name in (*_STATISTIC_AGGS, *extra_stats)}, sensors
        ),
    )
    join_keys = [*keys, "sensor"]
    *leading_stats, last_stat = _STATISTIC_AGGS
    return long_df.join(quartiles_df, join_keys, "left").selectExpr(
        *join_keys, *leading_stats, *QUARTILES, last_stat, *extra_stats
    )


def range_violations(readings: DataFrame, specs: Specs = DEFAULT_SPECS) -> DataFrame:
    """Return the values in fault-free readings that are outside their normal range, with the violated limit."""
    unpivot_expr = stack_expr(
        [
            [repr(s), s, double(specs[s].normal_low), double(specs[s].normal_high)]
            for s in get_sensor_columns(readings)
        ],
        ["sensor", "sensor_value", "low", "high"],
    )
    return (
        readings.filter(IS_NORMAL)
        .selectExpr("reading_id", "engine_id", "ts", unpivot_expr)
        .filter("sensor_value < low OR sensor_value > high")
        .selectExpr(
            "* EXCEPT (low, high)",
            "if(sensor_value < low, 'low', 'high') AS side",
            "if(sensor_value < low, low, high) AS limit_value",
        )
    )


def compute_sensor_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per engine and sensor pair over distinct fault-free readings with both values."""
    sensors = sorted(get_sensor_columns(readings))
    normal_df = (
        readings.filter(IS_NORMAL)
        .selectExpr("reading_id", "engine_id", *sensors)
        .distinct()
    )
    return compute_pairwise_correlations(normal_df, ENGINE_KEYS, sensors).selectExpr(
        "engine_id",
        "a AS sensor_a",
        "b AS sensor_b",
        "pair_count",
        f"if(pair_count >= 3, {round_half_even('pearson', 6)}, NULL) AS correlation",
    )
