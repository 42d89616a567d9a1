"""Unsupervised baselines using sigma clipping: drop critical outliers and refit until convergence."""

import pyarrow as pa
from pyspark.sql import DataFrame

from crankwatch.analysis.profiling import unpivot_sensors
from crankwatch.functions.numeric import double
from crankwatch.models.kernels import clip
from crankwatch.operators.frames import aggregate, get_sensor_columns
from crankwatch.operators.lookup import Lookup, split_by_group_size
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.session import materialize
from crankwatch.settings import DEFAULT_THRESHOLDS, ENGINE_KEYS

_SERIES_KEYS = ("engine_id", "sensor")
_RESULT_SCHEMA = {
    "engine_id": "string",
    "sensor": "string",
    "value_count": "bigint",
    "kept_count": "bigint",
    "passes": "bigint",
    "mean": "double",
    "std": "double",
}


def compute_clipped_baselines(
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLDS.critical,
    max_passes: int = 20,
) -> DataFrame:
    """Compute a sigma-clipped baseline for each engine and sensor with at least two values.

    The readings are scanned once and aggregated into value counts. Low-cardinality series are clipped
    within a single task; the rest use distributed aggregation.
    """
    if threshold <= 1:
        raise ValueError("a threshold of 1 or less could drop every value")
    deduplicated = deduplicate_with_locality(
        readings.selectExpr(
            "reading_id", "engine_id", "ts", *get_sensor_columns(readings)
        )
    )
    value_counts = materialize(
        aggregate(
            unpivot_sensors(deduplicated, ENGINE_KEYS),
            [*_SERIES_KEYS, "value"],
            "count(*) AS copies",
        )
    )
    small_groups, large_groups = split_by_group_size(value_counts, _SERIES_KEYS)
    baselines = _clip_per_group(small_groups, threshold, max_passes)
    if large_groups is not None:
        baselines = baselines.unionByName(
            _clip_distributed(large_groups, threshold, max_passes)
        )
    return baselines.filter("value_count >= 2").selectExpr(
        *_SERIES_KEYS,
        "value_count",
        "kept_count",
        "int(passes) AS rounds",
        "mean AS baseline_mean",
        "std AS baseline_std",
    )


def _clip_per_group(
    value_counts: DataFrame, threshold: float, max_passes: int
) -> DataFrame:
    def clip_series(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        series = series.sort_by("value")
        values = series["value"].to_numpy()
        counts = series["copies"].to_numpy()
        row = (*key, counts.sum(), *clip(values, counts, threshold, max_passes))
        return pa.table({name: [value] for name, value in zip(_RESULT_SCHEMA, row)})

    return value_counts.groupBy(*_SERIES_KEYS).applyInArrow(
        clip_series, ", ".join(map(" ".join, _RESULT_SCHEMA.items()))
    )


def _clip_distributed(
    value_counts: DataFrame, threshold: float, max_passes: int
) -> DataFrame:
    def compute_stats(inliers: DataFrame) -> DataFrame:
        means = aggregate(
            inliers, _SERIES_KEYS, "sum(value * copies) / sum(copies) AS mean"
        )
        variance_expr = (
            "try_divide(sum(copies * (value - mean) * (value - mean)), sum(copies) - 1)"
        )
        return aggregate(
            Lookup(means, _SERIES_KEYS).join(inliers),
            [*_SERIES_KEYS, "mean"],
            "sum(copies) AS kept_count",
            "min(value) AS low",
            "max(value) AS high",
            f"if(min(value) = max(value), 0D, sqrt({variance_expr})) AS std",
        )

    state = Lookup(
        compute_stats(value_counts).selectExpr(
            "*", "kept_count AS value_count", "0L AS passes"
        ),
        _SERIES_KEYS,
    )
    count_decreased_expr = "kept_count < kept_before"
    for _ in range(max_passes):
        inliers = state.join(value_counts).filter(
            f"value BETWEEN low AND high AND (std = 0 OR abs(value - mean) < {double(threshold)} * std)"
        )
        previous_stats = state.table.selectExpr(
            *_SERIES_KEYS, "value_count", "passes", "kept_count AS kept_before"
        )
        updated_stats = compute_stats(inliers.selectExpr(*value_counts.columns)).join(
            previous_stats, list(_SERIES_KEYS)
        )
        state = Lookup(
            updated_stats.selectExpr(
                "* EXCEPT (passes)", f"passes + int({count_decreased_expr}) AS passes"
            ),
            _SERIES_KEYS,
        )
        if state.table.filter(count_decreased_expr).isEmpty():
            break
    return state.table.selectExpr(*_RESULT_SCHEMA)
