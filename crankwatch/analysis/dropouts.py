"""Interpolate short sensor dropouts, so that missing values are not mistaken for engine faults."""

from datetime import timedelta

from pyspark.sql import DataFrame

from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import DAY, elapsed_micros, to_micros
from crankwatch.operators.frames import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    expand_per_sensor,
    filter_without_pushdown,
    over,
    get_sensor_columns,
    with_columns,
)
from crankwatch.operators.slices import SLICE, Slices
from crankwatch.settings import DEFAULT_SPECS, READING_ORDER, RUN_KEYS, Specs
from crankwatch.sources.tables import filter_timestamped

_PARTITION_KEYS = [*RUN_KEYS, SLICE]
_POINT_TEMPLATE = (
    f"if(<s> IS NULL, NULL, struct({', '.join(READING_ORDER)}, <s> AS value))"
)

# Aggregate function and sort direction for finding the nearest non-null value on each side of a reading.
_NEIGHBOR_DIRECTIONS = {"before": ("max", "ASC"), "after": ("min", "DESC")}


def interpolate_dropouts(
    readings: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the distinct timestamped readings, with nulls linearly interpolated between a run's nearest values.

    A null is filled only if its neighbors are at most ``max_gap`` apart; ``<sensor>_filled`` flags it. Runs are
    processed in slices, and neighbors across slice boundaries are looked up from one summary row per slice.
    """
    sensors = get_sensor_columns(readings)
    slices = Slices(
        filter_timestamped(readings).dropna(subset=list(RUN_KEYS)), RUN_KEYS
    )
    # Both windows reuse the deduplication sort order, so the rows are sorted only once, while still narrow.
    within_slice_exprs = (
        f"last({_POINT_TEMPLATE}, true) {over(_PARTITION_KEYS, READING_ORDER, PRECEDING_ROWS_FRAME)} AS <s>_within_before",
        f"lead({_POINT_TEMPLATE}) IGNORE NULLS {over(_PARTITION_KEYS, READING_ORDER)} AS <s>_within_after",
    )
    neighbor_exprs = [
        f"coalesce(<s>_within_{side}, <s>_beyond_{side}) AS <s>_{side}"
        for side in _NEIGHBOR_DIRECTIONS
    ]
    gap_expr = elapsed_micros("<s>_before.ts", "<s>_after.ts")
    is_filled = f"<s> IS NULL AND coalesce({gap_expr} <= {to_micros(max_gap)}L, false) AS <s>_filled"
    fraction_expr = (
        f"coalesce(try_divide({elapsed_micros('<s>_before.ts', 'ts')}, {gap_expr}), 0D)"
    )
    interpolation_expr = f"if(<s>_filled, <s>_before.value + (<s>_after.value - <s>_before.value) * {fraction_expr}, <s>)"
    flagged_df = (
        slices.distinct()
        .selectExpr("*", *expand_per_sensor(*within_slice_exprs, sensors=sensors))
        .join(
            _get_boundary_neighbors(slices, sensors, to_micros(max_gap)).hint(
                "shuffle_hash"
            ),
            _PARTITION_KEYS,
            "left",
        )
        .selectExpr(
            *readings.columns, *expand_per_sensor(*neighbor_exprs, sensors=sensors)
        )
        .selectExpr("*", *expand_per_sensor(is_filled, sensors=sensors))
    )
    filled_df = with_columns(
        flagged_df,
        dict(zip(sensors, expand_per_sensor(interpolation_expr, sensors=sensors))),
    )
    return filled_df.selectExpr(
        *readings.columns, *expand_per_sensor("<s>_filled", sensors=sensors)
    )


def _get_boundary_neighbors(
    slices: Slices, sensors: list[str], max_gap_micros: int
) -> DataFrame:
    """Return the nearest values outside each slice (``<sensor>_beyond_<side>``) where a fillable gap could cross it.

    A fillable gap spanning midnight lies within ``max_gap_micros`` of it, so the rest of an unsplit day is skipped.
    """
    time_of_day = f"pmod(unix_micros(ts), {DAY}L)"
    boundary_readings = filter_without_pushdown(
        slices.located,
        f"is_crowded OR least({time_of_day}, {DAY}L - {time_of_day}) <= {max_gap_micros}L",
    )
    endpoint_exprs, neighbor_exprs = [], []
    for side, (agg_fn, direction) in _NEIGHBOR_DIRECTIONS.items():
        window_spec = over(RUN_KEYS, [f"{SLICE} {direction}"], PRECEDING_ROWS_FRAME)
        endpoint_exprs.append(f"{agg_fn}({_POINT_TEMPLATE}) AS <s>_{side}")
        neighbor_exprs.append(
            f"last(<s>_{side}, true) {window_spec} AS <s>_beyond_{side}"
        )
    endpoints = aggregate(
        boundary_readings,
        _PARTITION_KEYS,
        *expand_per_sensor(*endpoint_exprs, sensors=sensors),
    )
    return endpoints.selectExpr(
        *_PARTITION_KEYS, *expand_per_sensor(*neighbor_exprs, sensors=sensors)
    )


def with_original_and_filled_scores(
    filled_df: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Add ``filled_sensors``, the ``original_score`` before interpolation, and the health columns after it."""
    sensors = get_sensor_columns(filled_df)
    backup_df = filled_df.selectExpr(
        "*", *expand_per_sensor("<s> AS <s>_kept", sensors=sensors)
    )
    original_df = with_health(
        with_columns(backup_df, {s: f"if({s}_filled, NULL, {s})" for s in sensors}),
        specs,
    )
    restored_df = with_columns(
        original_df, {sensor: f"{sensor}_kept" for sensor in sensors}
    ).selectExpr(
        *filled_df.columns,
        f"{' + '.join(expand_per_sensor('int(<s>_filled)', sensors=sensors))} AS filled_sensors",
        "health_score AS original_score",
    )
    return with_health(restored_df, specs)
