"""Running totals, extrema and exponential smoothing over sliced series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from crankwatch.functions.numeric import double
from crankwatch.operators.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aggregate,
    over,
)
from crankwatch.operators.slices import SLICE

# A weight this small cannot change a double-precision sum.
_NEGLIGIBLE_WEIGHT = 1e-18


def _with_preceding_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    value: str,
    backwards: bool = False,
) -> DataFrame:
    """Aggregate ``value`` per key over preceding slices, preceding rows in the same slice, and all rows."""
    partition_cols = [*keys, SLICE]
    slice_order, *order = (
        f"{column} DESC" if backwards else column for column in (SLICE, *order)
    )
    slice_aggregates = aggregate(
        sliced, partition_cols, f"{agg_func}({value}) AS own"
    ).selectExpr(
        *partition_cols,
        f"{agg_func}(own) {over(keys, [slice_order], PRECEDING_ROWS_FRAME)} AS earlier_slices",
        f"{agg_func}(own) {over(keys)} AS overall",
    )
    return sliced.join(
        slice_aggregates.hint("shuffle_hash"), partition_cols
    ).selectExpr(
        "*",
        f"{agg_func}({value}) {over(partition_cols, order, PRECEDING_ROWS_FRAME)} AS earlier_rows",
    )


def with_position(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``position``, the number of preceding rows with the same key, and ``total``, the key's row count.

    Each row counts as ``weight`` rows.
    """
    return _with_preceding_aggregate(sliced, keys, order, "sum", weight).selectExpr(
        *sliced.columns,
        "coalesce(earlier_slices, 0) + coalesce(earlier_rows, 0) AS position",
        "overall AS total",
    )


def with_preceding_max(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``earlier_max``, the maximum ``value`` over preceding rows with the same key."""
    return _with_preceding_aggregate(sliced, keys, order, "max", value).selectExpr(
        *sliced.columns, "greatest(earlier_slices, earlier_rows) AS earlier_max"
    )


def with_following_min(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``later_min``, the minimum ``value`` over following rows with the same key."""
    return _with_preceding_aggregate(
        sliced, keys, order, "min", value, backwards=True
    ).selectExpr(*sliced.columns, "least(earlier_slices, earlier_rows) AS later_min")


def with_ewma(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alpha: float,
) -> DataFrame:
    """Add ``smoothed``, the EWMA ``alpha * value + (1 - alpha) * previous``, seeded with the first value.

    The recurrence is computed as a weighted running sum. Weights beyond ``lookback_rows`` are negligible at
    double precision, so replicating that many preceding rows into each block makes the blocks independent.
    The block size is bounded to keep the weights from overflowing.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    lookback_rows = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, 1 - alpha))
    block_rows = 8 * lookback_rows
    decay = double(1 - alpha)
    blocks = f"sequence(position DIV {block_rows}, (position + {lookback_rows}) DIV {block_rows})"
    offset = f"(position - block * {block_rows})"
    term = f"if(position = 0, 1D, {double(alpha)}) * {value} * pow({decay}, -{offset})"
    running_sum = (
        f"sum({term}) {over([*keys, 'block'], ['position'], CUMULATIVE_FRAME)}"
    )
    return (
        with_position(sliced, keys, order)
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"pow({decay}, {offset}) * {running_sum} AS smoothed")
        .filter(f"{offset} >= 0")
        .selectExpr(*sliced.columns, "smoothed")
    )
