"""Exact quantiles of groups too large for one task."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from crankwatch.functions.numeric import double
from crankwatch.operators.frames import aggregate, filter_without_pushdown, over
from crankwatch.operators.gathering import gather
from crankwatch.operators.running import with_position
from crankwatch.operators.slices import SLICE, with_slices
from crankwatch.session import materialize


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each linearly interpolated quantile.

    Values are pre-aggregated into counts before the shuffle, then ranked per slice. Spark's built-in
    ``percentile`` would hold all distinct values of a group in the memory of one task.
    """
    histogram = materialize(
        aggregate(
            rows.filter(f"{value_col} IS NOT NULL"),
            [*keys, value_col],
            "count(*) AS copies",
        )
    )
    log_bucket = f"floor(signum({value_col}) * log2(1 + abs({value_col})))"
    sliced = with_slices(
        histogram, keys, [value_col], period=log_bucket, has_copies=False
    )
    ranked = with_position(
        gather(sliced, [*keys, SLICE], sized_on=histogram), keys, [value_col], "copies"
    )

    def quantile_expr(probability: float) -> str:
        rank = f"({double(probability)} * (total - 1))"
        lower = f"max(if(position <= floor({rank}), {value_col}, NULL))"
        upper = f"max(if(position <= ceil({rank}), {value_col}, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return aggregate(
        ranked,
        keys,
        *(
            f"{quantile_expr(probability)} AS {name}"
            for name, probability in quantiles.items()
        ),
    )


def find_row_at_percentile(
    rows: DataFrame, order: Sequence[str], period: str, percent: int
) -> Row | None:
    """Return the ``order`` columns of the row at the nearest-rank percentile ``percent``, or ``None`` if absent.

    See ``with_slices`` for ``order`` and ``period``. Per-slice row counts locate the target row, so only
    the slice that contains it is sorted.
    """
    sliced = with_slices(
        rows.selectExpr(*order), [], order, period=period, has_copies=False
    )
    slice_sizes = sorted(aggregate(sliced, [SLICE], "count(*) AS size").collect())
    remaining = math.ceil(Fraction(percent, 100) * sum(size for _, size in slice_sizes))
    for slice_no, size in slice_sizes:
        if remaining <= size:
            target_slice = filter_without_pushdown(sliced, f"{SLICE} = {slice_no}L")
            ranked = target_slice.selectExpr(
                *order, f"row_number() {over([SLICE], order)} AS place"
            )
            return ranked.filter(f"place = {remaining}").drop("place").first()
        remaining -= size
    return None
