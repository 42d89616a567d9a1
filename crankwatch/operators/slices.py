"""Range partitioning of ordered series into slices of bounded size.

A window partitioned by engine would sort the busiest engine's whole history in one task. Order-dependent
operators avoid this skew by using slices: ranges of consecutive rows, one per day, with oversized days split
further at sampled points. State is propagated between slices through one summary row per slice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crankwatch.functions.clock import DAY, period_index
from crankwatch.operators.frames import aggregate, over, with_columns
from crankwatch.operators.lookup import row_bytes_expr
from crankwatch.session import materialize
from crankwatch.settings import (
    ENGINE_KEYS,
    READING_ORDER,
    get_broadcast_threshold_bytes,
    rows_per_task,
)
from crankwatch.staging import stage

SLICE = "slice_no"

# Bounds both the split point table and the number of slices that splitting adds to any one series.
# If more split points would be needed, the slices grow instead.
MAX_CUTS = 1_000_000

_SAMPLES_PER_SLICE = 16

# Slices may grow by this factor if their split points can then be broadcast, which avoids a full shuffle.
_GROWTH_TO_FIT = 4


@dataclass(frozen=True)
class SplitPoints:
    """Sorted range boundaries for each oversized partition, keyed by the ``cell`` columns.

    ``has_crowded_position`` flags a hot sort key: a single value that cannot be split and fills half a task.
    The table is broadcast if ``size_bytes`` is within the session's threshold; otherwise a shuffle join is used.
    """

    table: DataFrame
    cell: Sequence[str]
    order: Sequence[str]
    most_per_cell: int
    has_crowded_position: bool
    size_bytes: int

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add ``piece``, the number of split points at or before the row, and the ``on_cut`` and ``is_crowded`` flags.

        The binary search is unrolled into projections so that it stays in generated code. Filter on its
        results only with ``filter_without_pushdown``.
        """
        sort_key = f"struct({', '.join(self.order)})"
        if self.size_bytes <= get_broadcast_threshold_bytes(rows.sparkSession):
            table = self.table.hint("broadcast")
        else:
            # Spark splits a skewed partition only if there is no aggregation directly below the join.
            table = stage(self.table).hint("merge")
        located = rows.join(table, list(self.cell), "left").selectExpr(
            "*", "0 AS piece"
        )
        for bit in reversed(range(self.most_per_cell.bit_length())):
            at_or_after_split = f"get(cuts, piece + {2**bit - 1}) <= {sort_key}"
            located = with_columns(
                located, {"piece": f"piece + if({at_or_after_split}, {2**bit}, 0)"}
            )
        return located.selectExpr(
            "* EXCEPT (cuts)",
            f"get(cuts, piece - 1) <=> {sort_key} AS on_cut",
            "cuts IS NOT NULL AS is_crowded",
        )


def find_split_points(
    rows: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Sample ``partition_cols`` and ``order`` for split points; return ``None`` if no partition is oversized.

    Results do not depend on the split points. Sampling only affects how balanced the slices are.
    """
    max_rows = rows_per_task(rows.sparkSession)
    stride = min(_SAMPLES_PER_SLICE, max_rows)
    sample = rows.selectExpr(
        *partition_cols, f"struct({', '.join(order)}) AS cut"
    ).sample(fraction=stride / max_rows, seed=1)
    if (
        aggregate(sample, partition_cols, "count(*) AS size")
        .filter(f"size >= {stride}")
        .isEmpty()
    ):
        return None

    window = over(partition_cols, ["cut"])
    ranked = sample.selectExpr(
        "*", f"row_number() {window} AS place", f"rank() {window} AS first_place"
    )
    ranked = materialize(ranked)
    num_candidates, max_samples, max_ties, max_row_bytes = ranked.selectExpr(
        f"count_if(place % {stride} = 0)",
        "coalesce(max(place), 0)",
        "coalesce(max(place - first_place + 1), 0)",
        f"coalesce(max({row_bytes_expr(sample.schema)}), 0)",
    ).first()
    downsample_factor = max(1, math.ceil(num_candidates / MAX_CUTS))
    factor_for_broadcast = math.ceil(
        num_candidates
        * max_row_bytes
        / max(1, get_broadcast_threshold_bytes(rows.sparkSession))
    )
    if downsample_factor < factor_for_broadcast <= _GROWTH_TO_FIT * downsample_factor:
        downsample_factor = factor_for_broadcast
    stride *= downsample_factor
    table = aggregate(
        ranked.filter(f"place % {stride} = 0"),
        partition_cols,
        "sort_array(collect_set(cut)) AS cuts",
    )
    return SplitPoints(
        table,
        partition_cols,
        order,
        max_samples // stride,
        2 * max_ties >= stride,
        num_candidates // downsample_factor * max_row_bytes,
    )


class Slices:
    """The slice assignment behind ``with_slices``, reusable both before and after the shuffle.

    ``rows`` holds all rows with their ``slice_no``, not yet repartitioned. ``located`` adds ``is_crowded``,
    which flags rows whose period was split further; filter on it only with ``filter_without_pushdown``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = READING_ORDER,
        period: str | None = None,
    ):
        self._part, self._order = [*keys, SLICE], order
        self.rows = rows.selectExpr(
            "*", f"coalesce({period or period_index(order[0], DAY)}, 0L) AS {SLICE}"
        )
        self._cuts = find_split_points(self.rows, self._part, order)
        if self._cuts is None:
            self.located = self.rows.selectExpr("*", "false AS is_crowded")
        else:
            slice_expr = f"{SLICE} * {MAX_CUTS + 1} + piece AS {SLICE}"
            self.located = self._cuts.locate(self.rows).selectExpr(
                *rows.columns, slice_expr, "is_crowded"
            )
            self.rows = self.located.drop("is_crowded")

    def distinct(self) -> DataFrame:
        """Return the deduplicated rows, partitioned by slice."""
        if self._cuts is not None and self._cuts.has_crowded_position:
            # Duplicates of a single row could overload a task, so deduplicate map-side first.
            return self.rows.distinct().repartition(*self._part)
        slice_window = over(self._part, self._order)
        flagged = self.rows.selectExpr(
            "*", f"row_number() {slice_window} = rank() {slice_window} AS is_first_copy"
        )
        return flagged.filter("is_first_copy").drop("is_first_copy")


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = READING_ORDER,
    *,
    period: str | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Add a ``slice_no`` that is non-decreasing in ``order`` within each key, and deduplicate if ``has_copies``.

    ``order`` must uniquely identify a key's distinct rows. ``period`` is an integer expression, non-decreasing in
    ``order``, that defines the initial slices without sampling; it defaults to the day of the first order column.
    Deduplication and subsequent windows over slices share one shuffle and one sort.
    """
    slices = Slices(rows, keys, order, period)
    return slices.distinct() if has_copies else slices.rows


def with_daily_slices(rows: DataFrame, ts: str) -> DataFrame:
    """Assign one slice per day to rows on a regular time grid, whose daily row count is already bounded."""
    return rows.selectExpr("*", f"{period_index(ts, DAY)} AS {SLICE}")


def deduplicate_with_locality(
    rows: DataFrame,
    keys: Sequence[str] = ENGINE_KEYS,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Deduplicate while co-locating rows that are close in time.

    A plain ``distinct`` scatters them across partitions, which makes map-side partial aggregation ineffective
    for a downstream aggregation by window or hour.
    """
    return with_slices(rows, keys, order).drop(SLICE)
