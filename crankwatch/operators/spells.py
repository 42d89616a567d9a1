"""Gaps-and-islands detection of streaks: maximal sequences of consecutive rows in the same state.

Streaks are first computed within each slice. Only a slice's first and last streaks can cross its boundaries,
so a second pass merges just those across the series.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from crankwatch.functions.clock import elapsed_micros
from crankwatch.operators.frames import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    expand_per_sensor,
    over,
    stack_sensors_expr,
    with_columns,
)
from crankwatch.operators.slices import SLICE
from crankwatch.settings import READING_ORDER

_AT_SLICE_BOUNDARY = "(place = 1 OR next_ts IS NULL)"


class StreakAggregate(NamedTuple):
    """An additional output column that aggregates ``value`` over the rows of a streak."""

    name: str
    how: Literal["first", "sum", "min", "max"]
    value: str

    @property
    def combined(self) -> str:
        agg_expr = (
            f"min_by({self.name}, place)"
            if self.how == "first"
            else f"{self.how}({self.name})"
        )
        return f"{agg_expr} AS {self.name}"


FIRST_READING = StreakAggregate("first_reading_id", "first", "reading_id")


def find_streaks(
    sliced: DataFrame,
    keys: Sequence[str],
    state: str,
    aggregates: Sequence[StreakAggregate] = (),
    *,
    order: Sequence[str] = READING_ORDER,
    max_gap: int | None = None,
) -> DataFrame:
    """Return one row per streak of equal, non-null ``state``; a gap longer than ``max_gap`` also ends a streak.

    Output columns: the keys, ``state``, ``start_ts``, ``end_ts``, ``length`` in rows, the aggregates, and ``next_ts``
    and ``next_state`` from the row after the streak. The first ``order`` column must be the timestamp.
    """
    slice_window = over([*keys, SLICE], order)
    rows = sliced.selectExpr(
        *_single_row_streak_exprs(keys, order),
        f"{state} AS state",
        f"lead({state}) {slice_window} AS next_state",
        *(f"{agg.value} AS {agg.name}" for agg in aggregates),
    )
    return _assemble_streaks(rows, keys, order, aggregates, max_gap, min_length=1)


def find_sensor_streaks(
    sliced: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    state: str,
    aggregates: Sequence[StreakAggregate] = (),
    *,
    max_gap: int | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Find streaks per sensor with one shuffle. ``<s>`` is the sensor placeholder in ``state`` and ``aggregates``."""
    slice_window = over([*keys, SLICE], READING_ORDER)
    columns = {"state": state, "next_state": f"lead({state}) {slice_window}"}
    columns |= {agg.name: agg.value for agg in aggregates}
    is_candidate = "true"
    if min_length > 1:
        columns["previous_state"] = f"lag({state}) {slice_window}"
        is_candidate = (
            f"{_AT_SLICE_BOUNDARY} OR state = previous_state OR state = next_state"
        )
    wide = sliced.selectExpr(
        *_single_row_streak_exprs(keys, READING_ORDER),
        *expand_per_sensor(
            *(f"{sql} AS <s>_{name}" for name, sql in columns.items()), sensors=sensors
        ),
    )
    rows = wide.selectExpr(
        "*", stack_sensors_expr({name: f"<s>_{name}" for name in columns}, sensors)
    ).filter(is_candidate)
    return _assemble_streaks(
        rows, [*keys, "sensor"], READING_ORDER, aggregates, max_gap, min_length
    )


def _single_row_streak_exprs(keys: Sequence[str], order: Sequence[str]) -> list[str]:
    slice_window = over([*keys, SLICE], order)
    return [
        *keys,
        SLICE,
        *order,
        f"row_number() {slice_window} AS place",
        f"lead({order[0]}) {slice_window} AS next_ts",
    ]


def _assemble_streaks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[StreakAggregate],
    max_gap: int | None,
    min_length: int,
) -> DataFrame:
    is_valid_streak = f"(state IS NOT NULL AND length >= {min_length})"
    # Keep a slice's first row even if its state is null: it follows the last streak of the previous slice.
    single_row_streaks = rows.filter("state IS NOT NULL OR place = 1").selectExpr(
        "*", f"{order[0]} AS start_ts", f"{order[0]} AS end_ts", "1L AS length"
    )
    local_streaks = _merge_adjacent_streaks(
        single_row_streaks, [*keys, SLICE], order, aggregates, max_gap
    )

    # Boundary streaks of a series share a null ``lane``. Interior streaks are complete and stay partitioned by slice.
    candidates = local_streaks.filter(
        f"{_AT_SLICE_BOUNDARY} OR {is_valid_streak}"
    ).selectExpr(
        "*", f"if({_AT_SLICE_BOUNDARY}, NULL, {SLICE}) AS lane", "place AS slice_place"
    )
    merge_keys = [*keys, "lane"]
    merge_order = [SLICE, "slice_place"]
    merge_window = over(merge_keys, merge_order)
    linked = candidates.selectExpr(
        "*",
        f"row_number() {merge_window} AS lane_place",
        f"lead(start_ts) {merge_window} AS following_ts",
        f"lead(state) {merge_window} AS following_state",
    )
    linked = with_columns(
        linked,
        {
            "place": "lane_place",
            "next_ts": "coalesce(next_ts, following_ts)",
            "next_state": "if(next_ts IS NULL, following_state, next_state)",
        },
    )
    return (
        _merge_adjacent_streaks(linked, merge_keys, merge_order, aggregates, max_gap)
        .filter(is_valid_streak)
        .drop("lane", "place")
    )


def _merge_adjacent_streaks(
    partial_streaks: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[StreakAggregate],
    max_gap: int | None,
) -> DataFrame:
    """Merge adjacent partial streaks with the same state. The input must have ``next_ts`` and ``next_state``."""
    within_max_gap = (
        "true"
        if max_gap is None
        else f"{elapsed_micros('end_ts', 'next_ts')} <= {max_gap}L"
    )
    numbered = partial_streaks.selectExpr(
        "*", f"NOT coalesce(state = next_state AND {within_max_gap}, false) AS is_last"
    ).selectExpr(
        "*",
        f"count_if(is_last) {over(partition_cols, order, PRECEDING_ROWS_FRAME)} AS spell_no",
    )
    return aggregate(
        numbered,
        [*partition_cols, "spell_no"],
        "max(state) AS state",
        "min(start_ts) AS start_ts",
        "max(end_ts) AS end_ts",
        "sum(length) AS length",
        *(agg.combined for agg in aggregates),
        "min(place) AS place",
        "max(if(is_last, next_ts, NULL)) AS next_ts",
        "max(if(is_last, next_state, NULL)) AS next_state",
    ).drop("spell_no")
