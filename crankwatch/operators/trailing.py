"""Count, mean and variance over a trailing time window, at a cost independent of the window length.

Spark re-aggregates a sliding frame for every row, which is quadratic for an engine that logs often. Here
time is bucketed into blocks of the window length. A row's window is then the head of its own block plus the
tail of the previous block, and both are running aggregates: every row is replicated into the next block, where
tails accumulate backwards over the replicas and heads forwards over the originals. Nothing is ever subtracted,
so an outlier leaves no residual rounding error once it is outside the window.

A block too large for one task is split into sub-partitions, and each row's local moments are merged with those
of the sub-partitions fully contained in its window.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from crankwatch.functions.moments import Moments
from crankwatch.functions.numeric import floor_div
from crankwatch.operators.frames import (
    CUMULATIVE_FRAME,
    aggregate,
    filter_without_pushdown,
    over,
)
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.slices import find_split_points
from crankwatch.staging import stage


class _WindowSide(NamedTuple):
    """The row filter, sort direction and frame bound for the head or tail of a window."""

    name: str
    source: str
    direction: str
    includes_same_offset: bool


def with_trailing_moments(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    length: int,
    *,
    where: str = "true",
    clock: str = "unix_micros(ts)",
    include_current: bool = True,
    sized_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``Moments.named(value)`` for each column in ``value_cols``, computed per key over ``(t - length, t]``.

    Only rows matching ``where`` are aggregated, and rows at ``t`` itself only if ``include_current``.
    Negate ``clock`` for a forward-looking window. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame with the same keys and timestamps as ``sized_on``; ``rows`` is then computed only once.
    """
    tail = _WindowSide("tail", f"is_echo AND ({where})", "DESC", False)
    head = _WindowSide("head", f"NOT is_echo AND ({where})", "ASC", include_current)
    block = [*keys, "block"]
    split_points = find_split_points(
        _replicate_to_next_block(rows if sized_on is None else sized_on, clock, length),
        block,
        ["offset"],
    )

    if split_points is None:
        windowed = _compute_local_moments(
            _replicate_to_next_block(rows, clock, length),
            block,
            value_cols,
            head,
            tail,
            counted="true",
        )
    else:
        replicated = _replicate_to_next_block(
            rows if sized_on is None else stage(rows), clock, length
        )
        # A timestamp on a split point gets its own sub-partition. Its rows need only the carried moments,
        # so they can be salted by input partition ID to avoid skew, however many there are.
        partitioned = split_points.locate(replicated).selectExpr(
            "*", "2 * piece - int(on_cut) AS part"
        )
        filtered = filter_without_pushdown(partitioned, "NOT (is_echo AND on_cut)")
        salted = filtered.selectExpr(
            "*", "if(on_cut, spark_partition_id(), 0) AS spread"
        )
        local_moments = _compute_local_moments(
            salted,
            [*block, "part", "spread"],
            value_cols,
            head,
            tail,
            counted="NOT on_cut",
        )
        carried_moments = Lookup(
            _compute_carried_moments(
                partitioned.filter("is_crowded"), block, value_cols, head, tail
            ),
            [*block, "part"],
        )
        windowed = _merged(
            carried_moments.join(local_moments, "left"), value_cols, "", "_carried"
        )
    return windowed.selectExpr(
        *rows.columns, *(name for value in value_cols for name in Moments.named(value))
    )


def _replicate_to_next_block(rows: DataFrame, clock: str, length: int) -> DataFrame:
    return rows.selectExpr("*", "explode(array(false, true)) AS is_echo").selectExpr(
        "*",
        f"{floor_div(clock, length)} + int(is_echo) AS block",
        f"pmod({clock}, {length}L) AS offset",
    )


def _compute_local_moments(
    replicated: DataFrame,
    partition_cols: Sequence[str],
    value_cols: Sequence[str],
    head: _WindowSide,
    tail: _WindowSide,
    counted: str,
) -> DataFrame:
    """Compute each original row's moments over the portion of its window within its own sub-partition."""

    def with_side_moments(rows: DataFrame, side: _WindowSide) -> DataFrame:
        frame_end = "CURRENT ROW" if side.includes_same_offset else "1 PRECEDING"
        window = over(
            partition_cols,
            [f"offset {side.direction}"],
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}",
        )
        running_exprs, moment_exprs = [], []
        for value in value_cols:
            masked_value = f"if({side.source} AND {counted}, {value}, NULL)"
            aliases = {
                agg_func: f"{value}_running_{agg_func}"
                for agg_func in ("count", "avg", "var_pop", "max")
            }
            running_exprs += [
                f"{agg_func}({masked_value}) {window} AS {name}"
                for agg_func, name in aliases.items()
            ]
            moment_exprs += Moments.from_parts(*aliases.values()).aliased(
                f"{value}_{side.name}"
            )
        return rows.selectExpr("*", *running_exprs).selectExpr(
            *rows.columns, *moment_exprs
        )

    originals = with_side_moments(replicated, tail).filter("NOT is_echo")
    return _merged(with_side_moments(originals, head), value_cols, "_head", "_tail")


def _compute_carried_moments(
    partitioned: DataFrame,
    block: Sequence[str],
    value_cols: Sequence[str],
    head: _WindowSide,
    tail: _WindowSide,
) -> DataFrame:
    """Compute ``<value>_carried`` per sub-partition: the moments of all sub-partitions fully inside its rows' windows."""
    totals = aggregate(
        partitioned,
        [*block, "part", "on_cut"],
        *(
            column
            for side in (head, tail)
            for value in value_cols
            for column in Moments.of(f"if({side.source}, {value}, NULL)").aliased(
                f"{value}_{side.name}"
            )
        ),
    )
    for side in (head, tail):
        totals = _accumulate_moments(
            totals, block, [f"{value}_{side.name}" for value in value_cols], side
        )
    return _merged(totals, value_cols, "_head", "_tail", into="_carried").drop("on_cut")


def _accumulate_moments(
    totals: DataFrame,
    block: Sequence[str],
    moment_names: Sequence[str],
    side: _WindowSide,
) -> DataFrame:
    """Replace each sub-partition's moments with the cumulative moments for this side of the window."""
    order = [f"part {side.direction}"]
    cumulative_window = over(block, order, CUMULATIVE_FRAME)
    includes_current = "on_cut" if side.includes_same_offset else "false"
    origin_exprs = []
    sum_exprs = []
    in_window_exprs = []
    moment_exprs = []
    for name in moment_names:
        moments = Moments.named(name)
        # Centre on the first sub-partition's mean to keep the sums of squares numerically stable.
        deviation = f"({moments.mean} - {name}_origin)"
        origin_exprs.append(
            f"first({moments.mean}, true) {cumulative_window} AS {name}_origin"
        )
        sum_exprs.append(
            f"struct(sum({moments.size}) {cumulative_window} AS size, sum({moments.size} * {deviation}) {cumulative_window} AS linear, "
            f"sum({moments.size} * ({moments.variance} + {deviation} * {deviation})) {cumulative_window} AS square) AS {name}_sums"
        )
        in_window_exprs.append(
            f"if({includes_current}, {name}_sums, lag({name}_sums) {over(block, order)}) AS {name}_seen"
        )
        size = f"{name}_seen.size"
        mean_shift = f"try_divide({name}_seen.linear, {size})"
        variance = (
            f"abs(try_divide({name}_seen.square, {size}) - {mean_shift} * {mean_shift})"
        )
        moment_exprs += Moments(
            size, f"{name}_origin + {mean_shift}", variance
        ).aliased(name)
    accumulated = (
        totals.selectExpr("*", *origin_exprs)
        .selectExpr("*", *sum_exprs)
        .selectExpr("*", *in_window_exprs)
    )
    return accumulated.selectExpr(
        *_get_passthrough_columns(totals, moment_names), *moment_exprs
    )


def _merged(
    rows: DataFrame,
    value_cols: Sequence[str],
    left_suffix: str,
    right_suffix: str,
    into: str = "",
) -> DataFrame:
    """Merge moments ``<value><left_suffix>`` and ``<value><right_suffix>`` into ``<value><into>``, dropping the inputs."""
    merged_exprs = [
        column
        for value in value_cols
        for column in Moments.named(value + left_suffix)
        .merge(Moments.named(value + right_suffix))
        .aliased(value + into)
    ]
    return rows.selectExpr(
        *_get_passthrough_columns(
            rows,
            [v + suffix for v in value_cols for suffix in (left_suffix, right_suffix)],
        ),
        *merged_exprs,
    )


def _get_passthrough_columns(rows: DataFrame, moment_names: Sequence[str]) -> list[str]:
    moment_cols = {column for name in moment_names for column in Moments.named(name)}
    return [column for column in rows.columns if column not in moment_cols]
