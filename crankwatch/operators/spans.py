"""Time range predicates that can be pushed down to Parquet for page skipping."""

from pyspark.sql import DataFrame

from crankwatch.functions.clock import MINUTE, period_index
from crankwatch.operators.frames import aggregate

MAX_RANGES = 64

_MAX_PERIODS = 10_000
_COARSENING_FACTOR = 60


def build_time_range_predicate(rows: DataFrame, ts: str) -> str:
    """Build a selective SQL predicate on column ``ts`` that matches every non-null timestamp in ``rows``.

    The predicate has at most ``MAX_RANGES`` ranges, chosen to exclude the largest gaps between timestamps.
    """
    bound_exprs = f"unix_micros(min({ts}))", f"unix_micros(max({ts}))"
    non_null_rows = rows.filter(f"{ts} IS NOT NULL")
    period_length = MINUTE
    while (
        len(
            periods := aggregate(
                non_null_rows, [period_index(ts, period_length)], *bound_exprs
            ).take(_MAX_PERIODS + 1)
        )
        > _MAX_PERIODS
    ):
        period_length *= _COARSENING_FACTOR
    if not periods:
        return "false"
    _, min_micros, max_micros = zip(*sorted(periods))
    gap_indices = sorted(
        range(1, len(periods)), key=lambda i: max_micros[i - 1] - min_micros[i]
    )
    boundaries = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(periods)]
    return " OR ".join(
        f"({ts} >= timestamp_micros({min_micros[start]}L) AND {ts} <= timestamp_micros({max_micros[stop - 1]}L))"
        for start, stop in zip(boundaries, boundaries[1:])
    )
