"""Two-sided CUSUM with reset, parallelized across slices.

For each row of a series, ``up`` is incremented by ``z - slack`` and ``down`` by ``-z - slack``, both floored at 0.
When either exceeds the limit, the row emits a signal and both reset to 0. The recurrence is sequential, but a
signal clears the state: a slice's final sums depend on its initial sums only through the first row to signal,
and few rows are candidates. Each slice is therefore reduced to a small outcome table, the tables of a series
are scanned in order to find each slice's initial sums, and the slices are then replayed in parallel.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType

from crankwatch.operators.slices import SLICE
from crankwatch.settings import READING_ORDER

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DIRECTIONS = ("up", "down")


def _find_first_exceedance(path: np.ndarray, threshold: float) -> np.ndarray:
    """For each point, return the first later index more than ``threshold`` above it, or ``len(path)`` if none."""
    range_maxima = [np.append(path, np.inf)]
    while 2 ** len(range_maxima) <= len(path):
        offset = 2 ** (len(range_maxima) - 1)
        range_maxima.append(
            np.maximum(
                range_maxima[-1],
                np.concatenate([range_maxima[-1][offset:], np.full(offset, np.inf)]),
            )
        )
    indices = np.arange(len(path))
    targets = path + threshold
    for level in reversed(range(len(range_maxima))):
        indices += (range_maxima[level][indices] <= targets) * 2**level
    return indices


class _CusumPath:
    """Cumulative sums for one sensor in one slice. Point 0 precedes the first row; point ``i`` follows row ``i``."""

    def __init__(self, z: np.ndarray, slack: float, limit: float):
        increments = np.nan_to_num(np.stack([z, -z]) - slack, nan=0.0)
        # An increment above the limit always signals; clipping it preserves floating-point precision after a glitch.
        clipped = increments.clip(-limit - 1, limit + 1)
        self.excess = increments - clipped
        self.paths = np.concatenate([np.zeros((2, 1)), clipped.cumsum(axis=1)], axis=1)
        self.limit = limit
        self.never = len(z) + 1
        exceedances = np.minimum(
            _find_first_exceedance(self.paths[0], limit),
            _find_first_exceedance(self.paths[1], limit),
        )
        self.signal_after_reset = np.minimum.accumulate(exceedances[::-1])[::-1]

    def outcomes(self) -> np.ndarray:
        """Return the outcome table, with rows of (up increment, down increment, final up, final down).

        There is one row for each point at which nonzero initial sums could trigger an earlier first signal than
        zero initial sums would. The last row is the fallback; its increments are added to the initial sums.
        """
        points = np.arange(self.never)
        last_reset = np.where(
            self.signal_after_reset < self.never, self.signal_after_reset, points
        )
        for _ in range(self.never.bit_length()):
            last_reset = last_reset[last_reset]
        suffix_min = np.minimum.accumulate(self.paths[:, ::-1], axis=1)[:, ::-1]

        first_signal = self.signal_after_reset[0]
        is_new_max = np.diff(
            np.maximum.accumulate(self.paths[:, :first_signal], axis=1)
        ).any(axis=0)
        resets = np.append(np.flatnonzero(is_new_max) + 1, 0)
        increments = self.paths[:, resets]
        increments[:, -1] = self.paths[:, -1] if first_signal == self.never else -np.inf
        return np.concatenate(
            [increments, self.paths[:, -1:] - suffix_min[:, last_reset[resets]]]
        ).T

    def signals(self, initial_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that signal, and both sums at each of them before the reset."""
        exceedances = np.flatnonzero(
            (self.paths + initial_sums[:, None] > self.limit).any(axis=0)
        )
        point = min([self.signal_after_reset[0], *exceedances[:1]])
        signal_points = []
        while point < self.never:
            signal_points.append(point)
            point = self.signal_after_reset[point]
        floors = np.concatenate([-initial_sums[:, None], self.paths[:, 1:]], axis=1)
        min_since_reset = np.minimum.reduceat(floors, [0, *signal_points], axis=1)[
            :, :-1
        ]
        row_indices = np.array(signal_points, dtype=np.int64) - 1
        return (
            row_indices,
            self.paths[:, row_indices + 1]
            - min_since_reset
            + self.excess[:, row_indices],
        )


def _iter_initial_sums(
    outcome_tables: pa.ChunkedArray, limit: float
) -> Iterator[np.ndarray]:
    """Yield the initial sums for each slice of a series, given the outcome tables in slice order."""
    sums = np.zeros(2)
    for flat_outcomes in outcome_tables:
        yield sums
        outcomes = flat_outcomes.values.to_numpy().reshape(-1, 4)
        accumulated_sums = sums + outcomes[:, :2]
        final_sums = outcomes[:, 2:]
        early_signals = np.flatnonzero((accumulated_sums[:-1] > limit).any(axis=1))
        sums = (
            final_sums[early_signals[0]]
            if len(early_signals)
            else np.maximum(accumulated_sums[-1], final_sums[-1])
        )


def detect_cusum_signals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    slack: float,
    limit: float,
) -> DataFrame:
    """Return one row per signal: keys, ``ts``, ``reading_id``, ``sensor``, ``direction`` and ``shift_sum``.

    ``sliced_df`` must hold each sensor's z-score in a column named after the sensor. Nulls are skipped.
    """
    if slack < 0 or limit <= 0:
        raise ValueError("slack must not be negative and limit must be positive")
    slice_keys = [*keys, SLICE]
    row_keys = [*keys, *READING_ORDER]
    sort_keys = [(column, "ascending") for column in READING_ORDER]
    zscores_df = sliced_df.selectExpr(*slice_keys, *READING_ORDER, *sensors)
    slice_schema = zscores_df.selectExpr(*slice_keys).schema
    for sensor in sensors:
        slice_schema = slice_schema.add(sensor, ArrayType(DoubleType()))
    signal_schema = (
        zscores_df.selectExpr(*row_keys)
        .schema.add("sensor", "string")
        .add("direction", "string")
        .add("shift_sum", "double")
    )
    slice_arrow_schema = to_arrow_schema(slice_schema)
    signal_arrow_schema = to_arrow_schema(signal_schema)

    def summarize_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        outcomes = [
            [_CusumPath(table[sensor].to_numpy(), slack, limit).outcomes().ravel()]
            for sensor in sensors
        ]
        return pa.table(
            [*(table[column][:1] for column in slice_keys), *outcomes],
            schema=slice_arrow_schema,
        )

    def compute_initial_sums(table: pa.Table) -> pa.Table:
        table = table.sort_by(SLICE)
        initial_sums = [
            list(_iter_initial_sums(table[sensor], limit)) for sensor in sensors
        ]
        return pa.table(
            [*(table[column] for column in slice_keys), *initial_sums],
            schema=slice_arrow_schema,
        )

    def detect_slice_signals(table: pa.Table, initial_sums: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        sensor_signals = [
            _CusumPath(table[sensor].to_numpy(), slack, limit).signals(
                initial_sums[sensor][0].values.to_numpy()
            )
            for sensor in sensors
        ]
        signal_rows = table.select(row_keys).take(
            np.concatenate([indices for indices, _ in sensor_signals])
        )
        sensor_names = np.repeat(
            sensors, [len(indices) for indices, _ in sensor_signals]
        )
        sums = np.concatenate(
            [sensor_sums for _, sensor_sums in sensor_signals], axis=1
        )
        directions = np.take(_DIRECTIONS, sums.argmax(axis=0))
        return pa.table(
            [*signal_rows.columns, sensor_names, directions, sums.max(axis=0)],
            schema=signal_arrow_schema,
        )

    summaries_df = zscores_df.groupBy(*slice_keys).applyInArrow(
        summarize_slice, slice_schema
    )
    initial_sums_df = summaries_df.groupBy(*keys).applyInArrow(
        compute_initial_sums, slice_schema
    )
    return (
        zscores_df.groupBy(*slice_keys)
        .cogroup(initial_sums_df.groupBy(*slice_keys))
        .applyInArrow(detect_slice_signals, signal_schema)
    )
