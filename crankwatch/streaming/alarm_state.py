"""Track each engine's alarm status and open-window totals in Spark's state store."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crankwatch.analysis.alarms import ALARM_THRESHOLD

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WINDOW_KEYS = ["engine_id", "deadline_ms"]
_TOTAL_COLUMNS = ["readings", "hundredths"]
_SUBTOTAL_SCHEMA = (
    "engine_id string, deadline_ms bigint, readings bigint, hundredths bigint"
)

_ROWS_PER_SUBTOTAL = 1_000_000


def detect_alarm_transitions(readings: DataFrame) -> DataFrame:
    """Emit each window that raises or clears its engine's alarm as soon as the watermark reaches its deadline.

    ``readings`` is a stream of ``engine_id``, ``hundredths`` and the event time ``deadline``, which identifies a
    window. Each output row has the engine, the deadline, and the window's ``readings`` count and ``hundredths`` sum.
    No state is kept for an engine that is not in alarm and has no open window.
    """
    unit_counts = readings.selectExpr(
        "engine_id",
        "unix_millis(deadline) AS deadline_ms",
        "1L AS readings",
        "hundredths",
    )
    # Spark does not allow a streaming aggregation before applyInPandasWithState. Pre-aggregate within each task
    # instead, which avoids the skew of shuffling all of a high-volume engine's readings to one task.
    subtotals = unit_counts.mapInArrow(_compute_subtotals, _SUBTOTAL_SCHEMA)
    # Timeouts require a column marked as event time, although its values are not used.
    event_time_col = (
        lit(None)
        .cast("timestamp")
        .alias("clock", metadata=readings.schema["deadline"].metadata)
    )
    transitions = (
        subtotals.select("*", event_time_col)
        .groupBy("engine_id")
        .applyInPandasWithState(
            _update_engine_state,
            _SUBTOTAL_SCHEMA,
            "is_low boolean, open_windows binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return transitions.selectExpr(
        "engine_id", "timestamp_millis(deadline_ms) AS deadline", *_TOTAL_COLUMNS
    )


def _compute_subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_window(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffer)
            .group_by(_WINDOW_KEYS, use_threads=False)
            .aggregate([(c, "sum") for c in _TOTAL_COLUMNS])
        )
        return (
            sums.rename_columns({f"{name}_sum": name for name in _TOTAL_COLUMNS})
            .select(_WINDOW_KEYS + _TOTAL_COLUMNS)
            .to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_SUBTOTAL:
            yield from sum_by_window(buffer)
            buffer = []
    if buffer:
        yield from sum_by_window(buffer)


def _update_engine_state(
    key: tuple[str], subtotals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge subtotals into an engine's state and emit the alarm transitions of its closed windows.

    Windows are stored as (deadline, readings, hundredths) rows, sorted by deadline.
    """
    columns = ["deadline_ms", *_TOTAL_COLUMNS]
    was_low, serialized_windows = state.get if state.exists else (False, b"")
    chunks = [np.frombuffer(serialized_windows, "<i8").reshape(-1, len(columns))]
    for pdf in subtotals:
        chunks.append(pdf[columns].to_numpy(np.int64))
        if sum(map(len, chunks[1:])) >= _ROWS_PER_SUBTOTAL:
            chunks = [_merged(chunks)]
    windows = _merged(chunks)

    closed, still_open = np.split(
        windows,
        [np.searchsorted(windows[:, 0], state.getCurrentWatermarkMs(), "right")],
    )
    is_low = np.append(
        was_low, np.round(closed[:, 2] / (100 * closed[:, 1]), 9) < ALARM_THRESHOLD
    )
    if len(still_open) or is_low[-1]:
        state.update((bool(is_low[-1]), still_open.astype("<i8").tobytes()))
    else:
        state.remove()
    if len(still_open):
        # Subtract 1 ms because a timeout fires only once the watermark is strictly past it.
        state.setTimeoutTimestamp(int(still_open[0, 0]) - 1)
    if len(transitions := closed[is_low[1:] != is_low[:-1]]):
        yield pd.DataFrame({"engine_id": key[0], **dict(zip(columns, transitions.T))})


def _merged(chunks: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(chunks)
    deadlines, window_indexes = np.unique(rows[:, 0], return_inverse=True)
    totals = np.zeros((len(deadlines), len(_TOTAL_COLUMNS)), np.int64)
    np.add.at(totals, window_indexes, rows[:, 1:])
    return np.column_stack([deadlines, totals])
