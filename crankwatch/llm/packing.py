"""Compact serialisation for shuffling a few bytes per word of a corpus.

A Spark row is several times larger than such a record, so records are shuffled as packed arrays, one per bucket.
Each array is stored as byte planes, so the high bytes of ids, counts and positions compress to almost nothing.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crankwatch.llm.batches import find_run_starts

PACKED_FIELDS = "bucket long, records binary"

_TEXT_BYTES_PER_BUCKET = 4 << 20

# A typical bucket is smaller than this. A skewed bucket, with a hot key that every chunk emits, can be any size.
_PORTION_BYTES = 32 << 20


def choose_num_buckets(texts: DataFrame) -> int:
    """Return a bucket count at which each bucket covers at most a few megabytes of ``text`` and every task has work."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * n_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket each 64-bit hash by its upper 32 bits, leaving the lower 32 to distinguish hashes within a bucket."""
    return (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack structured ``records`` into one ``PACKED_FIELDS`` row per bucket, preserving order within each bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    starts = find_run_starts(buckets)
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    planes = [part.T.tobytes() for part in np.split(record_bytes, starts)[1:]]
    return pa.record_batch(
        [buckets[starts], pa.array(planes, pa.binary())], ["bucket", "records"]
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all records from rows produced by ``pack_records``."""
    return _from_byte_planes(_to_byte_planes(packed, dtype), dtype)


def iter_record_batches(
    bucket: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield a bucket's records in batches of bounded size, regardless of how many chunks contributed to it."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, bucket):
        buffer.append(_to_byte_planes(batch, dtype))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= _PORTION_BYTES:
            yield _from_byte_planes(_drain_buffer(buffer), dtype)
            buffered_bytes = 0
    if buffer:
        yield _from_byte_planes(_drain_buffer(buffer), dtype)


def _to_byte_planes(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    payloads = packed["records"].to_pylist()
    return np.concatenate(
        [
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            for payload in payloads
        ],
        axis=1,
    )


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    planes = np.concatenate(buffer, axis=1)
    buffer.clear()
    return planes


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
