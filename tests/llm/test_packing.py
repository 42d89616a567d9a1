"""Tests that packed records round-trip and that buckets of any size are read in bounded batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crankwatch.llm import packing
from crankwatch.llm.packing import pack_records, unpack_records, iter_record_batches

RECORD_DTYPE = np.dtype([("key", "u8"), ("flag", "?")])


def make_records(count: int) -> np.ndarray:
    return np.array([(i << 40, i % 3 == 0) for i in range(count)], RECORD_DTYPE)


def test_batches_preserve_bucket_records_in_order(monkeypatch):
    monkeypatch.setattr(packing, "_PORTION_BYTES", 25 * RECORD_DTYPE.itemsize)
    packed = [
        pack_records(chunk, np.zeros(len(chunk), np.uint64))
        for chunk in np.split(make_records(100), range(0, 100, 10))
    ]
    batches = list(iter_record_batches(packed, RECORD_DTYPE))
    assert [len(batch) for batch in batches] == [30, 30, 30, 10]
    assert (
        np.concatenate(batches).tolist()
        == unpack_records(pa.table(pa.concat_batches(packed)), RECORD_DTYPE).tolist()
    )
    assert np.concatenate(batches).tolist() == make_records(100).tolist()


def test_task_receives_bucket_in_multiple_batches(portioning_spark):
    def get_batch_sizes(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "size": [
                    len(batch) for batch in iter_record_batches(bucket, RECORD_DTYPE)
                ]
            }
        )

    packed_df = portioning_spark.createDataFrame(
        pa.Table.from_batches(
            [pack_records(make_records(7), np.zeros(7, np.uint64))] * 5
        )
    )
    assert (
        packed_df.groupBy("bucket").applyInArrow(get_batch_sizes, "size long").collect()
        == [(7,)] * 5
    )
