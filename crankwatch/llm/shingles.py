"""Word shingle sets for documents, and a lossless prefilter for sets that cannot have a near-duplicate.

Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle size becomes a
single shingle. Shingles are stored as 64-bit hashes, and each set is identified by a 128-bit hash.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from crankwatch.llm.batches import (
    TokenizedBatch,
    split_by_bytes,
    sizes_to_offsets,
    find_run_starts,
    hash_ngrams,
)
from crankwatch.llm.columns import map_texts
from crankwatch.operators.frames import aggregate

SET_KEY_COLUMNS = ["set_key", "set_check"]

_SET_TYPE = pa.struct([(name, pa.int64()) for name in ("n_shingles", *SET_KEY_COLUMNS)])
_SET_WITH_SHINGLES_TYPE = pa.struct([*_SET_TYPE, ("shingles", pa.list_(pa.int64()))])

_MULTIPLE_OWNERS = 0
_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 32


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedBatch(texts)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, size).view(np.int64)
    shingle_sets = []
    for start, stop in zip(words.first.tolist(), words.first[1:].tolist()):
        if 0 < stop - start < size:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:stop], stop - start).view(np.int64)
            )
        else:
            sorted_hashes = np.sort(ngram_hashes[start : max(start, stop - size + 1)])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def summarize_shingle_set(
    text: Column, size: int, *, with_shingles: bool = False
) -> Column:
    """Return a struct column with ``n_shingles``, the ``SET_KEY_COLUMNS`` and, optionally, ``shingles``."""
    return_type = _SET_WITH_SHINGLES_TYPE if with_shingles else _SET_TYPE

    def summarize_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, size)
        set_sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        fields = [set_sizes, *_hash_sets(shingle_sets).T]
        if with_shingles:
            fields.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(set_sizes), np.concatenate(shingle_sets)
                )
            )
        return pa.StructArray.from_arrays(fields, fields=list(return_type))

    return map_texts(lambda: summarize_batch, return_type, text)


def count_exclusive_shingles(
    texts_df: DataFrame, size: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``set_key``: a lower bound on the number of shingles that occur in no other set.

    If more than ``1 - threshold`` of a set's shingles are exclusive, it cannot be similar to any other set. For a
    unique text, a fixed portion of the hash range (the same for all documents) is enough to prove this, so only that
    sample is shuffled. Sets that cannot be ruled out stay in the similarity join.

    Shingles are deduplicated within each batch and shuffled as packed arrays.
    """
    sample_fraction = min(1.0, 2 * float(1 - threshold))
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    n_buckets = max(
        _MIN_BUCKETS, math.ceil(total_shingles * sample_fraction / _SHINGLES_PER_BUCKET)
    )

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_bytes(batch["text"]):
                shingle_sets = compute_shingle_sets(batch["text"][chunk], size)
                shingles = np.concatenate(shingle_sets)
                owners = np.repeat(
                    _hash_sets(shingle_sets)[:, 0],
                    [len(shingle_set) for shingle_set in shingle_sets],
                )
                in_range = shingles.view(np.uint64) <= max_hash
                yield _pack_by_bucket(
                    *_resolve_shingle_owners(shingles[in_range], owners[in_range]),
                    n_buckets,
                )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        unpacked = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("shingles", "owners")
        )
        _, owners = _resolve_shingle_owners(*unpacked)
        return pa.table(
            list(np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)),
            ["set_key", "n"],
        )

    packed_df = texts_df.select("text").mapInArrow(
        pack_shingles, "bucket long, shingles binary, owners binary"
    )
    counts_df = packed_df.groupBy("bucket").applyInArrow(
        count_exclusive, "set_key long, n long"
    )
    return aggregate(counts_df, ["set_key"], "sum(n) AS n_private")


def _hash_sets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    ).reshape(-1, 2)


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with the key of the set that owns it, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = find_run_starts(shingles)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owner == max_owner, min_owner, _MULTIPLE_OWNERS
    )


def _pack_by_bucket(
    shingles: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack shingles and owners into one row per bucket, grouped by owner so the owner values compress well."""
    buckets = shingles % n_buckets
    order = np.argsort(buckets << 32 | owners & 0xFFFFFFFF)
    starts = find_run_starts(buckets[order])
    offsets = pa.py_buffer(8 * np.append(starts, len(order)))
    arrays = (
        pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for values in (shingles, owners)
    )
    return pa.record_batch(
        [buckets[order[starts]], *(array.cast(pa.binary()) for array in arrays)],
        ["bucket", "shingles", "owners"],
    )
