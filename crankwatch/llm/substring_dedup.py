"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Every document is split into non-overlapping blocks of half a window, so that any window contains a full block. The
blocks form the index, which is probed with the block-length n-gram at every position of every document. Each hit is
extended to all the full windows that contain it, and the extensions that match across documents merge into maximal
duplicate spans. Text without a hit is not searched beyond the probe stage.

Hits are never joined pairwise to their blocks: thousands of documents may share a block, and any of them may have the
longest match. Equal extensions are shuffled to one bucket instead, where all but the earliest document's are duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from crankwatch.llm.batches import (
    TokenizedBatch,
    sizes_to_offsets,
    release_memory,
    find_run_starts,
    rebatch_by_text_size,
    hash_ngrams,
)
from crankwatch.llm.columns import (
    map_texts,
    unwrap_input_columns,
    sanitize_text,
    with_struct_fields,
)
from crankwatch.llm.packing import (
    PACKED_FIELDS,
    assign_buckets,
    choose_num_buckets,
    pack_records,
    unpack_records,
    iter_record_batches,
)
from crankwatch.llm.screened_lookup import BloomFilteredLookup

# ``text_tag`` distinguishes different texts with the same id. ``is_settled`` marks a record already accepted as a match.
_LOCATION_DTYPE = np.dtype([("doc_id", "i8"), ("text_tag", "i4"), ("position", "i4")])
_PROBE_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("is_settled", "?"), ("fingerprint", "u4")]
)
_EXTENSION_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("is_settled", "?"), ("fingerprint", "V12")]
)

# An n-gram that a task sees more often than this is a hot key, and is extended without an index lookup.
_HOT_KEY_THRESHOLD = 8

_REPORT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_text", pa.string()),
    ]
)


class _SearchStage(NamedTuple):
    """A map-reduce stage that finds matching text positions by shuffling their records into buckets.

    ``send`` maps a chunk of texts to records and the hashes that assign their buckets. ``select`` returns the
    matches in a complete bucket. ``thin`` pre-aggregates part of a bucket, returning the matches accepted so far
    and the few records that must still be compared with the rest.
    """

    record: np.dtype
    send: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    select: Callable[[np.ndarray], np.ndarray]
    thin: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_repeats_removed(
    docs: DataFrame, *, window: int = 13, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched against the input,
    so the earliest occurrence of a passage is kept, as are its repeats in the same document. Adds ``n_words``,
    ``n_removed``, ``repeats`` (the maximal removed spans as word indices, end exclusive) and ``kept_text``, in which the
    remaining words keep their spacing. Input columns with those names are replaced, and all others pass through.

    A null text has no words and stays null. A row with a null id is excluded from matching. Rows that share an id
    are reported separately and are not deduplicated against each other. Texts are never truncated, and an empty
    table gives an empty result. Windows are compared by fingerprints of at least 96 bits.

    To limit skew, a chunk of texts sends a bucket only a few records per passage, however many of its documents
    contain it, and a bucket retains only a few of the records that it receives from all the chunks.
    """
    if window < 1:
        raise ValueError("window must be positive")
    block = (window + 1) // 2
    rows = docs.select(
        struct("*").alias("row"),
        col(doc_id).cast("long").alias("doc_id"),
        F.hash(col(text).cast("string")).alias("text_tag"),
    )
    sanitized_text = sanitize_text(f"row.{text}").alias("text")
    texts = rows.filter("doc_id IS NOT NULL").select(
        "doc_id", "text_tag", sanitized_text
    )
    n_buckets = choose_num_buckets(texts)

    # Texts that share an id also share their anchors: extra anchors are harmless, and this makes probes much smaller.
    untagged = texts.withColumn("text_tag", lit(0))
    probe_stage = _SearchStage(
        _PROBE_DTYPE,
        *(
            partial(step, block=block)
            for step in (_build_probes, _hits, _preaggregate_probes)
        ),
    )
    anchors = _find_match_positions(untagged, probe_stage, n_buckets)
    with_anchors = BloomFilteredLookup(anchors.drop("text_tag"), ["doc_id"]).join(texts)
    extend = partial(_build_extensions, block=block, window=window)
    duplicates = _find_match_positions(
        with_anchors,
        _SearchStage(
            _EXTENSION_DTYPE,
            extend,
            _find_duplicate_extensions,
            _preaggregate_extensions,
        ),
        n_buckets,
    )

    marked = BloomFilteredLookup(duplicates, ["doc_id", "text_tag"]).join(rows, "left")
    report = map_texts(
        lambda: partial(_remove_repeats, window=window),
        _REPORT_TYPE,
        sanitized_text,
        col("places"),
    )
    return unwrap_input_columns(
        with_struct_fields(marked, report, kept_text=col(f"row.{text}")).select(
            "row", *_REPORT_TYPE.names
        )
    )


def _find_match_positions(
    texts: DataFrame, stage: _SearchStage, n_buckets: int
) -> DataFrame:
    """Return a ``places`` bitmap per text, marking the records flagged ``is_settled`` or matched in their bucket."""
    record_dtype, build_records, find_matches, preaggregate = stage

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, hashes in map(build_records, rebatch_by_text_size(batches)):
            is_settled = records["is_settled"]
            hashes[is_settled] = _hash_doc_ids(records[is_settled])
            records["fingerprint"][is_settled] = np.zeros(
                1, records.dtype["fingerprint"]
            )
            yield pack_records(records, assign_buckets(hashes, n_buckets))
        release_memory()

    def pack_matches(*matches: np.ndarray) -> pa.RecordBatch:
        locations = np.concatenate(matches)[list(_LOCATION_DTYPE.names)].astype(
            _LOCATION_DTYPE
        )
        return pack_records(
            locations, assign_buckets(_hash_doc_ids(locations), n_buckets // 2)
        )

    def reduce_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter_record_batches(bucket, record_dtype)
        buffered = next(batches)
        for batch in batches:
            matches, pending = preaggregate(buffered[~buffered["is_settled"]])
            yield pack_matches(buffered[buffered["is_settled"]], matches)
            buffered = np.concatenate([pending, batch])
        yield pack_matches(
            buffered[buffered["is_settled"]],
            find_matches(buffered[~buffered["is_settled"]]),
        )

    packed_matches = (
        texts.mapInArrow(map_to_buckets, PACKED_FIELDS)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, PACKED_FIELDS)
    )
    return packed_matches.groupBy("bucket").applyInArrow(
        _build_position_bitmaps, "doc_id long, text_tag int, places binary"
    )


def _hash_doc_ids(places: np.ndarray) -> np.ndarray:
    return hash_ngrams(places["doc_id"].astype(np.uint64), 1)


def _build_position_bitmaps(bucket: pa.Table) -> pa.Table:
    locations = unpack_records(bucket, _LOCATION_DTYPE)
    locations = locations[np.lexsort((locations["text_tag"], locations["doc_id"]))]
    starts = np.union1d(
        find_run_starts(locations["doc_id"]), find_run_starts(locations["text_tag"])
    )
    byte_offsets = sizes_to_offsets(
        np.maximum.reduceat(locations["position"], starts) // 8 + 1
    )
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[
        np.repeat(8 * byte_offsets[:-1], np.diff(starts, append=len(locations)))
        + locations["position"]
    ] = True
    bitmaps = [
        part.tobytes() for part in np.split(np.packbits(bits), byte_offsets[1:-1])
    ]
    return pa.table(
        {
            "doc_id": locations["doc_id"][starts],
            "text_tag": locations["text_tag"][starts],
            "places": bitmaps,
        }
    )


class _TokenizedTexts(TokenizedBatch):
    """The words of a chunk of texts, indexed across the whole chunk. ``row`` maps each word to its text."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, fold_case=False)
        self.row = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts())

    def run_fits(self, size: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of ``size`` words can start without leaving its text."""
        return np.arange(len(self.row)) + size <= self.first[1:][self.row]

    def marked(self, bitmaps: pa.Array) -> np.ndarray:
        """Return the indices of the words whose bit is set in their text's bitmap."""
        bitmaps = bitmaps.to_pylist()
        bit_offsets = 8 * sizes_to_offsets([len(bitmap) for bitmap in bitmaps])
        set_bits = np.flatnonzero(
            np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8))
        )
        rows = np.searchsorted(bit_offsets, set_bits, "right") - 1
        word_indices = self.first[rows] + set_bits - bit_offsets[rows]
        return word_indices[word_indices < self.first[rows + 1]]

    def covered(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words in any ``size``-word span. ``starts`` must be distinct and may be negative."""
        deltas = np.zeros(len(self.row) + 2 * size, np.int32)
        deltas[starts + size] += 1
        deltas[starts + 2 * size] -= 1
        return np.cumsum(deltas, dtype=np.int32)[size : size + len(self.row)] > 0

    def fingerprints(
        self, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 96-bit fingerprint of the n-gram at each start, and a hash whose upper half adds 32 more bits."""
        hashes = self.hashes()
        hash_pairs = np.stack(
            [
                hash_ngrams(variant, size)[starts]
                for variant in (hashes, hashes.byteswap())
            ],
            axis=1,
        )
        return (
            np.ascontiguousarray(hash_pairs.astype("<u8").view("<u4")[:, :3])
            .view("V12")
            .ravel(),
            hash_pairs[:, 1],
        )

    def records(
        self, chunk: pa.RecordBatch, starts: np.ndarray, record_dtype: np.dtype
    ) -> np.ndarray:
        rows = self.row[starts]
        records = np.zeros(len(starts), record_dtype)
        for name in ("doc_id", "text_tag"):
            records[name] = chunk[name].to_numpy()[rows]
        records["position"] = starts - self.first[rows]
        return records


def _build_probes(chunk: pa.RecordBatch, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a probe for every n-gram of ``block`` words. Block-aligned probes also serve as the index blocks.

    Hot-key probes are accepted as hits on the map side, and only their representatives are sent to the index.
    """
    texts = _TokenizedTexts(chunk["text"])
    starts = np.flatnonzero(texts.run_fits(block))
    hashes = hash_ngrams(texts.hashes(), block)[starts]
    probes = texts.records(chunk, starts, _PROBE_DTYPE)
    probes["fingerprint"] = hashes.astype(np.uint32)

    hot_indices, representatives = _find_hot_probes(probes, hashes, block)
    probes = np.concatenate([probes, probes[representatives]])
    probes["is_settled"][hot_indices] = True
    return probes, np.concatenate([hashes, hashes[representatives]])


def _find_hot_probes(
    probes: np.ndarray, hashes: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hot-key probes and of each key's representatives: its latest probe and earliest block."""
    sorted_hashes = np.sort(hashes)
    hot_indices = np.flatnonzero(
        _is_in(
            hashes,
            sorted_hashes[_HOT_KEY_THRESHOLD:][
                sorted_hashes[_HOT_KEY_THRESHOLD:]
                == sorted_hashes[:-_HOT_KEY_THRESHOLD]
            ],
        )
    )
    hot_indices = hot_indices[
        np.lexsort((probes["doc_id"][hot_indices], hashes[hot_indices]))
    ]
    block_indices = hot_indices[probes["position"][hot_indices] % block == 0]
    return hot_indices, np.concatenate(
        [
            indices[find_run_starts(hashes[indices])]
            for indices in (hot_indices[::-1], block_indices)
        ]
    )


def _preaggregate_probes(
    probes: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    hot_indices, representatives = _find_hot_probes(
        probes, np.ascontiguousarray(probes["fingerprint"]), block
    )
    return probes[hot_indices], np.concatenate(
        [np.delete(probes, hot_indices), probes[representatives]]
    )


def _hits(probes: np.ndarray, block: int) -> np.ndarray:
    """Return the probes that match a block of an earlier document, along with the matched blocks."""
    blocks = probes[probes["position"] % block == 0]
    index, block_codes = np.unique(blocks["fingerprint"], return_inverse=True)
    probe_codes = (
        pc.index_in(np.ascontiguousarray(probes["fingerprint"]), pa.array(index))
        .fill_null(-1)
        .to_numpy()
    )
    probes = probes[probe_codes >= 0]
    probe_codes = probe_codes[probe_codes >= 0]
    earliest = _min_by_group(blocks["doc_id"], block_codes, len(index))
    latest = ~_min_by_group(~probes["doc_id"], probe_codes, len(index))
    return np.concatenate(
        [
            probes[probes["doc_id"] > earliest[probe_codes]],
            blocks[blocks["doc_id"] < latest[block_codes]],
        ]
    )


def _build_extensions(
    chunk: pa.RecordBatch, block: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the distinct windows around each text's anchors, flagging those found in an earlier text of the chunk."""
    texts = _TokenizedTexts(chunk["text"])
    max_shift = window - block
    starts = np.flatnonzero(
        texts.covered(texts.marked(chunk["places"]) - max_shift, max_shift + 1)
        & texts.run_fits(window)
    )
    fingerprints, hashes = texts.fingerprints(starts, window)
    first_indices = np.sort(
        np.unique(
            _factorize(fingerprints) * len(chunk) + texts.row[starts], return_index=True
        )[1]
    )
    extensions = texts.records(chunk, starts[first_indices], _EXTENSION_DTYPE)
    extensions["fingerprint"] = fingerprints[first_indices]
    extensions["is_settled"] = _has_earlier_duplicate(extensions)
    return extensions, hashes[first_indices]


def _find_duplicate_extensions(extensions: np.ndarray) -> np.ndarray:
    return extensions[_has_earlier_duplicate(extensions)]


def _preaggregate_extensions(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_duplicate = _has_earlier_duplicate(extensions)
    return extensions[is_duplicate], extensions[~is_duplicate]


def _has_earlier_duplicate(extensions: np.ndarray) -> np.ndarray:
    codes = _factorize(extensions["fingerprint"])
    return (
        extensions["doc_id"]
        > _min_by_group(extensions["doc_id"], codes, len(codes))[codes]
    )


def _remove_repeats(texts: pa.Array, places: pa.Array, window: int) -> pa.Array:
    """Remove duplicate windows and return a report per text. ``places`` marks an occurrence of each such window."""
    reports = [
        (n_words, 0, [], None)
        for n_words in TokenizedBatch(texts, fold_case=False).counts().tolist()
    ]
    affected = np.flatnonzero(places.is_valid())
    words = _TokenizedTexts(texts.take(affected))
    starts = np.flatnonzero(words.run_fits(window))
    window_keys = (
        _factorize(words.fingerprints(starts, window)[0]) * len(affected)
        + words.row[starts]
    )
    duplicate_keys = window_keys[
        np.searchsorted(starts, words.marked(places.take(affected)))
    ]
    is_removed = words.covered(starts[_is_in(window_keys, duplicate_keys)], window)

    for row, (first, last) in enumerate(
        zip(words.first.tolist(), words.first[1:].tolist())
    ):
        span_bounds = np.flatnonzero(
            np.diff(is_removed[first:last], prepend=False, append=False)
        )
        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        kept_offsets = [
            text_start,
            *np.append(words.starts[first:last], text_end)[span_bounds],
            text_end,
        ]
        kept_text = b"".join(
            words.joined[start:end]
            for start, end in zip(kept_offsets[0::2], kept_offsets[1::2])
        ).decode()
        spans = list(map(tuple, span_bounds.reshape(-1, 2).tolist()))
        reports[affected[row]] = (
            last - first,
            sum(end - start for start, end in spans),
            spans,
            kept_text,
        )
    return pa.array(reports, _REPORT_TYPE)


def _factorize(fingerprints: np.ndarray) -> np.ndarray:
    """Dictionary-encode fingerprints as integer codes starting at 0."""
    buffers = [None, pa.py_buffer(fingerprints.tobytes())]
    values = pa.Array.from_buffers(
        pa.binary(fingerprints.itemsize), len(fingerprints), buffers
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _min_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, np.ascontiguousarray(values))
    return minimums


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
