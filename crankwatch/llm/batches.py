"""Vectorized text processing within a task: size-bounded batching and word tokenization into arrays."""

import gc
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"


def split_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split non-null texts into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return split_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 * BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows to about ``target_bytes`` of ``text`` per batch, regardless of input batch sizes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in split_by_bytes(batch["text"], target_bytes // 4):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1]["text"].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))[
            : len(sorted_values)
        ]
    )


class TokenizedBatch:
    """A batch of texts tokenized into words: maximal byte sequences containing none of the ASCII ``separators``.

    ``values`` holds all words in order, with A-Z lowercased if ``fold_case`` is set. The words of text ``i`` are
    ``values[first[i]:first[i + 1]]``. ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``joined``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, *, fold_case: bool = True
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.joined = separators[:1].join([b"", *encoded, b""])
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in encoded])

        normalized = self.joined.lower() if fold_case else self.joined
        word_mask = np.frombuffer(
            normalized.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        buffers = sizes_to_offsets(self.ends - self.starts), normalized.translate(
            None, separators
        )
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, hashing each distinct word in the batch only once."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash for each n-gram of ``ngram_size`` consecutive hashes."""
    n_ngrams = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + n_ngrams]
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
