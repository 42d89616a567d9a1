"""Blocks of benchmark items, each indexed by a suffix automaton. Blocks are built once on executors and broadcast."""

import math
import pickle
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, regexp_count

from crankwatch.llm.batches import TokenizedBatch, sizes_to_offsets, hash_ngrams
from crankwatch.llm.columns import sanitize_text
from crankwatch.llm.suffix_automaton import SuffixAutomaton, compact
from crankwatch.operators.frames import aggregate
from crankwatch.staging import StagingArea

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Each block records its items' word n-grams of this size in a single-hash Bloom filter.
_FILTER_NGRAM_SIZE = 3
_FILTER_HASH_BITS = 22


def get_filter_positions(
    word_hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte index and bitmask of each n-gram in a block's Bloom filter."""
    bit_indices = (
        hash_ngrams(word_hashes, ngram_size) >> np.uint64(64 - _FILTER_HASH_BITS)
    ).view(np.int64)
    return bit_indices >> 3, np.uint8(1) << (bit_indices.astype(np.uint8) & 7)


class BenchmarkBlock(NamedTuple):
    """Index of benchmark items with ``size``-word match windows. Tokens are indices into the hashed ``vocabulary``.

    ``window_of`` maps each state to the state for its last ``size`` words. The items containing the window of state
    ``s`` are ``owners[first_owner[s]:first_owner[s + 1]]``, stored as indices into ``item_ids``.
    """

    size: int
    item_ids: pa.Array
    vocabulary: np.ndarray
    known_runs: np.ndarray
    automaton: tuple[np.ndarray, ...]
    window_of: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, window_size: int) -> Self:
        tokenized = TokenizedBatch(items["text"].combine_chunks(), SEPARATORS)
        word_hashes = tokenized.hashes()
        vocabulary, tokens = np.unique(word_hashes, return_inverse=True)
        ngram_filter = np.zeros(1 << (_FILTER_HASH_BITS - 3), np.uint8)
        np.bitwise_or.at(
            ngram_filter,
            *get_filter_positions(word_hashes, min(window_size, _FILTER_NGRAM_SIZE)),
        )

        sequences = [
            tokens[start:stop].tolist() for start, stop in pairwise(tokenized.first)
        ]
        automaton = SuffixAutomaton.build(sequences)
        state_to_window = automaton.suffix_states(window_size)
        end_states = [
            [
                state
                for state, length in automaton.stream(sequence)
                if length >= window_size
            ]
            for sequence in sequences
        ]
        windows = state_to_window[np.concatenate(end_states)].astype(np.int64)
        item_indices = np.repeat(
            np.arange(len(items)), [len(states) for states in end_states]
        )
        windows, item_indices = np.divmod(
            np.unique(windows * len(items) + item_indices), len(items)
        )
        item_offsets = sizes_to_offsets(
            np.bincount(windows, minlength=len(state_to_window))
        )
        arrays = (
            vocabulary,
            ngram_filter,
            tuple(automaton),
            state_to_window,
            compact(item_offsets),
            compact(item_indices),
        )
        return cls(window_size, items["item_id"].combine_chunks(), *arrays)

    @property
    def run_words(self) -> int:
        return min(self.size, _FILTER_NGRAM_SIZE)

    def hits(
        self, word_hashes: np.ndarray, filter_positions: tuple[np.ndarray, np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield the end offset and window state of every match in ``word_hashes``.

        ``filter_positions`` comes from ``get_filter_positions``. A match cannot contain an n-gram that is absent
        from every item, so only spans that pass the Bloom filter are streamed through the automaton.
        """
        automaton = SuffixAutomaton(*self.automaton)
        candidates = np.flatnonzero(
            (self.known_runs.take(filter_positions[0]) & filter_positions[1]) != 0
        )
        starts = candidates[np.diff(candidates, prepend=-2) > 1]
        stops = (
            candidates[np.diff(candidates, append=len(word_hashes) + 1) > 1]
            + self.run_words
        )
        is_long_enough = stops - starts >= self.size
        for start, stop in zip(
            starts[is_long_enough].tolist(), stops[is_long_enough].tolist()
        ):
            vocab_indices = np.searchsorted(self.vocabulary, word_hashes[start:stop])
            tokens = np.where(
                self.vocabulary.take(vocab_indices, mode="clip")
                == word_hashes[start:stop],
                vocab_indices,
                -1,
            )
            for end, (state, match_length) in enumerate(
                automaton.stream(tokens.tolist()), start + 1
            ):
                if match_length >= self.size:
                    yield end, int(self.window_of[state])

    def items_with(self, windows: set[int]) -> list[str]:
        """Return the IDs of the items that contain any of the given windows."""
        item_indices = [
            self.owners[self.first_owner[window] : self.first_owner[window + 1]]
            for window in windows
        ]
        return (
            self.item_ids.take(np.unique(np.concatenate(item_indices)))
            .drop_null()
            .to_pylist()
        )


def broadcast_blocks(
    benchmark: DataFrame, window: int, coverage: float, block_bytes: int, max_bytes: int
) -> list[Broadcast]:
    """Build a ``BenchmarkBlock`` for roughly every ``block_bytes`` of items and broadcast each as a plain tuple.

    Duplicate items and items without words are dropped.
    """
    n_words = regexp_count("text", lit(_WORD_PATTERN))
    window_size = least(
        lit(window), greatest(lit(1), ceil(F.round(n_words * float(coverage), 9)))
    )
    texts = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    items = (
        texts.filter(col("text").rlike(_WORD_PATTERN))
        .distinct()
        .withColumn("size", window_size)
    )
    bytes_by_size = dict(
        aggregate(items, ["size"], "sum(octet_length(text) + 16L)").collect()
    )
    if sum(bytes_by_size.values()) > max_bytes:
        raise ValueError(
            f"the benchmark holds more than {max_bytes} bytes; raise the limit or take it suite by suite"
        )
    if not bytes_by_size:
        return []

    def build_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        size, bucket = (value.as_py() for value in key)
        return pa.table(
            {
                "name": [f"{size}x{bucket}"],
                "fields": [pickle.dumps(tuple(BenchmarkBlock.build(group, size)))],
            }
        )

    bucket_count_cases = " ".join(
        f"WHEN {size} THEN {math.ceil(total_bytes / block_bytes)}"
        for size, total_bytes in bytes_by_size.items()
    )
    bucketed_items = items.selectExpr(
        "*",
        f"pmod(xxhash64(item_id, text), CASE size {bucket_count_cases} END) AS part",
    )
    with StagingArea(benchmark.sparkSession) as staging:
        blocks = staging.stage(
            bucketed_items.groupBy("size", "part").applyInArrow(
                build_block, "name string, fields binary"
            ),
            ["name"],
        )
        block_rows = (
            blocks.filter(col("name") == name).first()
            for (name,) in blocks.select("name").collect()
        )
        return [
            benchmark.sparkSession.sparkContext.broadcast(pickle.loads(row.fields))
            for row in block_rows
        ]
