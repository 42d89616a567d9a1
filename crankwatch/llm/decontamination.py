"""Detect and remove benchmark contamination in training text.

Generalised suffix automata are built from the normalised words of the benchmark items. Running a document through
them gives the longest match ending at each word. A match is a hit if it is long enough or covers enough of an item.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crankwatch.llm.batches import TokenizedBatch
from crankwatch.llm.benchmark_blocks import (
    SEPARATORS,
    BenchmarkBlock,
    broadcast_blocks,
    get_filter_positions,
)
from crankwatch.llm.columns import map_texts, sanitize_text, with_struct_fields

_REPORT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        (
            "hit_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
        ("item_ids", pa.list_(pa.string())),
        ("clean_text", pa.string()),
    ]
)

Span = tuple[int, int]


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    coverage: float = 1.0,
    text: str = "text",
    block_bytes: int = 1 << 20,
    max_benchmark_bytes: int = 128 << 20,
) -> DataFrame:
    """Add each document's overlap with ``benchmark`` (``item_id``, ``text``) and its decontaminated text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it is
    part of a run that matches ``window`` consecutive words of an item, or a contiguous ``coverage`` fraction of one.
    The new columns are ``n_words``, ``n_hit``, ``hit_spans`` (word indices, end exclusive), ``item_ids`` (sorted
    strings) and ``clean_text``; existing columns with those names are replaced. If removing a span creates a new
    match, that is removed too, so ``clean_text`` has no hits. The other columns describe the original text.

    Null texts have no words, never match and stay null. Items that share an ID are reported once, and items with a
    null ID can match but are not listed. Duplicate documents are reported separately, and texts are never
    truncated. An empty benchmark produces no hits. Words are compared by 64-bit hash.

    Documents are scanned once with no shuffle. ``block_bytes`` only limits the size of each automaton build task and
    does not affect results. Every worker holds all automata in memory, at about seven times the size of the items, so
    the benchmark size is checked first and ``ValueError`` is raised if it exceeds ``max_benchmark_bytes``.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be positive and coverage must lie in (0, 1]")
    blocks = broadcast_blocks(
        benchmark, window, coverage, block_bytes, max_benchmark_bytes
    )
    report = map_texts(
        lambda: _ContaminationMatcher(blocks, window).report,
        _REPORT_TYPE,
        sanitize_text(text),
    )
    return with_struct_fields(docs, report, clean_text=col(text))


class _ContaminationMatcher:
    def __init__(self, blocks: Sequence[Broadcast], window: int):
        self.blocks = [BenchmarkBlock(*block.value) for block in blocks]
        self.window = window

    def report(self, texts: pa.Array) -> pa.Array:
        """Return a contamination report for each text in the batch."""
        batch = TokenizedBatch(texts, SEPARATORS)
        hashes = batch.hashes()
        row_offsets = batch.first.tolist()
        spans = defaultdict(list)
        windows = defaultdict(lambda: defaultdict(set))
        for start, end, block, window in self._hits(hashes):
            row = bisect_left(row_offsets, end) - 1
            if start >= row_offsets[row]:
                spans[row].append((start - row_offsets[row], end - row_offsets[row]))
                windows[row][block].add(window)

        reports = [(n_words, 0, [], [], None) for n_words in batch.counts().tolist()]
        for row, row_spans in spans.items():
            merged = _merge_spans(row_spans)
            n_hit = sum(end - start for start, end in merged)
            item_ids = {
                item
                for block, hits in windows[row].items()
                for item in self.blocks[block].items_with(hits)
            }
            removal_spans = self._lasting_cuts(
                hashes[row_offsets[row] : row_offsets[row + 1]], merged
            )
            reports[row] = (
                reports[row][0],
                n_hit,
                merged,
                sorted(item_ids),
                _remove_spans(batch, row, removal_spans),
            )
        return pa.array(reports, _REPORT_TYPE)

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start, end, block index and window of every benchmark match in a sequence of word hashes."""
        bit_positions = {
            size: get_filter_positions(hashes, size)
            for size in {block.run_words for block in self.blocks}
        }
        for block_index, block in enumerate(self.blocks):
            for end, window in block.hits(hashes, bit_positions[block.run_words]):
                yield end - block.size, end, block_index, window

    def _lasting_cuts(self, hashes: np.ndarray, spans: list[Span]) -> list[Span]:
        """Expand a text's spans until removing them creates no new matches.

        Any new match must cross a newly removed span, so only the words around those spans are rescanned.
        """
        # Sparse linked list holding only the neighbours that changed because of a removal.
        prev_word: dict[int, int] = {}
        next_word: dict[int, int] = {}

        def walk_from(
            index: int, neighbours: dict[int, int], step: int
        ) -> Iterator[int]:
            while 0 <= index < len(hashes):
                yield index
                index = neighbours.get(index, index + step)

        removal_spans = []
        while spans:
            removal_spans += spans
            splice_points, new_spans = set(), []
            for start, end in spans:
                left = prev_word.get(start, start - 1)
                right = next_word.get(end - 1, end)
                next_word[left], prev_word[right] = right, left
                splice_points.add(left)
            for left in splice_points:
                sides = walk_from(left, prev_word, -1), walk_from(
                    next_word[left], next_word, 1
                )
                context = sorted(
                    index for side in sides for index in islice(side, self.window - 1)
                )
                new_spans += [
                    (context[start], context[end - 1] + 1)
                    for start, end, _, _ in self._hits(hashes[context])
                ]
            spans = _merge_spans(new_spans)
        return _merge_spans(removal_spans)


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(batch: TokenizedBatch, row: int, spans: list[Span]) -> str:
    offset = batch.first[row]
    bounds = [
        bound
        for start, end in spans
        for bound in (batch.starts[offset + start], batch.ends[offset + end - 1])
    ]
    bounds = [batch.text_starts[row], *bounds, batch.text_starts[row + 1] - 1]
    return b"".join(
        batch.joined[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
    ).decode()
