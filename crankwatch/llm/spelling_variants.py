"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

Words one edit apart have letter-count vectors with a squared distance of at most two. For words of two adjacent
lengths, these distances are computed from Gram matrices, and only pairs within that bound are verified exactly.

Blocking keeps matrix sizes independent of the vocabulary size. An edit changes only one half of a word, so an
oversized block is split recursively, once per half, into blocks of words that match on that half. Each pair is
emitted by exactly one block: the one whose wildcard range contains the position of the pair's first difference.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    lit,
    regexp_extract_all,
    translate,
)

from crankwatch.llm.batches import split_by_size, find_run_starts
from crankwatch.llm.columns import sanitize_text
from crankwatch.operators.frames import aggregate, stack_expr
from crankwatch.operators.lookup import Lookup
from crankwatch.staging import StagingArea, stage

LETTERS = r"A-Za-zÀ-ÿ"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A block holds words of length ``shorter`` or ``shorter + 1`` that match outside the wildcard range ``[start, stop)``.
_BLOCK_KEY_EXPR = "xxhash64(shorter, start, stop, left(word, start), right(word, shorter - stop)) AS block"

# Sharing columns between letters and capping counts can only underestimate a distance, and keeps float32 exact.
_LETTER_COLUMNS = 64
_MAX_LETTER_COUNT = 255

# Small blocks share one matrix multiplication. Large blocks are chunked to cap the total letters across their pairs.
_TILE_WORDS = 192
_LETTERS_PER_BATCH = 1 << 23


def extract_words(
    docs: DataFrame, *, min_length: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``, lowercasing A-Z.

    Null and empty texts produce no rows, and texts are never truncated. No other columns are read.
    """
    lowercase_text = translate(sanitize_text(text), _UPPER_CASE, _UPPER_CASE.lower())
    matches = regexp_extract_all(
        lowercase_text, lit(f"[{LETTERS}]{{{max(1, min_length):d},}}"), 0
    )
    # With a plain ``explode``, Spark would run the regex a second time to filter out texts with no matches.
    words_df = docs.select(
        col(doc_id).alias("doc_id"), explode_outer(matches).alias("word")
    )
    return words_df.filter("word IS NOT NULL")


def group_spelling_variants(
    occurrences_df: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    word: str = "word",
    block_words: int = 1024,
) -> DataFrame:
    """Build a vocabulary from ``occurrences_df`` (one row per occurrence) and map each word to its canonical form.

    Returns one row per distinct ``word`` that has at least ``min_length`` code points and occurs ``n >= min_count``
    times. ``n_near`` counts its neighbours: vocabulary words one code point insertion, deletion or substitution away.
    ``form`` is the most frequent neighbour, with ties broken by code point order, provided that it occurs
    ``form_n >= dominance * n`` times; otherwise ``form`` and ``form_n`` are null. ``root`` is the last word in the
    chain of ``form`` links and identifies the word's group.

    Null and empty words are dropped, and words are never truncated. Duplicate rows are all counted, and no other
    columns are read. Empty input returns no rows. ``block_words`` only affects performance.
    """
    if min_length < 1 or dominance < 2 or block_words < 2:
        raise ValueError(
            "min_length must be positive, and dominance and block_words at least 2"
        )
    counts_df = aggregate(
        occurrences_df.select(sanitize_text(word).alias("word")),
        ["word"],
        "count(*) AS n",
    )
    with StagingArea(occurrences_df.sparkSession) as scratch:
        # A single predicate prevents pushdown, so length is checked once per distinct word instead of per occurrence.
        vocabulary_df = scratch.stage(
            counts_df.filter(
                f"least(n - {min_count:d}, length(word) - {min_length:d}) >= 0"
            )
        )
        neighbours_df = _find_neighbours(
            _assign_blocks(vocabulary_df, min_length, block_words, scratch)
        )
        has_form = f"(-commonest.negative_n) DIV {dominance:d} >= n"
        variants_df = vocabulary_df.join(neighbours_df, "word", "left").selectExpr(
            "word",
            f"if({has_form}, commonest.near_word, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({has_form}, -commonest.negative_n, NULL) AS form_n",
        )
        variants_df = scratch.stage(variants_df)
        resolved_df = variants_df.join(
            _resolve_roots(variants_df, scratch), "word", "left"
        )
        return stage(
            resolved_df.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def _assign_blocks(
    vocabulary_df: DataFrame, min_length: int, block_words: int, scratch: StagingArea
) -> DataFrame:
    """Return one row per word and block, splitting blocks with more than ``block_words`` words.

    A block with a single wildcard position is not split; its size is bounded by the alphabet instead.
    """
    members_df = (
        vocabulary_df.selectExpr(
            "*", "explode(array(length(word) - 1, length(word))) AS shorter"
        )
        .filter(f"shorter >= {min_length:d}")
        .selectExpr("*", "0 AS start", "shorter AS stop")
    )
    midpoint_expr = "int((bigint(start) + stop) DIV 2)"
    halves_expr = stack_expr(
        [["start", midpoint_expr], [midpoint_expr, "stop"]], ["start", "stop"]
    )
    finished_dfs = []
    while True:
        members_df = scratch.stage(members_df).selectExpr("*", _BLOCK_KEY_EXPR)
        block_sizes_df = aggregate(
            members_df.filter("stop - start > 1"), ["block"], "count(*) AS size"
        )
        oversized_blocks = Lookup(
            block_sizes_df.filter(f"size > {block_words:d}").select("block"), ["block"]
        )
        if oversized_blocks.is_empty:
            return reduce(DataFrame.unionByName, finished_dfs, members_df)
        finished_dfs.append(oversized_blocks.join(members_df, "left_anti"))
        members_df = oversized_blocks.join(members_df, "left_semi").selectExpr(
            "word", "n", "shorter", halves_expr
        )


def _find_neighbours(members_df: DataFrame) -> DataFrame:
    """Return each word's neighbour count (``n_near``) and most frequent neighbour (``commonest``).

    Words without neighbours are omitted. Pairs are aggregated within each task and are never shuffled.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_search_blocks, _rebatch_by_block(batches))

    sorted_df = members_df.repartition("block").sortWithinPartitions(
        "shorter", "block", desc("n"), "word"
    )
    neighbours_df = sorted_df.selectExpr(
        "*", "length(word) > shorter AS is_longer"
    ).mapInArrow(
        search_partition, "word string, n_near long, near_word string, near_n long"
    )
    most_frequent_expr = "min(struct(-near_n AS negative_n, near_word)) AS commonest"
    return aggregate(
        neighbours_df, ["word"], "sum(n_near) AS n_near", most_frequent_expr
    )


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted partition so that each batch holds complete blocks with the same ``shorter`` length."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_block_start = find_run_starts(rows["block"].to_numpy())[-1]
        boundaries = np.union1d(
            find_run_starts(rows["shorter"].to_numpy()), last_block_start
        ).tolist()
        yield from (rows[start:stop] for start, stop in zip(boundaries, boundaries[1:]))
        pending = [rows[boundaries[-1] :]]
    yield from pending


def _search_blocks(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count each word's neighbours within its block and select the best one.

    Rows are sorted by descending frequency, then by word, so the best neighbour has the lowest row index.
    """
    n_near = np.zeros(len(rows), np.int64)
    best = np.full(len(rows), len(rows))
    for pairs in _find_one_edit_pairs(rows):
        for word_idx, neighbour_idx in (pairs, pairs[::-1]):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best, word_idx, neighbour_idx)
    found = np.flatnonzero(n_near)
    columns = (
        rows["word"].take(found),
        n_near[found],
        rows["word"].take(best[found]),
        rows["n"].take(best[found]),
    )
    return pa.record_batch(list(columns), ["word", "n_near", "near_word", "near_n"])


def _find_one_edit_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs at edit distance 1 whose first difference is in their block's wildcard range.

    The left word of a pair is never longer than the right word.
    """
    block, start, stop, is_longer = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("block", "start", "stop", "is_longer")
    )
    shorter_len = rows["shorter"][0].as_py()
    letters = (
        np.array(rows["word"].to_pylist(), f"U{shorter_len + 1}")
        .view(np.uint32)
        .reshape(len(rows), -1)
    )
    counts = _count_letters(letters, is_longer)
    squared_norms = np.einsum("ij,ij->i", counts, counts)

    block_offsets = np.append(find_run_starts(block), len(rows))
    for blocks in split_by_size(np.diff(block_offsets), _TILE_WORDS):
        tile = slice(block_offsets[blocks.start], block_offsets[blocks.stop])
        short_word_idx = tile.start + np.flatnonzero(~is_longer[tile])
        chunk_size = max(1, _LETTERS_PER_BATCH // letters[tile].size)
        for chunk in np.split(
            short_word_idx, range(chunk_size, len(short_word_idx), chunk_size)
        ):
            squared_distances = (
                squared_norms[chunk, None]
                + squared_norms[tile]
                - 2 * (counts[chunk] @ counts[tile].T)
            )
            row_idx, col_idx = np.nonzero(squared_distances <= 2)
            left, right = chunk[row_idx], tile.start + col_idx
            is_candidate = (block[left] == block[right]) & (
                is_longer[right] | (left < right)
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_one_edit, edit_position = _verify_edits(
                letters[left, :shorter_len], letters[right], is_longer[right]
            )
            is_block_match = (
                is_one_edit
                & (start[left] <= edit_position)
                & (edit_position < stop[left])
            )
            yield left[is_block_match], right[is_block_match]


def _count_letters(letters: np.ndarray, is_longer: np.ndarray) -> np.ndarray:
    """Return a letter-count vector per word, ignoring the padding in the last position of shorter words."""
    columns = (
        np.unique(letters, return_inverse=True)[1].reshape(letters.shape)
        % _LETTER_COLUMNS
    )
    bins = columns + _LETTER_COLUMNS * np.arange(len(letters))[:, None]
    counts = np.bincount(
        np.append(bins[:, :-1], bins[is_longer, -1]),
        minlength=_LETTER_COLUMNS * len(letters),
    )
    return (
        np.minimum(counts, _MAX_LETTER_COUNT)
        .astype(np.float32)
        .reshape(len(letters), _LETTER_COLUMNS)
    )


def _verify_edits(
    left: np.ndarray, right: np.ndarray, is_longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each pair is one edit apart, and its first differing index (at most the left word's last)."""
    differs = left != right[:, :-1]
    is_past_edit = np.logical_or.accumulate(differs, axis=1)
    is_insertion = ~(is_past_edit & (left != right[:, 1:])).any(axis=1)
    edit_position = np.count_nonzero(~is_past_edit[:, :-1], axis=1)
    return (
        np.where(is_longer, is_insertion, np.count_nonzero(differs, axis=1) == 1),
        edit_position,
    )


def _resolve_roots(variants_df: DataFrame, scratch: StagingArea) -> DataFrame:
    """Resolve the ``root`` of every word that has a ``form``, using pointer jumping.

    Chains are short because counts at least double at each link, and each iteration halves the chain length.
    """
    links_df = variants_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = links_df.join(links_df.toDF("root", "next_root"), "root", "left")
        updated_df = scratch.stage(
            next_hop_df.selectExpr(
                "word", "coalesce(next_root, root) AS root", "next_root"
            )
        )
        links_df = updated_df.drop("next_root")
        if updated_df.filter("next_root IS NOT NULL").isEmpty():
            return links_df
