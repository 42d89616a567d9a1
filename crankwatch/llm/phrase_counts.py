"""Count the frequent phrases of a corpus with broadcast double-array tries.

Too many phrases occur only once or twice to group them all by string, so they are first pruned by 64-bit hash: a
phrase is a candidate only if its hash and those of all its subphrases are frequent (the Apriori rule). Each
candidate's string is recovered from a few texts known to contain it. The candidates are loaded into tries, which are
traversed from every position of every text at once, and the state visit counts are summed across tasks. This step
compares the actual words, so the counts are exact.

The candidate set grows with the corpus, but broadcast size is capped. The tries therefore hold the most frequent
candidates, which account for most occurrences, and only the rare ones that do not fit are shuffled as strings.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from crankwatch.llm.batches import (
    TokenizedBatch,
    release_memory,
    find_run_starts,
    rebatch_by_text_size,
    hash_ngrams,
)
from crankwatch.llm.double_array import DEAD_STATE, ROOT_STATE, DoubleArrayTrie
from crankwatch.llm.packing import (
    PACKED_FIELDS,
    assign_buckets,
    choose_num_buckets,
    pack_records,
    iter_record_batches,
)
from crankwatch.operators.frames import aggregate
from crankwatch.settings import get_broadcast_threshold_bytes
from crankwatch.staging import StagingArea

# Phrases never span these delimiters. Within a segment, words are separated by spaces and tabs.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Texts are hashed by content into 256 groups (``lot``). A phrase is extracted only from the lowest group it occurs in.
_PARTIAL_COUNT_DTYPE = np.dtype([("hash", "u8"), ("count", "u4"), ("lot", "u1")])
_MAX_PARTIAL_COUNT = np.iinfo(_PARTIAL_COUNT_DTYPE["count"]).max
_TOTAL_COUNT_DTYPE = np.dtype([("phrase_id", "i8"), ("count", "i8")])
_TOTALS_PER_BUCKET = 4096

# These give the Bloom filter a false positive rate of 1 in 200.
_FILTER_BITS_PER_KEY = 16
_BLOOM_NUM_HASHES = 4

# Estimated trie bytes per candidate beyond its text, and shards per broadcast. Actual trie sizes are still checked.
_CANDIDATE_OVERHEAD_BYTES = 24
_SHARDS_PER_BROADCAST = 2
_TOTAL_BYTES_EXPR = f"coalesce(sum(octet_length(lang) + octet_length(phrase) + {_CANDIDATE_OVERHEAD_BYTES}L), 0)"

# Granularity of the log-scale tiers used to rank candidates by weight.
_TIERS_PER_DOUBLING = 2


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, staging: StagingArea
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for ``texts`` (non-null ``lang`` and ``text``), with A-Z lowercased.

    The result includes every phrase of 2 to ``max_words`` words that occurs at least ``min_count`` times in a language,
    the individual words of those phrases, and the empty phrase, counted once per word. Other words may also appear.
    """
    bloom_filter, hash_counts = _build_bloom_filter(
        texts, max_words, min_count, staging
    )
    candidates = _find_candidate_phrases(texts, bloom_filter, hash_counts)
    candidates = staging.stage(
        candidates.withColumn("phrase_id", monotonically_increasing_id())
    )
    tries, overflow = _broadcast_tries(candidates)
    counts = []
    if tries:
        counts.append(
            _count_with_tries(texts, tries)
            .join(candidates, "phrase_id")
            .drop("phrase_id", "weight")
        )
    if overflow is not None:
        counts.append(
            _count_by_shuffle(texts, bloom_filter, tries).join(
                overflow, ["lang", "phrase"], "left_semi"
            )
        )
    return staging.stage(
        reduce(DataFrame.unionByName, counts).filter(col("count") >= min_count)
    )


class _PhraseBloomFilter(NamedTuple):
    """A Bloom filter of frequent phrase hashes, up to ``max_words`` words, both alone and combined with a group id."""

    max_words: int = 1
    cells: Broadcast | None = None

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells.value
        masks = _bloom_bitmasks(keys)
        return (
            cells.take(assign_buckets(keys, len(cells)).view(np.int64)) & masks == masks
        )


def _hash_with_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return hash_ngrams(hashes + group_ids, 1)


def _bloom_bitmasks(keys: np.ndarray) -> np.ndarray:
    bit_positions = (
        keys >> np.uint64(6 * probe) & np.uint64(63)
        for probe in range(_BLOOM_NUM_HASHES)
    )
    return reduce(
        np.bitwise_or, (np.uint64(1) << position for position in bit_positions)
    )


class _TokenizedChunk(TokenizedBatch):
    """A chunk of texts split into words.

    For each word, ``lang`` is its language's index in ``langs``, and ``runs_on`` is true if its segment continues.
    """

    def __init__(self, chunk: pa.RecordBatch):
        super().__init__(chunk["text"], SEGMENT_DELIMITERS + b" \t")
        is_delimiter = np.frombuffer(
            self.joined.translate(
                bytes(byte in SEGMENT_DELIMITERS for byte in range(256))
            ),
            bool,
        )
        continues_segment = np.ones(len(self.starts) + 1, bool)
        continues_segment[
            np.searchsorted(self.starts, np.flatnonzero(is_delimiter))
        ] = False
        self.runs_on = continues_segment[1:]
        encoded = chunk["lang"].dictionary_encode()
        self.langs, self.lang = encoded.dictionary, np.repeat(
            encoded.indices.to_numpy(), self.counts()
        )

    def lots(self) -> np.ndarray:
        """Return the group id (an 8-bit content hash) of each word's text."""
        texts = (
            self.joined[start:stop]
            for start, stop in pairwise(self.text_starts.tolist())
        )
        return np.repeat(
            np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64).astype(
                np.uint8
            ),
            self.counts(),
        )

    def phrases(
        self, bloom_filter: _PhraseBloomFilter, max_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, hashes) for each length from 2, pruning phrases with any part the filter rejects."""
        word_hashes = self.hashes()
        starts = np.arange(len(self.lang))
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(lang, seed=1) for lang in self.langs.to_pylist()],
            np.uint64,
        )
        hashes = hash_ngrams(seeds[self.lang] + word_hashes, 1)
        for length in range(2, max_words + 1):
            has_both_subphrases = (np.diff(starts, append=-1) == 1) & self.runs_on[
                starts
            ]
            starts = starts[has_both_subphrases]
            hashes = hash_ngrams(
                hashes[has_both_subphrases] + word_hashes[starts + length - 1], 1
            )
            if length <= bloom_filter.max_words:
                passes_filter = bloom_filter.passes(hashes)
                starts = starts[passes_filter]
                hashes = hashes[passes_filter]
            yield length, starts, hashes

    def spell(self, starts: np.ndarray, length: int) -> pa.Table:
        """Return ``lang`` and ``phrase`` strings for the ``length`` words at each start index."""
        words = self.values.take((starts[:, None] + np.arange(length)).ravel()).cast(
            pa.string()
        )
        phrases = pc.binary_join(
            pa.ListArray.from_arrays(length * np.arange(len(starts) + 1), words), " "
        )
        return pa.table(
            {
                "lang": self.langs.take(self.lang[starts]).cast(pa.string()),
                "phrase": phrases,
            }
        )


def _iter_tokenized_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_TokenizedChunk]:
    yield from map(_TokenizedChunk, rebatch_by_text_size(batches))
    release_memory()


def _build_bloom_filter(
    texts: DataFrame, max_words: int, min_count: int, staging: StagingArea
) -> tuple[_PhraseBloomFilter, DataFrame]:
    """Return the Bloom filter and a DataFrame of frequent hashes (``key``) with their counts (``tally``).

    Each pass over the texts doubles the phrase length that the filter covers. Its size is capped at the broadcast
    threshold, which can increase false positives but never causes false negatives.
    """
    spark = texts.sparkSession
    n_buckets = choose_num_buckets(texts)
    bloom_filter = _PhraseBloomFilter()
    key_dfs = []
    while bloom_filter.max_words < max_words:
        next_max_words = min(max_words, 2 * bloom_filter.max_words)
        key_dfs.append(
            staging.stage(
                _find_frequent_keys(
                    texts, bloom_filter, next_max_words, min_count, n_buckets
                )
            )
        )
        keys = reduce(DataFrame.union, key_dfs)
        n_cells = max(
            1,
            min(
                keys.count() * _FILTER_BITS_PER_KEY // 64,
                get_broadcast_threshold_bytes(spark) // 8,
            ),
        )
        cell_expr = (
            f"int(shiftright(shiftrightunsigned(key, 32) * {n_cells}, 32)) AS cell"
        )
        nonzero_cells = aggregate(keys, [cell_expr], "bit_or(bits) AS bits").toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        bloom_filter = _PhraseBloomFilter(
            next_max_words, spark.sparkContext.broadcast(cells.view(np.uint64))
        )
    return bloom_filter, keys.filter("tally > 0").select("key", "tally")


def _find_frequent_keys(
    texts: DataFrame,
    bloom_filter: _PhraseBloomFilter,
    max_words: int,
    min_count: int,
    n_buckets: int,
) -> DataFrame:
    """Return the Bloom filter entries (``key``, ``bits``) for frequent phrases longer than the filter covers.

    ``tally`` is the phrase count for a plain phrase hash, and 0 for a hash combined with a group id.
    """

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_tokenized_chunks(batches):
            longer_phrases = [
                matches
                for length, *matches in chunk.phrases(bloom_filter, max_words)
                if length > bloom_filter.max_words
            ]
            starts, hashes = map(np.concatenate, zip(*longer_phrases))
            partial_counts = _aggregate_hash_counts(
                hashes, np.ones(len(hashes), np.uint32), chunk.lots()[starts]
            )
            yield pack_records(
                partial_counts, assign_buckets(partial_counts["hash"], n_buckets)
            )

    def merge_counts(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, _PARTIAL_COUNT_DTYPE)
        for batch in iter_record_batches(bucket, _PARTIAL_COUNT_DTYPE):
            totals = _aggregate_hash_counts(
                *(
                    np.concatenate([totals[name], batch[name]])
                    for name in _PARTIAL_COUNT_DTYPE.names
                )
            )
        frequent = totals[totals["count"] >= min(min_count, _MAX_PARTIAL_COUNT)]
        keys = np.concatenate(
            [frequent["hash"], _hash_with_group(frequent["hash"], frequent["lot"])]
        )
        counts = np.pad(frequent["count"].astype(np.int64), (0, len(frequent)))
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "bits": _bloom_bitmasks(keys).view(np.int64),
                "tally": counts,
            }
        )

    buckets = texts.mapInArrow(count_hashes, PACKED_FIELDS).groupBy("bucket")
    return buckets.applyInArrow(merge_counts, "key long, bits long, tally long")


def _aggregate_hash_counts(
    hashes: np.ndarray, counts: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return each distinct hash with its lowest group id and its total count, capped at ``_MAX_PARTIAL_COUNT``."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    totals = np.empty(len(starts), _PARTIAL_COUNT_DTYPE)
    totals["hash"] = hashes[order[starts]]
    totals["count"] = np.minimum(
        np.add.reduceat(counts[order], starts, dtype=np.int64), _MAX_PARTIAL_COUNT
    )
    totals["lot"] = np.minimum.reduceat(group_ids[order], starts)
    return totals


def _find_candidate_phrases(
    texts: DataFrame, bloom_filter: _PhraseBloomFilter, hash_counts: DataFrame
) -> DataFrame:
    """Return the distinct phrases with frequent hashes, their individual words and the empty phrase.

    A phrase's ``weight`` is its hash count, and a word takes the weight of its most frequent bigram. Bloom filter
    false positives have no match in ``hash_counts`` and are dropped.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_hashes = dict.fromkeys(
            range(bloom_filter.max_words + 1), np.zeros(0, np.uint64)
        )
        for chunk in _iter_tokenized_chunks(batches):
            group_ids = chunk.lots()
            for length, starts, hashes in chunk.phrases(
                bloom_filter, bloom_filter.max_words
            ):
                matches_group = bloom_filter.passes(
                    _hash_with_group(hashes, group_ids[starts])
                )
                starts, (hashes, first_indices) = starts[matches_group], np.unique(
                    hashes[matches_group], return_index=True
                )
                is_new = np.isin(
                    hashes, seen_hashes[length], assume_unique=True, invert=True
                )
                seen_hashes[length] = np.concatenate(
                    [seen_hashes[length], hashes[is_new]]
                )
                new_phrases = chunk.spell(starts[first_indices[is_new]], length)
                yield from new_phrases.append_column(
                    "key", pa.array(hashes[is_new].view(np.int64))
                ).to_batches()

    with_words_expr = (
        "if(size(words) = 2, concat(words, array('', phrase)), array(phrase))"
    )
    phrases = (
        texts.mapInArrow(extract_candidates, "lang string, phrase string, key long")
        .join(hash_counts, "key")
        .selectExpr("*", "split(phrase, ' ') AS words")
        .selectExpr("lang", f"explode({with_words_expr}) AS phrase", "tally")
    )
    return aggregate(phrases, ["lang", "phrase"], "max(tally) AS weight")


class _PhraseTrie(NamedTuple):
    """A trie keyed by language followed by the words of a phrase, all encoded as indices into ``alphabet``."""

    alphabet: pa.Array
    arrays: tuple
    accepting: np.ndarray
    phrase_ids: np.ndarray

    @classmethod
    def build(cls, candidates: pa.Table) -> Self:
        keys = candidates["key"].combine_chunks()
        encoded = keys.flatten().cast(pa.large_binary()).dictionary_encode()
        trie, accepting = DoubleArrayTrie.build(
            encoded.indices.to_numpy(), keys.offsets.to_numpy()
        )
        return cls(
            encoded.dictionary,
            tuple(trie),
            accepting.astype(np.int32),
            candidates["phrase_id"].to_numpy(),
        )

    @property
    def trie(self) -> DoubleArrayTrie:
        return DoubleArrayTrie(*self.arrays)

    @property
    def nbytes(self) -> int:
        parts = (
            self.alphabet,
            self.trie.base,
            self.trie.check,
            self.accepting,
            self.phrase_ids,
        )
        return sum(part.nbytes for part in parts)

    def visits(self, chunk: _TokenizedChunk) -> np.ndarray:
        """Count the visits to each state when the trie is traversed from every word."""
        return sum(
            np.bincount(states, minlength=len(self.trie.base))
            for _, states in self.walk(chunk)
        )

    def accepted(self, chunk: _TokenizedChunk) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each phrase length from 0 with the start indices of the phrases that this trie matches."""
        is_accepting = np.zeros(len(self.trie.base), bool)
        is_accepting[self.accepting] = True
        for length, (positions, states) in enumerate(self.walk(chunk)):
            yield length, positions[is_accepting[states]] - max(0, length - 1)

    def walk(self, chunk: _TokenizedChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and states of the active traversals, after the language and after each word."""
        trie = self.trie
        tokens = pa.chunked_array([chunk.langs.cast(pa.large_binary()), chunk.values])
        lang_ids, word_ids = np.split(
            pc.index_in(tokens, self.alphabet).fill_null(-1).to_numpy(),
            [len(chunk.langs)],
        )
        states = (
            trie.advance(np.full(len(lang_ids), ROOT_STATE), lang_ids) * (lang_ids >= 0)
        )[chunk.lang]
        yield np.arange(len(states)), states
        positions = np.flatnonzero((states != DEAD_STATE) & (word_ids >= 0))
        states = states[positions]
        can_extend = chunk.runs_on & (np.roll(word_ids, -1) >= 0)
        while len(positions):
            states = trie.advance(states, word_ids[positions])
            yield positions, states
            is_active = (states != DEAD_STATE) & can_extend[positions]
            positions = positions[is_active] + 1
            states = states[is_active]


def _broadcast_tries(candidates: DataFrame) -> tuple[list[Broadcast], DataFrame | None]:
    """Broadcast one trie per shard, up to the size limit. Return the broadcasts and the overflow candidates, if any."""
    spark, tries = candidates.sparkSession, []
    remaining_bytes = max_bytes = get_broadcast_threshold_bytes(spark)
    shard_expr, n_shards = _assign_shards_by_weight(
        candidates, max(1, max_bytes // _SHARDS_PER_BROADCAST)
    )
    key_expr = "concat(array(lang), array_remove(split(phrase, ' '), '')) AS key"
    for shard_id in range(n_shards):
        shard = candidates.filter(f"{shard_expr} = {shard_id}")
        is_collectable = shard.selectExpr(_TOTAL_BYTES_EXPR).first()[0] <= max_bytes
        trie = (
            _PhraseTrie.build(shard.selectExpr("phrase_id", key_expr).toArrow())
            if is_collectable
            else None
        )
        if trie is None or trie.nbytes > remaining_bytes:
            return tries, candidates.filter(f"{shard_expr} >= {shard_id}")
        remaining_bytes -= trie.nbytes
        tries.append(spark.sparkContext.broadcast(tuple(trie)))
    return tries, None


def _assign_shards_by_weight(
    candidates: DataFrame, shard_bytes: int
) -> tuple[str, int]:
    """Return a SQL expression that assigns candidates to shards, highest weight first, and the number of shards.

    Each tier of similar weights gets a contiguous byte range, and a hash sets each candidate's offset within its tier.
    """
    tier_expr = f"int({_TIERS_PER_DOUBLING} * log2(weight))"
    tier_bytes = np.zeros(64 * _TIERS_PER_DOUBLING, np.int64)
    for tier, n_bytes in aggregate(
        candidates, [tier_expr], _TOTAL_BYTES_EXPR
    ).collect():
        tier_bytes[tier] = n_bytes

    def build_tier_lookup(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[{tier_expr}]"

    offset_expr = f"{build_tier_lookup(tier_bytes.sum() - tier_bytes.cumsum())} + pmod(xxhash64(lang, phrase), {build_tier_lookup(tier_bytes)})"
    return f"({offset_expr}) DIV {shard_bytes}", max(
        1, math.ceil(tier_bytes.sum() / shard_bytes)
    )


def _count_with_tries(texts: DataFrame, broadcasts: Sequence[Broadcast]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [_PhraseTrie(*broadcast.value) for broadcast in broadcasts]
        totals = [np.zeros(len(shard.accepting), np.int64) for shard in shards]
        for chunk in _iter_tokenized_chunks(batches):
            for shard, total in zip(shards, totals):
                total += shard.visits(chunk)[shard.accepting]
        records = np.empty(sum(map(len, totals)), _TOTAL_COUNT_DTYPE)
        records["phrase_id"] = np.concatenate([shard.phrase_ids for shard in shards])
        records["count"] = np.concatenate(totals)
        nonzero_indices = np.flatnonzero(records["count"])
        yield pack_records(
            records[nonzero_indices], nonzero_indices // _TOTALS_PER_BUCKET
        )

    def merge_counts(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_ids = counts = np.zeros(0, np.int64)
        for batch in iter_record_batches(bucket, _TOTAL_COUNT_DTYPE):
            phrase_ids, inverse = np.unique(
                np.concatenate([phrase_ids, batch["phrase_id"]]), return_inverse=True
            )
            partial_counts = np.concatenate([counts, batch["count"]])
            counts = np.zeros(len(phrase_ids), np.int64)
            np.add.at(counts, inverse, partial_counts)
        yield pa.record_batch({"phrase_id": phrase_ids, "count": counts})

    return (
        texts.mapInArrow(count_partition, PACKED_FIELDS)
        .groupBy("bucket")
        .applyInArrow(merge_counts, "phrase_id long, count long")
    )


def _count_by_shuffle(
    texts: DataFrame, bloom_filter: _PhraseBloomFilter, broadcasts: Sequence[Broadcast]
) -> DataFrame:
    """Count the words and Bloom-filtered phrases not in any trie, pre-aggregating each chunk before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [_PhraseTrie(*broadcast.value) for broadcast in broadcasts]
        for chunk in _iter_tokenized_chunks(batches):
            is_unmatched = np.ones((bloom_filter.max_words + 1, len(chunk.lang)), bool)
            for shard in shards:
                for length, matched_starts in islice(
                    shard.accepted(chunk), len(is_unmatched)
                ):
                    is_unmatched[length, matched_starts] = False
            starts_by_length = dict.fromkeys((0, 1), np.arange(len(chunk.lang)))
            starts_by_length |= {
                length: starts
                for length, starts, _ in chunk.phrases(
                    bloom_filter, bloom_filter.max_words
                )
            }
            for length, starts in starts_by_length.items():
                grouped = chunk.spell(
                    starts[is_unmatched[length, starts]], length
                ).group_by(["lang", "phrase"], use_threads=False)
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, phrase string, count_all long"
    )
    return aggregate(partial_counts, ["lang", "phrase"], "sum(count_all) AS count")
