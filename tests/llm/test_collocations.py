"""Test collocations against brute-force phrase counts, and the trie against a set of prefixes. Texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crankwatch.llm import collocations, phrase_counts
from crankwatch.llm.batches import sizes_to_offsets
from crankwatch.llm.collocations import mine_collocations
from crankwatch.llm.double_array import DEAD_STATE, ROOT_STATE, DoubleArrayTrie
from crankwatch.operators.frames import create_local_df
from crankwatch.settings import BROADCAST_BYTES
from crankwatch.staging import StagingArea
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns


def make_corpus_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string").coalesce(3)


def brute_force(
    rows, max_words=4, min_count=30, absorbed_percent=80, top=2000
) -> list[tuple]:
    def iter_ngrams(words, sizes):
        return (
            words[start : start + size]
            for size in sizes
            for start in range(len(words) - size + 1)
        )

    results = []
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        text = ".".join(
            text or ""
            for row_lang, text in rows
            if lang == ("und" if row_lang is None else row_lang)
        )
        segments = [
            tuple(re.findall(rb"[^ \t]+", segment))
            for segment in re.split(rb"[.,;:!?\n-\r]", text.encode().lower())
        ]
        freq = Counter(
            phrase
            for words in segments
            for phrase in iter_ngrams(words, range(1, max_words + 1))
        )
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for candidate in candidates
            for subphrase in iter_ngrams(candidate, range(2, len(candidate)))
            if 100 * freq[candidate] >= absorbed_percent * freq[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            left, right = min(
                split_counts, key=lambda counts: 2_000_000 * freq[phrase] // sum(counts)
            )
            scored.append(
                (
                    -(2_000_000 * freq[phrase] // (left + right)),
                    -freq[phrase],
                    b" ".join(phrase),
                    left,
                    right,
                )
            )
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left,
                    right,
                    sum(map(len, segments)),
                    -neg_score,
                )
            )
    return sorted(results)


KEY_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 2, 15, 16, 17, 255, 4096, 70_000]), max_size=4).map(
        tuple
    ),
    max_size=40,
)


@settings(deadline=None)
@given(KEY_LISTS, KEY_LISTS)
def test_trie_has_one_state_per_key_prefix(keys, probe_keys):
    symbols = np.array([symbol for key in keys for symbol in key], np.int32)
    trie, end_states = DoubleArrayTrie.build(
        symbols, sizes_to_offsets([len(key) for key in keys])
    )

    def walk(key: tuple) -> int:
        state = np.array([ROOT_STATE])
        for symbol in key:
            state = trie.advance(state, np.array([symbol]))
        return state.item()

    prefixes = {(), *(key[:size] for key in keys for size in range(len(key) + 1))}
    assert list(end_states) == [walk(key) for key in keys]
    assert len({walk(key) for key in prefixes} - {DEAD_STATE}) == len(prefixes)
    assert all(
        walk(key) == DEAD_STATE
        for key in set(probe_keys) - prefixes
        if max(key) <= symbols.max(initial=0)
    )


def test_trie_stays_dense_with_large_alphabet():
    symbols = np.random.default_rng(1).zipf(1.2, 150_000) % 500_000
    trie, _ = DoubleArrayTrie.build(symbols, np.arange(0, len(symbols) + 1, 3))
    assert np.mean(trie.check >= 0) > 0.9


@pytest.mark.parametrize(
    "room, options",
    [
        (1 << 26, {}),
        (1 << 26, {"max_words": 6, "min_count": 2, "top": 40}),
        (1 << 26, {"max_words": 2, "min_count": 1, "top": 5}),
        (60_000, {"min_count": 2, "absorbed_percent": 50}),
        (0, {"min_count": 3}),
    ],
)
def test_collocations_match_brute_force_for_any_broadcast_limit(
    spark, alongside, room, options
):
    rng = random.Random(2)
    fragments = [
        "New",
        "new",
        "york",
        "city",
        "É",
        "é",
        "of",
        "the",
        ",",
        "\t",
        "\n",
        "a-b",
        "x y",
        "new york city",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS * 12, "la " * 5000, generate_text(15_000, 1)]
    rows = [(rng.choice(["en", "en", "new", "", "und", None]), text) for text in texts]

    def check(room: int, options: dict) -> None:
        session = spark.newSession()
        session.conf.set(BROADCAST_BYTES, str(room))
        docs_df = with_clashing_columns(
            make_corpus_df(session, rows), "phrase", "a", "count", "rank"
        )
        expected = brute_force(rows, **options)
        assert (
            sorted(mine_collocations(docs_df, **options).collect()) == expected
            and expected
        )

    alongside(check)


def test_tries_respect_broadcast_limit_and_overflow_candidates_are_returned(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "50000")
    candidates_df = session.range(5000).selectExpr(
        "'en' lang", "concat(id % 70, ' ', id DIV 70) phrase", "id phrase_id"
    )
    broadcasts, overflow_df = phrase_counts._broadcast_tries(
        candidates_df.selectExpr("*", "5000 DIV (phrase_id + 1) weight")
    )
    tries = [phrase_counts._PhraseTrie(*broadcast.value) for broadcast in broadcasts]
    assert 0 < sum(trie.nbytes for trie in tries) <= 50_000
    trie_phrase_ids = [
        phrase_id for trie in tries for phrase_id in trie.phrase_ids.tolist()
    ]
    assert sorted(
        trie_phrase_ids + [row.phrase_id for row in overflow_df.collect()]
    ) == list(range(5000))
    assert set(trie_phrase_ids) > set(range(500))


def test_small_tries_count_most_occurrences_without_shuffling_them(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "30000")
    words = np.random.default_rng(1).zipf(1.3, (6000, 40)) % 3000
    docs_df = make_corpus_df(
        session, [("en", " ".join(f"w{word}" for word in text)) for text in words]
    )
    with StagingArea(session) as staging:
        bloom_filter, counts = phrase_counts._build_bloom_filter(docs_df, 2, 3, staging)
        candidates_df = phrase_counts._find_candidate_phrases(
            docs_df, bloom_filter, counts
        ).selectExpr("*", "xxhash64(phrase) AS phrase_id")
        tries, overflow_df = phrase_counts._broadcast_tries(
            candidates_df := staging.stage(candidates_df)
        )
        trie_phrases = {
            row.phrase for row in candidates_df.subtract(overflow_df).collect()
        }
        shuffled = dict(
            phrase_counts._count_by_shuffle(docs_df, bloom_filter, tries)
            .select("phrase", "count")
            .collect()
        )
    bigram_counts = Counter(
        f"w{first} w{second}" for text in words for first, second in zip(text, text[1:])
    )
    frequent = {phrase: count for phrase, count in bigram_counts.items() if count >= 3}
    trie_counts = [
        count for phrase, count in frequent.items() if phrase in trie_phrases
    ]
    assert (
        len(trie_counts) < len(frequent) / 8
        and sum(trie_counts) > sum(frequent.values()) / 2
    )
    assert trie_phrases.isdisjoint(shuffled) and all(
        shuffled[phrase] == frequent[phrase]
        for phrase in frequent.keys() - trie_phrases
    )


def test_saturated_bloom_filter_adds_no_candidates(cramped_spark):
    docs_df = make_corpus_df(
        cramped_spark, [("en", f"a{i % 300} b. once {i}") for i in range(600)]
    )
    with StagingArea(cramped_spark) as staging:
        candidates = phrase_counts._find_candidate_phrases(
            docs_df, *phrase_counts._build_bloom_filter(docs_df, 2, 2, staging)
        ).collect()
    assert {row.phrase for row in candidates if " " in row.phrase} == {
        f"a{i} b" for i in range(300)
    }


def test_counts_match_brute_force_when_buckets_are_aggregated_in_batches(
    portioning_spark,
):
    rows = [("en", f"{i % 3} red wine {i % 4} {'la ' * i}") for i in range(30)]
    docs_df = make_corpus_df(portioning_spark, rows).repartition(6, "text")
    assert sorted(mine_collocations(docs_df, min_count=8).collect()) == brute_force(
        rows, min_count=8
    )


def test_finds_phrase_occurring_once_per_partition(spark):
    rows = [("en", f"{i} red wine {i}") for i in range(30)]
    actual = mine_collocations(
        make_corpus_df(spark, rows).repartitionByRange(30, "text")
    ).collect()
    assert actual == [("en", 1, "red wine", 30, 30, 30, 120, 1_000_000)]


def test_phrases_do_not_cross_segment_or_document_boundaries(spark):
    docs_df = make_corpus_df(
        spark, [("en", "Red wine. red"), ("en", "wine, red wine"), ("fr", "red wine")]
    ).coalesce(1)
    assert mine_collocations(docs_df, min_count=2).collect() == [
        ("en", 1, "red wine", 2, 3, 3, 6, 666_666)
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 2**61 + 1
    left = 2**62 + 7
    right = 2**62 + 2**61
    rows = [
        ("en", "x y", count),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y z", count * 4 // 5),
    ]
    counts_df = create_local_df(spark, rows, "lang string, phrase string, count long")
    phrases_df = counts_df.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    ).filter("size(words) > 1")
    with StagingArea(spark) as staging:
        filtered_df = collocations._drop_subsumed_phrases(phrases_df, 80).filter(
            "phrase = 'x y'"
        )
        assert collocations._score_phrases(
            filtered_df, counts_df, staging
        ).first().score == 2_000_000 * count // (left + right)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "too few")]], ids=["empty", "rare"]
)
def test_returns_no_rows_without_frequent_phrases(spark, alongside, rows):
    def check(rows: list[tuple]) -> None:
        assert mine_collocations(make_corpus_df(spark, rows)).collect() == []

    alongside(check)
