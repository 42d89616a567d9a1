"""Test decontamination against a brute-force search for every benchmark n-gram at every position."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crankwatch.llm.batches import BATCH_BYTES
from crankwatch.llm.decontamination import with_contamination
from crankwatch.llm.suffix_automaton import SuffixAutomaton
from crankwatch.operators.frames import create_local_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, window, coverage):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, math.ceil(coverage * len(item_words)))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    if hit_positions:
        *_, clean_words = brute_force(
            b" ".join(clean_words).decode(), items, window, coverage
        )
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        clean_words,
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_match(sequences, text):
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if size == 0 or any(text[end - size : end] in seq for seq in sequences)
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton.build(sequence.encode() for sequence in sequences)
    assert [length for _, length in automaton.stream(text.encode())] == expected_lengths


@pytest.mark.parametrize(
    "window, coverage, block_bytes",
    [(10, 1.0, 1 << 20), (6, 0.5, 1 << 20), (6, 1.0, 600)],
)
def test_contamination_matches_brute_force(spark, window, coverage, block_bytes):
    rng = random.Random(1)

    def make_random_text(max_words: int, words: list[str]) -> str:
        return "".join(
            rng.choice(words) + rng.choice([" ", "-", ",\n"])
            for _ in range(rng.randint(3, max_words))
        )

    items = [
        (item_id % 18, make_random_text(16, ["a", "B", "é"])) for item_id in range(20)
    ]
    items += [
        (None, "naïve café"),
        (30, None),
        (31, "..."),
        (32, "WORD"),
        (32, "WORD"),
        (33, generate_text(40, 5)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(60, ["A", "b", "é"] * 4 + ["É"]) for _ in range(150)),
    ]
    texts.append(generate_text(20_000, 9) + generate_text(25, 5))
    docs_df = with_clashing_columns(
        documents(spark, texts * 2), "n_words", "item_ids", "clean_text", "digest"
    )
    result_df = with_contamination(
        docs_df,
        make_benchmark_df(spark, items),
        window=window,
        coverage=coverage,
        block_bytes=block_bytes,
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, split_words(row.clean_text))
        for row in collect_sorted(result_df)
    ]
    assert actual == [brute_force(text, items, window, coverage) for text in texts] * 2


def test_removes_only_matched_span(spark):
    docs_df = documents(spark, ["Ünï. ONE, two-three! End", "one two", None])
    rows = collect_sorted(
        with_contamination(docs_df, make_benchmark_df(spark, [(1, "one two three")]))
    )
    assert [row.clean_text for row in rows] == ["Ünï. ! End", "one two", None]
    assert [tuple(span) for span in rows[0].hit_spans] == [(1, 4)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_removes_matches_created_by_earlier_removals(spark, block_bytes):
    benchmark_df = make_benchmark_df(
        spark, [(1, "one two three four"), (2, "red green")]
    )
    docs_df = documents(
        spark,
        [
            "Ünï. red one two red green three four green! End",
            "one two x red green three four",
        ],
    )
    rows = collect_sorted(
        with_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    assert [(row.n_hit, row.item_ids, row.clean_text) for row in rows] == [
        (2, ["2"], "Ünï. ! End"),
        (2, ["2"], "one two x  three four"),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_single_scan_produces_same_clean_text_for_any_block_count(spark, block_bytes):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, "one two three"),
            (2, "red green"),
            (3, "black white"),
            (4, "four five six"),
        ],
    )
    docs_df = documents(spark, ["start one red green two three.\n\nred green end"])
    result_df = with_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Scan parquet" not in get_physical_plan(result_df)
    assert result_df.first().clean_text == "start  end"


def test_removes_deeply_nested_matches_in_one_pass(spark):
    docs_df = documents(spark, ["red " * 50_000 + "green " * 50_001])
    (row,) = with_contamination(
        docs_df, make_benchmark_df(spark, [(1, "red green"), (2, "one two three")])
    ).collect()
    assert (row.n_hit, row.clean_text) == (2, " green ")


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_clean_text_can_be_decontaminated_against_another_benchmark(spark, block_bytes):
    docs_df = documents(spark, ["a one two b red green c", "plain", None])
    first_pass_df = with_contamination(
        docs_df, make_benchmark_df(spark, [(1, "one two")])
    )
    second_pass_df = with_contamination(
        first_pass_df,
        make_benchmark_df(spark, [(2, "red green")]),
        text="clean_text",
        block_bytes=block_bytes,
    )
    assert [row.clean_text for row in collect_sorted(second_pass_df)] == [
        "a  b  c",
        "plain",
        None,
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["one two", "", "three four"]).coalesce(1)
    assert (
        with_contamination(docs_df, make_benchmark_df(spark, [(1, "two three")]))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_rejects_oversized_benchmark_before_broadcast(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        with_contamination(
            documents(spark, []),
            make_benchmark_df(spark, [(1, generate_text(40, 1))]),
            max_benchmark_bytes=100,
        )


def test_empty_benchmark_produces_no_matches(spark):
    rows = collect_sorted(
        with_contamination(
            documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
        )
    )
    assert [(row.n_hit, row.clean_text) for row in rows] == [
        (0, text) for text in EDGE_CASE_TEXTS
    ]


def test_text_larger_than_batch_is_fully_scanned(spark):
    docs_df = documents(
        spark, ["short", "filler " * BATCH_BYTES + "the last words", "short"]
    ).coalesce(1)
    result_df = with_contamination(
        docs_df, make_benchmark_df(spark, [(1, "The last words")])
    )
    assert result_df.select("n_words", "n_hit").collect() == [
        (1, 0),
        (BATCH_BYTES + 3, 3),
        (1, 0),
    ]
