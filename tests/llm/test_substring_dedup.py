"""Test substring deduplication against a brute-force index of every window. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crankwatch.llm import substring_dedup
from crankwatch.llm.substring_dedup import with_repeats_removed
from crankwatch.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            words[start : start + window] for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        boundaries = sorted(
            removed_positions ^ {position + 1 for position in removed_positions}
        )
        results.append(
            (
                len(split_words(text)),
                len(removed_positions),
                list(zip(boundaries[0::2], boundaries[1::2])),
                kept_words,
            )
        )
    return results


@pytest.mark.parametrize(
    "window, is_screened", [(13, False), (13, True), (6, False), (1, False)]
)
def test_deduplication_matches_brute_force(
    spark, screening_spark, alongside, window, is_screened
):
    rng = random.Random(4)
    source_words = generate_text(400, 1).split()

    def join_random_spans() -> str:
        starts = [rng.randrange(len(source_words)) for _ in range(rng.randint(1, 5))]
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randint(5, 30)]
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", "\t ", "\x0b\x0c\r"]) for word in words
        )

    texts = [*EDGE_CASE_TEXTS * 2, *(join_random_spans() for _ in range(200))]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(100)]
    texts += [
        generate_text(rng.randint(0, 9), seed) + " " + generate_text(60, 0)
        for seed in range(150)
    ]
    texts += [
        "la " * 3000,
        "la " * 20,
        "La " * 20,
        generate_text(20_000, 7),
        generate_text(9000, 7) + " and " + generate_text(50, 7),
    ]
    rows = [
        (rng.choice([None, *range(-200, 200), 2**63 - 1, -(2**63)]), text)
        for text in texts
    ]
    rows += [
        (None, generate_text(60, 0)),
        (-(2**63), join_random_spans()),
        (2**63 - 1, join_random_spans()),
        *rows[20:40],
    ]

    def check(window: int, is_screened: bool) -> None:
        session = screening_spark if is_screened else spark
        docs_df = create_local_df(
            session,
            [(n, *row) for n, row in enumerate(rows)],
            "n int, doc_id long, text string",
        )
        docs_df = with_clashing_columns(
            docs_df.repartition(5, "n"), "n_words", "kept_text", "places", "text_tag"
        )
        result_rows = collect_sorted(with_repeats_removed(docs_df, window=window), "n")
        assert [(row.doc_id, row.text, row.places) for row in result_rows] == [
            (*row, "clash") for row in rows
        ]
        actual = [
            (row.n_words, row.n_removed, row.repeats, split_words(row.kept_text))
            for row in result_rows
        ]
        assert actual == brute_force(rows, window)

    alongside(check)


def test_removes_full_window_at_every_block_offset_but_keeps_shorter_matches(spark):
    def make_text(copy_index: int, offset: int, size: int) -> str:
        unique_prefix = [
            f"own{copy_index}.{offset}.{n}" for n in range(offset + copy_index)
        ]
        return " ".join([*unique_prefix, *(f"shared{offset}.{n}" for n in range(size))])

    texts = [
        make_text(copy_index, offset, size)
        for copy_index, size in enumerate([13, 13, 12])
        for offset in range(15)
    ]
    docs_df = documents(spark, texts).repartition(6, "doc_id")
    assert [row.n_removed for row in collect_sorted(with_repeats_removed(docs_df))] == [
        0
    ] * 15 + [13] * 15 + [0] * 15


def test_preserves_whitespace_of_retained_words(spark):
    docs_df = documents(
        spark,
        [
            "one two three one two three",
            " Ünï\n\none  two\tthree  end\n",
            "x one two three ",
            None,
        ],
    )
    assert [
        (row.repeats, row.kept_text)
        for row in collect_sorted(with_repeats_removed(docs_df, window=3))
    ] == [
        ([], "one two three one two three"),
        ([(1, 4)], " Ünï\n\nend\n"),
        ([(1, 4)], "x "),
        ([], None),
    ]


def test_chunk_emits_few_unresolved_records_for_passage_shared_by_all_texts():
    texts = [
        f"{generate_text(seed % 7, seed)} {generate_text(40, 0)} {'la ' * 40}"
        for seed in range(1, 300)
    ]
    rows = [
        {"doc_id": n, "text_tag": 0, "text": text, "places": b"\xff" * 12}
        for n, text in enumerate(texts)
    ]
    chunk = pa.RecordBatch.from_pylist(rows)
    for records, hashes in (
        substring_dedup._build_probes(chunk, 7),
        substring_dedup._build_extensions(chunk, 7, 13),
    ):
        assert max(Counter(hashes[~records["is_settled"]].tolist()).values()) <= 8


def test_bucket_preaggregation_leaves_few_pending_records_for_hot_key():
    probes, extensions = (
        np.zeros(1000, dtype)
        for dtype in (substring_dedup._PROBE_DTYPE, substring_dedup._EXTENSION_DTYPE)
    )
    probes["doc_id"] = probes["position"] = extensions["doc_id"] = np.arange(
        1000, 0, -1
    )
    resolved, pending = substring_dedup._preaggregate_probes(probes, 7)
    assert (len(resolved), sorted(pending["doc_id"])) == (1000, [7, 1000])
    resolved, pending = substring_dedup._preaggregate_extensions(extensions)
    assert (len(resolved), list(pending["doc_id"])) == (999, [1])


def test_deduplication_matches_brute_force_when_buckets_are_processed_in_batches(
    portioning_spark,
):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    result_rows = collect_sorted(
        with_repeats_removed(
            documents(portioning_spark, texts).repartition(8, "doc_id"), window=9
        )
    )
    actual = [
        (row.n_words, row.n_removed, row.repeats, split_words(row.kept_text))
        for row in result_rows
    ]
    assert actual == brute_force(list(enumerate(texts)), 9)


def test_empty_input_returns_empty_result(spark):
    assert with_repeats_removed(documents(spark, [])).collect() == []
