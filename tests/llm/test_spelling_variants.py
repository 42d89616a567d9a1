"""Tests for spelling variants against brute-force enumeration of single-character edits. All words are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from crankwatch.llm import spelling_variants
from crankwatch.llm.spelling_variants import group_spelling_variants, extract_words
from crankwatch.operators.frames import create_local_df
from crankwatch.staging import StagingArea
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force(
    counts: dict[str, int], min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> list[tuple]:
    vocabulary = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(vocabulary)}

    def find_neighbours(word: str) -> set[str]:
        edits = itertools.product(range(len(word) + 1), alphabet, (0, 1))
        candidates = (
            word[:pos] + letter + word[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        )
        return {candidate for candidate in candidates if candidate in vocabulary} - {
            word
        }

    neighbours = {word: find_neighbours(word) for word in vocabulary}
    top_neighbours = {
        word: min(matches, key=lambda w: (-vocabulary[w], w))
        for word, matches in neighbours.items()
        if matches
    }
    dominant_forms = {
        word: form
        for word, form in top_neighbours.items()
        if vocabulary[form] >= dominance * vocabulary[word]
    }

    def find_root(word: str) -> str:
        return find_root(dominant_forms[word]) if word in dominant_forms else word

    return sorted(
        (
            word,
            dominant_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocabulary.get(dominant_forms.get(word)),
        )
        for word, n in vocabulary.items()
    )


def make_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = create_local_df(
        spark, counts.items(), "word string, uses int"
    ).coalesce(3)
    return counts_df.selectExpr("explode(array_repeat(word, uses)) AS word")


@pytest.mark.parametrize(
    "session, block_words", [("spark", 5000), ("spark", 40), ("cramped_spark", 2)]
)
def test_groups_match_brute_force_at_any_block_size(
    spark, cramped_spark, alongside, session, block_words
):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("abé😀", k=rng.randint(1, 8))): int(
            1.6 ** rng.randint(0, 11)
        )
        for _ in range(3000)
    }
    counts |= {
        None: 9,
        "": 9,
        "ab\0": 3,
        "ab\0\0": 90,
        "a" * 700: 2,
        "a" * 701: 20,
        "a" * 350 + "b" + "a" * 350: 2,
    }
    settings = {"min_length": 1, "min_count": 2, "dominance": 3}

    def check(session: str, block_words: int) -> None:
        words_df = make_occurrences_df(
            {"spark": spark, "cramped_spark": cramped_spark}[session], counts
        )
        words_df = with_clashing_columns(words_df, "n", "form", "root", "block")
        actual = group_spelling_variants(
            words_df, block_words=block_words, **settings
        ).collect()
        assert sorted(actual) == brute_force(counts, **settings)

    alongside(check)


def test_variants_resolve_transitively_and_ties_break_alphabetically(spark):
    counts = {
        "colour": 5,
        "colours": 25,
        "coloury": 25,
        "kolours": 125,
        "kolourss": 625,
        "coolur": 9,
        "colourz": 4,
    }
    assert sorted(
        group_spelling_variants(make_occurrences_df(spark, counts)).collect()
    ) == [
        ("colour", "colours", "kolourss", 5, 2, 25),
        ("colours", "kolours", "kolourss", 25, 3, 125),
        ("coloury", None, "coloury", 25, 2, None),
        ("coolur", None, "coolur", 9, 0, None),
        ("kolours", "kolourss", "kolourss", 125, 2, 625),
        ("kolourss", None, "kolourss", 625, 1, None),
    ]


def test_finds_all_pairs_with_large_alphabet_and_blocks_spanning_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    counts = {
        f"word{chr(0x4E00 + i)}{suffix}": 5 + i
        for i in range(150)
        for suffix in ("s", "es")
    }
    assert sorted(
        group_spelling_variants(make_occurrences_df(session, counts)).collect()
    ) == brute_force(counts)


def test_words_with_common_prefix_are_split_into_bounded_blocks(spark):
    suffixes = map("".join, itertools.product("abcdefgh", repeat=4))
    vocabulary_df = create_local_df(
        spark,
        [(f"internation{suffix}", 5) for suffix in suffixes],
        "word string, n long",
    )
    with StagingArea(spark) as staging:
        sizes = (
            spelling_variants._assign_blocks(vocabulary_df, 6, 100, staging)
            .groupBy("block")
            .count()
            .toPandas()["count"]
        )
    assert sizes.max() <= 100 and sizes.sum() < 12 * vocabulary_df.count()


def test_extracts_maximal_letter_sequences_and_lowercases_only_ascii(spark):
    docs = documents(spark, ["ÉCOLE Straße×2 œuf x", None, "", "AB " * 200_000 + "End"])
    word_counts_df = (
        extract_words(with_clashing_columns(docs, "word"), min_length=2)
        .groupBy("doc_id", "word")
        .count()
    )
    expected = [
        (0, "straße×", 1),
        (0, "uf", 1),
        (0, "École", 1),
        (3, "ab", 200_000),
        (3, "end", 1),
    ]
    assert sorted(word_counts_df.collect()) == expected


@pytest.mark.parametrize(
    "texts",
    [[], EDGE_CASE_TEXTS * 5, [generate_text(20_000, 1)]],
    ids=["empty", "odd", "long"],
)
def test_variants_from_full_documents_match_brute_force(spark, alongside, texts):
    def check(texts: list[str | None]) -> None:
        words_df = extract_words(documents(spark, texts))
        expected = brute_force(Counter(row.word for row in words_df.collect()))
        assert sorted(group_spelling_variants(words_df).collect()) == expected and bool(
            expected
        ) == bool(texts)

    alongside(check)
