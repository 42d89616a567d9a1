"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crankwatch.llm.components import find_connected_components
from crankwatch.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from crankwatch.llm.shingles import summarize_shingle_set, compute_shingle_sets
from crankwatch.llm.subgroups import split_into_subgroups
from crankwatch.llm.token_group_matrix import (
    group_sets,
    build_page_comparisons,
    find_spanning_edges,
)
from crankwatch.operators.frames import aggregate, create_local_df
from crankwatch.staging import StagingArea
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def brute_force(texts, size: int, threshold: Fraction) -> list[tuple[int, int]]:
    sequences = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        - {()}
        for words in sequences
    ]
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if (
                labels[j] != labels[i]
                and left
                and len(left & right) >= threshold * len(left | right)
            ):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return list(zip(map(len, sets), labels))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randrange(1, 3)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build small near-threshold clusters, an edit chain, two large clusters, boilerplate and short overlapping texts."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b",
        "A  B",
        generate_text(5000, 99),
        apply_random_edits(generate_text(5000, 99), 50, rng),
    ]
    for seed in range(40):
        original = generate_text(rng.randint(20, 200), seed)
        texts += [apply_random_edits(original, rng.randrange(5), rng) for _ in range(4)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        generate_text(150, 100),
        *(
            apply_random_edits(generate_text(150, 100), rng.randint(1, 5), rng)
            for _ in range(330)
        ),
    ]
    texts += [
        apply_random_edits(generate_text(100, 101), rng.randint(1, 3), rng)
        for _ in range(90)
    ]
    texts += [
        f"{generate_text(60, 102)} {generate_text(rng.randint(1, 30), 200 + seed)}"
        for seed in range(90)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 25))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


def make_templated_texts(
    count: int, n_values: int = 8, most_edits: int = 0
) -> list[str]:
    """Generate texts from a 200-word template with ten randomly filled fields and optional random edits."""
    rng = random.Random(2)
    texts = (
        " ".join(
            (
                f"field{pos}value{rng.randrange(n_values)}"
                if pos % 20 == 10
                else f"word{pos}"
            )
            for pos in range(200)
        )
        for _ in range(count)
    )
    return [apply_random_edits(text, rng.randint(0, most_edits), rng) for text in texts]


def find_similar_pairs(
    texts: list[str], size: int, threshold: Fraction
) -> list[list[int]]:
    """Find all similar pairs among a few thousand texts by multiplying their incidence matrix by its transpose."""
    sets = [
        set(zip(*(text.split()[offset:] for offset in range(size)))) for text in texts
    ]
    columns = {}
    column_indices = [
        [columns.setdefault(shingle, len(columns)) for shingle in shingles]
        for shingles in sets
    ]
    incidence = np.zeros((len(sets), len(columns)), np.float32)
    for row, indices in zip(incidence, column_indices):
        row[indices] = 1
    overlaps = (incidence @ incidence.T).astype(int)
    unions = np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps
    return np.argwhere(
        np.triu(threshold.denominator * overlaps >= threshold.numerator * unions, 1)
    ).tolist()


def stage_shingle_sets(spark, texts, staging: StagingArea):
    shingled_df = documents(spark, texts).withColumn(
        "set", summarize_shingle_set(col("text"), 4, with_shingles=True)
    )
    return staging.stage(shingled_df.selectExpr("doc_id AS node", "doc_id", "set.*"))


def measure_join_cost(spark, texts) -> tuple[int, int]:
    """Return the number of sets sent to pages and the number of pairs compared within them."""
    with StagingArea(spark) as staging:
        members_df = group_sets(
            stage_shingle_sets(spark, texts, staging), Fraction(85, 100), staging
        )
        comparisons_df = build_page_comparisons(members_df, Fraction(85, 100), staging)
        count_exprs = [
            "count(*) AS sent",
            "count_if(seeks) * count_if(NOT is_visitor) AS pairs",
        ]
        return tuple(
            aggregate(comparisons_df, ["group_id", "page", "copy"], *count_exprs)
            .groupBy()
            .sum("sent", "pairs")
            .first()
        )


@pytest.mark.parametrize(
    "size, threshold, cramped",
    [(4, 0.85, False), (5, 0.8, True), (2, 0.4, False), (3, 1.0, False)],
)
def test_components_match_brute_force(
    spark, cramped_spark, alongside, size, threshold, cramped
):
    def check(size, threshold, cramped):
        docs = documents(
            cramped_spark if cramped else spark, make_near_duplicate_corpus()
        )
        docs = with_clashing_columns(docs, "node", "set", "component_id", "n_shingles")
        rows = collect_sorted(
            find_near_duplicate_components(
                docs, shingle_words=size, threshold=threshold
            )
        )
        assert [row[1:] for row in rows] == brute_force(
            make_near_duplicate_corpus(), size, Fraction(str(threshold))
        )

    alongside(check)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    docs = documents(
        spark,
        [
            make_text("a", 23),
            make_text("a", 20),
            make_text("b", 23),
            make_text("b", 19),
        ],
    )
    rows = collect_sorted(
        find_near_duplicate_components(docs, shingle_words=4, threshold=0.85)
    )
    assert [row[1:] for row in rows] == [(20, 0), (17, 0), (20, 2), (16, 3)]


def test_cross_group_pair_is_probed_once_even_with_equal_set_sizes(spark):
    texts = [
        f"{generate_text(100, 1)} {suffix}" for suffix in ("one more", "two", "three")
    ]
    with StagingArea(spark) as staging:
        members_df = group_sets(
            stage_shingle_sets(spark, texts, staging), Fraction(85, 100), staging
        )
        comparisons_df = build_page_comparisons(
            members_df.withColumn("group_id", col("node")), Fraction(85, 100), staging
        )
        assert sorted(
            comparisons_df.filter("seeks").select("doc_id", "group_id").collect()
        ) == [(1, 0), (1, 2), (2, 0)]


def test_large_near_duplicate_cluster_is_not_expanded_into_all_pairs(spark):
    rng = random.Random(1)
    texts = {
        generate_text(200, 1),
        *(apply_random_edits(generate_text(200, 1), 2, rng) for _ in range(1500)),
    }
    with StagingArea(spark) as staging:
        sets_df = stage_shingle_sets(spark, texts, staging)
        assert (
            find_spanning_edges(sets_df, Fraction(85, 100), staging)
            .filter("a != b")
            .count()
            == len(texts) - 1
        )


@pytest.mark.parametrize(
    "size, threshold, n_values, most_edits",
    [(4, 0.85, 8, 0), (5, 0.8, 10, 0), (4, 0.85, 5, 2)],
)
def test_templated_text_components_match_brute_force(
    spark, alongside, size, threshold, n_values, most_edits
):
    def check(size, threshold, n_values, most_edits):
        texts = make_templated_texts(4500, n_values, most_edits)
        labels = np.arange(len(texts))
        for pair in find_similar_pairs(texts, size, Fraction(str(threshold))):
            labels[labels == labels[pair].max()] = labels[pair].min()
        assert 100 < len(set(labels)) < len(texts) - 100
        rows = collect_sorted(
            find_near_duplicate_components(
                documents(spark, texts), shingle_words=size, threshold=threshold
            )
        )
        assert [row.component_id for row in rows] == labels.tolist()

    alongside(check)


def test_every_similar_pair_shares_a_subgroup_even_with_small_pages(spark):
    texts = [*make_templated_texts(1200, most_edits=1), *make_templated_texts(1) * 20]
    sets = [
        (0, node, len(tokens), tokens.tolist())
        for node, tokens in enumerate(compute_shingle_sets(pa.array(texts), 4))
    ]
    members_df = create_local_df(
        spark, sets, "group_id bigint, node bigint, size bigint, tokens array<bigint>"
    )
    subgroups = [set() for _ in texts]
    with StagingArea(spark) as staging:
        for row in split_into_subgroups(
            members_df, Fraction(85, 100), "ceil(count(*) / 3)", staging
        ).collect():
            subgroups[row.node].add(row.subgroup)
    assert len(set().union(*subgroups)) > 1000
    assert all(
        subgroups[left] & subgroups[right]
        for left, right in find_similar_pairs(texts, 4, Fraction(85, 100))
    )


def test_join_cost_is_subquadratic_for_templated_texts(spark):
    small_costs, large_costs = (
        measure_join_cost(spark, make_templated_texts(count))
        for count in (2000, 16_000)
    )
    assert all(large < 3**3 * small for small, large in zip(small_costs, large_costs))
    assert large_costs[1] < 16_000**2 / 8


def test_deduplication_keeps_one_document_per_component(spark):
    first = generate_text(50, 1)
    second = generate_text(50, 2)
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (2, second),
        (3, second),
        (None, first),
        (4, ""),
        (5, None),
        (6, "x"),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [
        1,
        1,
        4,
        5,
        6,
        None,
    ]


def test_path_and_star_components_are_labelled_by_smallest_node(spark):
    path = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    with StagingArea(spark) as staging:
        actual = find_connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), staging
        ).collect()
    assert sorted(actual) == [
        (2, 1),
        *((node, 50 if node < 100 else 100) for node in range(51, 200) if node != 100),
    ]


def test_drops_near_duplicates_above_broadcast_threshold(screening_spark):
    texts = [
        *(generate_text(60, seed) for seed in range(300)),
        *(f"{generate_text(60, seed)} more" for seed in range(200)),
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(screening_spark, texts), "block", "bitmap")
    )
    assert [(row.doc_id, row.text) for row in collect_sorted(deduplicated_df)] == [
        (key, texts[key]) for key in (*range(300), 500)
    ]
