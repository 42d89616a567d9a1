"""Tests for the Hilbert curve index, shard balancing strategies and shard pruning."""

import itertools
import random
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest

from crankwatch.llm.queries import hilbert_shards
from crankwatch.llm.sharding import (
    assign_shards,
    hilbert_index,
    find_matching_shards,
    read_shards,
    write_shards,
)
from crankwatch.llm.tables import SCHEMAS, read_table
from crankwatch.operators.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns


def make_corpus_rows() -> list[tuple]:
    """Build a skewed corpus with a third of its rows in one cell, plus some nulls and duplicates."""
    rng = random.Random(1)
    lengths = [rng.randrange(400) for _ in range(1000)]
    rows = [
        (i, "é" * n, rng.choice("abcd"), f"source{rng.randrange(10)}", n)
        for i, n in enumerate(lengths)
    ]
    rows += [(i, "same", "a", "source0", 4) for i in range(1000, 1500)]
    return [
        *rows,
        *rows[:3],
        (None, None, None, None, None),
        (2000, None, "a", None, 0),
    ]


def brute_force(
    rows: list[tuple], n_shards: int, law: str, group_copies: bool
) -> Counter:
    """Compute each row's expected id, size, checksum, shard and slot with an in-memory global sort."""
    coordinates = []
    for values in list(zip(*rows))[2:]:
        non_null = sorted(value for value in values if value is not None)
        coordinates.append(
            [
                (
                    0
                    if value is None
                    else 64 * bisect_left(non_null, value) // len(non_null)
                )
                for value in values
            ]
        )

    keys = [(row[0] is not None, row[0]) for row in rows]
    indexed_rows = sorted(
        zip(
            keys,
            hilbert_index(coordinates, 6),
            ((row[1] or "").encode() for row in rows),
        )
    )
    sort_keys, cells_by_text = [], defaultdict(list)
    for _, cell, text in indexed_rows:
        cells_by_text[text].append(cell)
    for key, cell, text in indexed_rows:
        curve_position = (
            (len(set(cells_by_text[text])) > 1, cells_by_text[text][0])
            if group_copies
            else (False, cell)
        )
        sort_keys.append((curve_position, zlib.crc32(text), len(text), key))

    weights = [
        length + 8 if law == "bytes" else 1 for _, _, length, _ in sorted(sort_keys)
    ]
    assignments, slots = Counter(), Counter()
    for (_, checksum, length, (_, doc_id)), weight, end in zip(
        sorted(sort_keys), weights, itertools.accumulate(weights)
    ):
        shard = (2 * end - weight) * n_shards // (2 * sum(weights))
        assignments[doc_id, length + 8, checksum, shard, slots[shard]] += 1
        slots[shard] += 1
    return assignments


def collect_shard_assignments(assignments_df) -> Counter:
    return Counter(
        map(
            tuple,
            assignments_df.select(
                "doc_id", "size", "text_crc32", "shard", "slot"
            ).collect(),
        )
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        create_local_df(spark, make_corpus_rows(), SCHEMAS["documents"]),
        "size",
        "shard",
        "slot",
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_shards_are_balanced_contiguous_curve_ranges(docs, law):
    rows = sorted(
        assign_shards(docs, 7, law=law).collect(), key=lambda row: (row.shard, row.slot)
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in make_corpus_rows()]
    assert Counter(row[:3] for row in rows) == Counter(
        (key, len(text) + 8, zlib.crc32(text)) for key, text in texts
    )
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)

    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    assert [row.slot for row in rows] == [
        slot for shard in shards for slot in range(len(shard))
    ]
    if law == "rows":
        assert np.ptp([len(shard) for shard in shards]) <= 1
    else:
        sizes = np.array([sum(row.size for row in shard) for shard in shards])
        assert np.abs(sizes - sizes.mean()).max() <= max(row.size for row in rows)


@pytest.mark.parametrize(
    "law, group_copies", [("bytes", False), ("bytes", True), ("rows", True)]
)
def test_shard_assignments_match_brute_force(docs, alongside, law, group_copies):
    def check(law, group_copies):
        assignments_df = assign_shards(docs, 7, law=law, group_copies=group_copies)
        assert collect_shard_assignments(assignments_df) == brute_force(
            make_corpus_rows(), 7, law, group_copies
        )

    alongside(check)


def test_query_splits_duplicate_texts_only_at_shard_boundaries(
    spark, larger_sample_dir
):
    rows = read_table(spark, larger_sample_dir, "documents").collect()
    actual = collect_shard_assignments(hilbert_shards(spark, larger_sample_dir))
    assert actual == brute_force(rows, 24, "bytes", group_copies=True)
    texts = {row.doc_id: row.text or "" for row in rows}
    ordered_texts = [
        texts[assignment[0]]
        for assignment in sorted(actual, key=lambda assignment: assignment[3:])
    ]
    assert (
        len(list(itertools.groupby(ordered_texts)))
        == len(set(ordered_texts))
        < len(rows)
    )


def test_grouping_duplicates_preserves_source_locality(spark, samples):
    docs = read_table(spark, str(samples / "sf0.1"), "documents")
    source_shards = (
        assign_shards(docs, 24, group_copies=True)
        .join(docs, "doc_id")
        .select("source", "shard")
        .toPandas()
    )
    assert source_shards.groupby("source").shard.nunique().mean() < 24 / 2


def test_shard_layout_is_independent_of_partitioning(spark, docs):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_df = create_local_df(
        session, make_corpus_rows()[::-1], SCHEMAS["documents"]
    ).repartition(5)
    assert_same_rows(assign_shards(shuffled_df, 7), assign_shards(docs, 7))


def test_filter_on_any_dimension_prunes_files(spark, docs, tmp_path):
    path = str(tmp_path / "shards")
    manifest_df = write_shards(docs, path, 24)
    assert sum(row.n_rows for row in manifest_df.collect()) == len(make_corpus_rows())
    assert len(list(tmp_path.glob("shards/rows/shard=*/*.parquet"))) == 24
    for column, bounds in {
        "lang": ("d", "d"),
        "source": ("source9", "source9"),
        "n_chars": (10, 40),
    }.items():
        assert len(find_matching_shards(spark, path, {column: bounds})) <= 16
        expected_df = docs.where(docs[column].between(*bounds)).select("doc_id", "text")
        assert_same_rows(
            read_shards(spark, path, {column: bounds}).select("doc_id", "text"),
            expected_df,
        )


def test_empty_input_produces_no_shards(spark, docs, tmp_path):
    assert write_shards(docs.limit(0), str(tmp_path / "shards"), 3).isEmpty()
    assert read_shards(spark, str(tmp_path / "shards"), {}).isEmpty()
