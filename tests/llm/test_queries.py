"""Tests for every text query on sample data, edge-case rows and empty tables."""

import hashlib

import pytest
from tokenizers import Tokenizer

from crankwatch.llm import queries, statements
from crankwatch.llm.tables import read_table
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import collect_sorted, run_statement, tokenizer_path

PER_DOCUMENT_QUERIES = [
    "token_counts",
    "quality_scores",
    "benchmark_contamination",
    "hilbert_shards",
    "jaccard_components",
    "bpe_round_trip",
    "secret_spans",
    "rule_verdicts",
    "repeated_passages",
]
QUERIES_WITH_REFERENCE_SQL = [
    "benchmark_contamination",
    "jaccard_components",
    "warc_round_trip",
    "phrase_collocations",
    "repeated_passages",
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_corpus_dir, empty_corpus_dir) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_corpus_dir, "empty": empty_corpus_dir}


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document_without_nulls(
    spark, folders, alongside, name, data
):
    def check(name, data):
        rows = (
            getattr(queries, name)(spark, folders[data]).drop("grown_shard").collect()
        )
        assert sorted(row.doc_id for row in rows) == list(
            range(read_table(spark, folders[data], "documents").count())
        )
        assert all(value is not None for row in rows for value in row)

    alongside(check)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folders, alongside, name, data):
    def check(name, data):
        expected = run_statement(folders[data], getattr(statements, name.upper()))
        assert_same_rows(getattr(queries, name)(spark, folders[data]), expected)

    alongside(check)


@pytest.mark.parametrize(
    "name",
    ["token_counts", "quality_scores", "benchmark_contamination", "secret_spans"],
)
def test_per_document_queries_prune_columns_and_run_one_udf_without_shuffle(
    spark, larger_sample_dir, name
):
    plan = get_physical_plan(getattr(queries, name)(spark, larger_sample_dir))
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_token_queries_match_tokenizers_library(spark, folders, alongside, data):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def check(data):
        texts = [
            row.text or ""
            for row in collect_sorted(read_table(spark, folders[data], "documents"))
        ]
        tokenizer_names = queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER
        counting_tokenizer, encoding_tokenizer = (
            Tokenizer.from_file(tokenizer_path(name)) for name in tokenizer_names
        )
        token_counts = [
            len(counting_tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]
        actual = [
            row[1:]
            for row in collect_sorted(queries.token_counts(spark, folders[data]))
        ]
        assert actual == [
            (len(text.encode()), n_tokens, n_tokens > 512)
            for text, n_tokens in zip(texts, token_counts)
        ]

        assert [
            row[1:]
            for row in collect_sorted(queries.bpe_round_trip(spark, folders[data]))
        ] == [
            (
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(encoding_tokenizer.decode(ids, skip_special_tokens=False)),
            )
            for ids in (
                encoding_tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            )
        ]

    alongside(check)
