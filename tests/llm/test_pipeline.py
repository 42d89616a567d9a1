"""Tests for the corpus pipeline on synthetic documents, edge-case rows and empty tables."""

import pytest

import corpus_pipeline
from crankwatch.llm.tables import SCHEMAS, read_table
from crankwatch.operators.frames import create_local_df
from crankwatch.staging import stage
from tests.llm.corpus import with_clashing_columns


def test_each_stage_handles_its_synthetic_document(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    high_quality_df = docs.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("quality = 1 AND n_chars > 1500")
    # Reverse the words to get texts that resemble the sample but share no passage with it.
    digit_free_rows = (
        high_quality_df.filter("text NOT RLIKE '[0-9]'").orderBy("doc_id").take(3)
    )
    first, second, third = (
        " ".join(reversed(row.text.split(" "))) for row in digit_free_rows
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text.rstrip(".")
    texts = {
        -1: "BUY!! NOW!! $$$ " * 50,
        -2: f"{first} again",
        -3: first,
        -4: f"{second} {benchmark_text}",
        # Dummy password for this test.
        -5: f"{third} password=made-up-value",
    }
    synthetic_df = create_local_df(
        spark,
        [(key, text, "en", "test", len(text)) for key, text in texts.items()],
        SCHEMAS["documents"],
    )

    docs, stage_outputs = docs.union(synthetic_df), {}
    for name, stage_fn in corpus_pipeline.PIPELINE_STAGES:
        docs = stage(
            stage_fn(
                spark,
                with_clashing_columns(docs, "score", "n_hit", "token_ids"),
                sample_dir,
            )
        )
        stage_outputs[name] = {
            row.doc_id: row for row in docs.filter("doc_id < 0").collect()
        }
        assert name == "bpe_encoding" or docs.dtypes == synthetic_df.dtypes

    assert set(stage_outputs["quality_classifier"]) == {-2, -3, -4, -5}
    assert (
        set(stage_outputs["jaccard_join"])
        == set(stage_outputs["bpe_encoding"])
        == {-3, -4, -5}
    )
    expected_texts = {-3: first, -4: f"{second} ", -5: f"{third} password=[REDACTED]"}
    assert {
        key: (row.text, row.n_chars)
        for key, row in stage_outputs["secret_scan"].items()
    } == {key: (text, len(text)) for key, text in expected_texts.items()}


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_full_pipeline_runs_on_edge_case_and_empty_tables(
    spark, odd_corpus_dir, empty_corpus_dir, alongside, data
):
    def check(data):
        rows = corpus_pipeline.run(
            spark, odd_corpus_dir if data == "odd" else empty_corpus_dir
        ).collect()
        assert bool(rows) == (data == "odd")
        assert all(row.n_tokens == len(row.token_ids) for row in rows)

    alongside(check)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES])
def test_null_rows_pass_every_stage_when_reference_tables_are_empty(
    spark, empty_corpus_dir, alongside, name
):
    def check(name):
        docs = create_local_df(
            spark,
            [(None,) * 5, (None,) * 5, (1, "", None, None, 0)],
            SCHEMAS["documents"],
        )
        assert (
            len(
                dict(corpus_pipeline.PIPELINE_STAGES)[name](
                    spark, docs, empty_corpus_dir
                ).collect()
            )
            == 3
        )

    alongside(check)


def test_quality_filter_raises_without_positive_labels(spark, sample_dir):
    negative_labels_df = read_table(spark, sample_dir, "labels").filter("quality = 0")
    docs = read_table(spark, sample_dir, "documents").join(
        negative_labels_df, "doc_id", "left_semi"
    )
    with pytest.raises(ValueError, match="no document as good"):
        corpus_pipeline.keep_good_quality(spark, docs, sample_dir)
