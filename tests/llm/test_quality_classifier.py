"""Tests for the quality classifier against a NumPy reference implementation and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from crankwatch.llm.quality_classifier import fit_quality_model, with_quality_scores
from crankwatch.llm.queries import IS_HELD_OUT, quality_scores
from crankwatch.llm.tables import read_table
from crankwatch.llm.text_statistics import STATISTICS, compute_text_statistics
from crankwatch.operators.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels(spark, larger_sample_dir):
    scored_df = quality_scores(spark, larger_sample_dir).join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert {row.quality for row in held_out} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", f"if({IS_HELD_OUT}, 1 - quality, quality) AS quality", "toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, sample_dir)
    )


def test_scores_match_numpy_reference(spark):
    texts = [generate_text(40 + seed, seed) for seed in range(120)]
    labels = np.arange(len(texts)) % 3 > 0
    docs = with_clashing_columns(
        documents(spark, texts), "score", "predicted", "quality", "label"
    )
    model = fit_quality_model(
        docs,
        make_labels_df(spark, enumerate(map(int, labels))),
        pooling=0.3,
        shrinkage=0.1,
    )

    features = compute_text_statistics(pa.array(texts))
    class_covariances = {
        label: np.cov(features[labels == label].T, bias=True) for label in (False, True)
    }
    pooled = (
        labels.mean() * class_covariances[True]
        + (1 - labels.mean()) * class_covariances[False]
    )
    densities = {}
    for label in class_covariances:
        covariance = 0.9 * (
            0.7 * class_covariances[label] + 0.3 * pooled
        ) + 0.1 * np.diag(np.maximum(features.var(axis=0), 1e-4))
        centered = features - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,ji->i", centered, np.linalg.solve(covariance, centered.T)
        )
        densities[label] = (
            ((labels == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    expected = densities[True] / (densities[True] + densities[False])

    rows = collect_sorted(with_quality_scores(docs, model))
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-6)
    assert [row.predicted for row in rows] == list(expected >= 0.3)


def test_many_to_many_keys_are_fully_counted_without_join_explosion(spark):
    docs = spark.range(20_001).selectExpr(
        "least(id, 1) AS doc_id", "if(id = 0, '$$$', 'plain words') AS text"
    )
    labels_df = spark.range(1_000_001).selectExpr(
        "least(id, 1) AS doc_id", "int(id > 0) AS quality"
    )
    assert fit_quality_model(docs, labels_df).prior_log_odds == pytest.approx(
        np.log((20_000 * 1_000_000 + 1) / 2)
    )


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark, screening_spark
):
    texts = [generate_text(40 + seed % 50, seed) for seed in range(600)]
    labels = [(key, int(key % 3 > 0)) for key in range(0, len(texts), 2)]
    broadcast_scores, bloom_filtered_scores = (
        fit_quality_model(documents(session, texts), make_labels_df(session, labels))
        .score(pa.array(texts))
        .to_pylist()
        for session in (spark, screening_spark)
    )
    assert bloom_filtered_scores == pytest.approx(broadcast_scores, abs=1e-6)


def test_text_statistics_are_independent_of_batching():
    texts = [
        text or ""
        for text in (*EDGE_CASE_TEXTS, generate_text(50, 1), "go go go\ngo go go")
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert (
        batch_stats.shape == (len(texts), len(STATISTICS))
        and np.isfinite(batch_stats).all()
    )
    assert np.array_equal(
        batch_stats,
        np.vstack([compute_text_statistics(pa.array([text])) for text in texts]),
    )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(0, 1), (1, 1), (2, None), (None, 0), (3, 7)], 0.75),
        ([(0, 0)], 1 / 3),
    ],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = with_quality_scores(
        docs, fit_quality_model(docs, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )


def test_fits_with_one_row_per_class_and_scores_null_as_empty(spark):
    docs = documents(spark, [None, "", generate_text(100_000, 1)])
    rows = collect_sorted(
        with_quality_scores(
            docs, fit_quality_model(docs, make_labels_df(spark, [(0, 0), (2, 1)]))
        )
    )
    assert rows[0].score == rows[1].score
    assert [row.predicted for row in rows] == [0, 0, 1]
