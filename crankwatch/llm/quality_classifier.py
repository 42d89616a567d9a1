"""A quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is a Gaussian with its own covariance. Fitting needs only each class's count, sums and sums of
products, which Spark aggregates over all labelled documents. Scoring compares the two log-densities.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from crankwatch.llm.columns import map_texts, sanitize_text
from crankwatch.llm.screened_lookup import BloomFilteredLookup
from crankwatch.llm.text_statistics import STATISTICS, compute_text_statistics
from crankwatch.operators.frames import aggregate

_STATISTICS_TYPE = pa.struct([(name, pa.float64()) for name in STATISTICS])
_MIN_VARIANCE = 1e-4


class Gaussian:
    """The distribution of one class. The inverse Cholesky factor is computed once and reused for every batch."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        factor = np.linalg.cholesky(covariance)
        self.mean = mean
        self.whitening = np.linalg.inv(factor).T
        self.half_log_determinant = np.log(np.diag(factor)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each feature vector, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening).sum(
            axis=1
        )
        return -0.5 * squared_mahalanobis - self.half_log_determinant


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of good quality, plus the (bad, good) Gaussians if the training data had both classes."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, texts: pa.Array) -> pa.Array:
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            features = compute_text_statistics(texts)
            log_odds += good.log_density(features) - bad.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on the documents labelled 0 (bad) or 1 (good) in ``labels``, ignoring null and other labels.

    Each class's covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal of the
    overall variances by ``shrinkage``. This keeps it invertible with few rows or a constant feature. Duplicate rows
    are each counted. If a class has no rows, the model scores every text with the smoothed fraction of good labels,
    which is 0.5 when there are no labels at all.

    Labels are aggregated per key before the join, so duplicate keys on both sides do not cause a join explosion.
    Texts that the Bloom filter rules out as unlabelled are not analysed, and no text is shuffled.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = labels.select(
        col(key).alias("key"), col(label).alias("label")
    ).filter("label IN (0, 1)")
    label_lookup = BloomFilteredLookup(
        aggregate(valid_labels, ["key", "label"], "count(*) AS n"), ["key"]
    )
    candidates, _ = label_lookup.split(
        docs.select(col(key).alias("key"), col(text).alias("text"))
    )
    statistics = map_texts(
        lambda: _compute_statistics_struct, _STATISTICS_TYPE, sanitize_text()
    )
    training_data = label_lookup.join(
        candidates.select("key", statistics.alias("point"))
    )
    sum_exprs = ", ".join(f"sum(n * point.{name})" for name in STATISTICS)
    product_exprs = ", ".join(
        f"sum(n * point.{a} * point.{b})"
        for a, b in combinations_with_replacement(STATISTICS, 2)
    )
    agg_exprs = [
        "sum(n) AS n",
        f"array({sum_exprs}) AS sums",
        f"array({product_exprs}) AS products",
    ]
    totals_by_label = {
        row.label: row
        for row in aggregate(training_data, ["label"], *agg_exprs).collect()
    }

    n_bad, n_good = (
        totals_by_label[value].n if value in totals_by_label else 0 for value in (0, 1)
    )
    classes = (
        _fit_class_gaussians(totals_by_label[0], totals_by_label[1], pooling, shrinkage)
        if n_bad and n_good
        else None
    )
    return QualityModel(float(np.log((n_good + 1) / (n_bad + 1))), classes)


def with_quality_scores(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Only the text column is read, without truncation, and nothing is shuffled. A null text is scored as an empty
    string, which gets a regular score. Identical texts get identical scores, empty input yields empty output, and
    existing columns with either name are overwritten.
    """
    scored = docs.withColumn(
        "score", map_texts(lambda: model.score, pa.float64(), sanitize_text(text))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        list(compute_text_statistics(texts).T), STATISTICS
    )


def _compute_mean_and_covariance(totals: Row) -> tuple[np.ndarray, np.ndarray]:
    mean = np.array(totals.sums) / totals.n
    products = np.zeros((len(mean), len(mean)))
    upper_indices = np.triu_indices(len(mean))
    products[upper_indices] = products.T[upper_indices] = totals.products
    return mean, products / totals.n - np.outer(mean, mean)


def _fit_class_gaussians(
    bad_totals: Row, good_totals: Row, pooling: float, shrinkage: float
) -> tuple[Gaussian, Gaussian]:
    (bad_mean, bad_covariance), (good_mean, good_covariance) = (
        _compute_mean_and_covariance(bad_totals),
        _compute_mean_and_covariance(good_totals),
    )
    good_fraction = good_totals.n / (bad_totals.n + good_totals.n)
    pooled_covariance = (
        1 - good_fraction
    ) * bad_covariance + good_fraction * good_covariance
    variances = np.diag(pooled_covariance) + good_fraction * (
        1 - good_fraction
    ) * np.square(good_mean - bad_mean)
    shrinkage_target = np.diag(np.maximum(variances, _MIN_VARIANCE))

    def regularize(covariance: np.ndarray) -> np.ndarray:
        return (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled_covariance
        ) + shrinkage * shrinkage_target

    return Gaussian(bad_mean, regularize(bad_covariance)), Gaussian(
        good_mean, regularize(good_covariance)
    )
