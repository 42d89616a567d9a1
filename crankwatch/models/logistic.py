"""Logistic regression models trained on distinct rows weighted by frequency."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.functions.numeric import double
from crankwatch.operators.frames import aggregate, create_local_df
from crankwatch.session import materialize


class LogisticFit(NamedTuple):
    """Fitted model parameters. With single-class training data, the intercept is infinite and the coefficients are 0."""

    intercept: float
    coefficients: list[float]
    training_rows: int


def fit_logistic(
    df: DataFrame, feature_exprs: Sequence[str], ridge: float, tolerance: float
) -> LogisticFit:
    """Minimise the mean log loss of the boolean ``label`` plus ``ridge / 2`` times the sum of squared coefficients.

    ``df`` should contain only the label and the columns used by ``feature_exprs``. Identical rows are aggregated into
    sample weights in one pass, then sorted so that the fit does not depend on input order.
    """
    row_counts = materialize(
        aggregate(df, df.columns, "count(*) AS copies").sortWithinPartitions(
            *df.columns
        )
    )
    num_rows, num_positives = row_counts.selectExpr(
        "coalesce(sum(copies), 0)", "coalesce(sum(copies * int(label)), 0)"
    ).first()
    if num_positives in (0, num_rows):
        return LogisticFit(
            float("inf" if num_positives else "-inf"),
            [0.0] * len(feature_exprs),
            num_rows,
        )
    features = array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in feature_exprs)})")
    )
    training_df = row_counts.select(
        features.alias("features"), F.expr("double(label) AS label"), "copies"
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="copies",
        regParam=ridge,
        standardization=False,
        tol=tolerance,
        maxIter=200,
    ).fit(training_df)
    return LogisticFit(model.intercept, model.coefficients.toArray().tolist(), num_rows)


def band(value_expr: str, edges: Sequence[float]) -> str:
    """Return a SQL expression for the bin index: the number of ascending ``edges`` at or below the value; 0 for null."""
    return f"coalesce({' + '.join(f'int({value_expr} >= {double(edge)})' for edge in edges)}, 0)"


@dataclass(frozen=True)
class Scorecard:
    """A logistic model whose log-odds are an intercept plus the points for each feature's bin. Bin 0 has no points.

    Features are small integer bin indices, which bounds the number of distinct training rows regardless of
    input size and keeps the model interpretable.
    """

    base: float
    points: Mapping[str, Mapping[int, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_bins: Mapping[str, range], ridge: float
    ) -> Self:
        """Fit the increments between adjacent bins, so that a rare bin scores similarly to the preceding one."""
        thresholds = [
            (feature, threshold)
            for feature, bins in feature_bins.items()
            for threshold in bins
            if threshold
        ]
        indicator_exprs = [
            f"{feature} {'>=' if threshold > 0 else '<='} {threshold}"
            for feature, threshold in thresholds
        ]
        model = fit_logistic(
            df.selectExpr("label", *feature_bins),
            indicator_exprs,
            ridge,
            tolerance=1e-4,
        )
        points = {
            feature: dict.fromkeys(bins, 0.0) for feature, bins in feature_bins.items()
        }
        for (feature, threshold), coefficient in zip(thresholds, model.coefficients):
            for bin_index in feature_bins[feature]:
                if bin_index / threshold >= 1:
                    points[feature][bin_index] += coefficient
        return cls(model.intercept, points)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load a scorecard from the output of ``table``."""
        points: dict[str, dict[int, float]] = {}
        for row in df.collect():
            points.setdefault(row.feature, {})[row.band] = row.points
        return cls(points.pop("base")[0], points)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame for storage and inspection, with one row for the intercept and one per feature and bin."""
        points_by_feature = {"base": {0: self.base}, **self.points}
        rows = [
            (feature, *entry)
            for feature, points_by_bin in points_by_feature.items()
            for entry in points_by_bin.items()
        ]
        return create_local_df(spark, rows, "feature string, band int, points double")

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability of the positive class."""
        logit_terms = [double(self.base)]
        for feature, points_by_bin in sorted(self.points.items()):
            point_literals = ", ".join(
                double(points_by_bin[bin_index]) for bin_index in sorted(points_by_bin)
            )
            logit_terms.append(
                f"get(array({point_literals}), {feature} - ({min(points_by_bin)}))"
            )
        return f"(1 / (1 + exp(-({' + '.join(logit_terms)}))))"
