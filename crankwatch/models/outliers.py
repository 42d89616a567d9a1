"""Multivariate outlier detection for sensor readings using Mahalanobis distance."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.baselines import IS_NORMAL
from crankwatch.functions.moments import sample_std
from crankwatch.functions.numeric import clamp, double, round_half_even
from crankwatch.functions.zscores import max_abs_zscore, unrounded_static_zscore
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    filter_without_pushdown,
    create_local_df,
    with_columns,
)
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.quantiles import find_row_at_percentile
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    SENSORS,
    Specs,
)
from crankwatch.staging import stage

# The 99.9th percentile of chi-squared with six degrees of freedom.
SQUARED_DISTANCE_LIMIT = 22.458

_COVARIANCE_RIDGE = 0.001
_MAX_ABS_Z = 1e100
_AXES = range(len(SENSORS))
_LOWER_TRIANGLE = [(i, j) for i in _AXES for j in range(i + 1)]


def _fit_gaussian(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a multivariate Gaussian per group to the non-null features ``x0`` to ``x5``.

    Returns the row count ``size``, the means ``m<i>`` and the Cholesky factor ``l<i><j>``.
    """
    model_df = aggregate(
        features_df,
        keys,
        "count(*) AS size",
        *(f"coalesce(avg(x{i}), 0D) AS m{i}" for i in _AXES),
        *(
            f"coalesce(covar_samp(x{i}, x{j}), 0D) AS c{i}{j}"
            for i, j in _LOWER_TRIANGLE
        ),
    )

    def residual_covariance_expr(i: int, j: int) -> str:
        return " - ".join([f"c{i}{j}", *(f"l{i}{k} * l{j}{k}" for k in range(j))])

    for j in _AXES:
        pivot = f"sqrt({double(_COVARIANCE_RIDGE)} + {residual_covariance_expr(j, j)})"
        below_diagonal = (
            f"({residual_covariance_expr(i, j)}) / {pivot} AS l{i}{j}"
            for i in _AXES[j + 1 :]
        )
        model_df = model_df.selectExpr("*", f"{pivot} AS l{j}{j}", *below_diagonal)
    return model_df.drop(*(f"c{i}{j}" for i, j in _LOWER_TRIANGLE))


def _with_squared_distance(df: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance, computed by forward substitution.

    Each row must include its model's parameters. A null feature is imputed with its conditional mean given the
    preceding features.
    """
    for i in _AXES:
        residual = " - ".join([f"x{i} - m{i}", *(f"l{i}{j} * e{j}" for j in range(i))])
        df = df.selectExpr("*", f"coalesce(({residual}) / l{i}{i}, 0D) AS e{i}")
    return df.selectExpr(
        "*", f"{' + '.join(f'e{i} * e{i}' for i in _AXES)} AS squared_distance"
    )


def find_multivariate_outliers(
    readings: DataFrame,
    specs: Specs = DEFAULT_SPECS,
    threshold: float = SQUARED_DISTANCE_LIMIT,
    min_rows: int = 30,
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance exceeds ``threshold``.

    Each engine's covariance is estimated from its fault-free readings. Readings with a null sensor are skipped.
    """
    feature_exprs = [
        f"{unrounded_static_zscore(specs[sensor])} AS x{i}"
        for i, sensor in enumerate(SENSORS)
    ]
    complete_df = readings.dropna(subset=list(SENSORS))
    normal_df = (
        complete_df.filter(IS_NORMAL)
        .selectExpr("reading_id", "engine_id", *SENSORS)
        .distinct()
    )
    models_df = _fit_gaussian(
        normal_df.selectExpr("engine_id", *feature_exprs), ENGINE_KEYS
    ).filter(f"size >= {min_rows}")
    scored_df = _with_squared_distance(
        Lookup(models_df, ENGINE_KEYS).join(complete_df).selectExpr("*", *feature_exprs)
    )
    distances_df = scored_df.selectExpr(
        "reading_id", "engine_id", "ts", "squared_distance"
    )
    return filter_without_pushdown(
        distances_df, f"squared_distance > {double(threshold)}"
    ).distinct()


class OutlierModel:
    """Unsupervised fleet-wide outlier model, trained on sensor values only.

    Fits a Gaussian to readings with no extreme sensor value, so that faults and glitches do not inflate the covariance.
    """

    def __init__(self, parameters: dict[str, float]):
        self.parameters = parameters

    @classmethod
    def fit(cls, readings: DataFrame) -> Self:
        """Fit the model in two passes. ``readings`` must already be deduplicated."""
        moment_exprs = expand_per_sensor(
            "coalesce(avg(<s>), 0D) AS <s>_mean",
            f"coalesce(nullif({sample_std('<s>')}, 0D), 1D) AS <s>_std",
        )
        scaling_params = _round_significant_digits(readings.selectExpr(*moment_exprs))
        feature_columns = [f"x{i}" for i in _AXES]
        is_inlier = (
            f"{max_abs_zscore(feature_columns)} < {double(DEFAULT_THRESHOLDS.critical)}"
        )
        inliers_df = filter_without_pushdown(
            cls(scaling_params)._points(readings), is_inlier
        )
        return cls(
            {
                **scaling_params,
                **_round_significant_digits(
                    _fit_gaussian(inliers_df.fillna(0.0, feature_columns), [])
                ),
            }
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Self:
        """Load a model from the single-row DataFrame produced by ``table``."""
        return cls(model_df.first().asDict())

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model parameters to a single-row DataFrame for storage."""
        schema = ", ".join(f"{name} double" for name in self.parameters)
        return create_local_df(spark, [tuple(self.parameters.values())], schema)

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``outlier_score``, which is always finite and is higher for more anomalous readings."""
        return _with_squared_distance(self._points(readings)).selectExpr(
            *readings.columns,
            f"{round_half_even('sqrt(squared_distance)', 9)} AS outlier_score",
        )

    def _points(self, readings: DataFrame) -> DataFrame:
        feature_exprs = [
            f"{clamp(f'({sensor} - {sensor}_mean) / {sensor}_std', -_MAX_ABS_Z, _MAX_ABS_Z)} AS x{i}"
            for i, sensor in enumerate(SENSORS)
        ]
        literals = {name: double(value) for name, value in self.parameters.items()}
        return with_columns(readings, literals).selectExpr("*", *feature_exprs)


def _round_significant_digits(single_row_df: DataFrame) -> dict[str, float]:
    """Collect the row as a dict, rounded to eight significant digits so summation order does not affect it."""
    return {
        name: float(f"{value:.8g}")
        for name, value in single_row_df.first().asDict().items()
    }


def flag_top_percent(scored_df: DataFrame, percent: int = 3) -> DataFrame:
    """Flag the top ``percent`` of already deduplicated readings by score, breaking ties by lowest ``reading_id``."""
    staged_df = stage(scored_df.selectExpr("reading_id", "engine_id", "outlier_score"))
    sort_keys_df = staged_df.selectExpr("-outlier_score AS rank_key", "reading_id")
    cutoff_row = find_row_at_percentile(
        sort_keys_df, sort_keys_df.columns, "floor(-64 * log1p(-rank_key))", percent
    )
    is_outlier = "false"
    if cutoff_row is not None:
        is_outlier = f"(-outlier_score, reading_id) <= ({double(cutoff_row.rank_key)}, {cutoff_row.reading_id}L)"
    return staged_df.selectExpr("*", f"{is_outlier} AS is_outlier")
