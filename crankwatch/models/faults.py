"""Train a fault classifier and estimate sensor weights from labelled faults."""

import math
from bisect import bisect_right

from pyspark.sql import DataFrame

from crankwatch.functions.numeric import double
from crankwatch.functions.zscores import max_abs_zscore, unrounded_static_zscore
from crankwatch.models.logistic import Scorecard, fit_logistic
from crankwatch.models.quality import compute_classification_metrics
from crankwatch.operators.frames import expand_per_sensor, create_local_df
from crankwatch.settings import DEFAULT_SPECS, DEFAULT_THRESHOLDS, SENSORS, Specs

# Bin edges for the absolute static z-score, which must be multiples of 0.25. Binning lets the
# model learn that a value far beyond the range of real faults is a sensor glitch.
_Z_BIN_EDGES = (1.5, 2.25, 3.0, 3.5, 4.0, 5.0, 8.0)


def max_static_zscore_expr(specs: Specs) -> str:
    """Return a SQL expression for a reading's maximum absolute static z-score, unrounded; 0 if it has no values."""
    return max_abs_zscore(unrounded_static_zscore(specs[sensor]) for sensor in SENSORS)


def _with_zscore_bins(readings: DataFrame, specs: Specs) -> DataFrame:
    zscores = readings.selectExpr(
        "*",
        *(
            f"coalesce({unrounded_static_zscore(specs[s])}, 0D) AS {s}_z"
            for s in SENSORS
        ),
    )
    # A lookup array in z-score steps of 0.25 generates far less code than comparing six sensors with every edge.
    bin_lookup = [
        bisect_right(_Z_BIN_EDGES, step / 4)
        for step in range(int(4 * _Z_BIN_EDGES[-1]) + 1)
    ]
    abs_bin_template = f"get(array({', '.join(map(str, bin_lookup))}), int(least(4 * abs(<s>_z), {len(bin_lookup) - 1}D)))"
    return zscores.selectExpr(
        "*",
        *expand_per_sensor(f"if(<s>_z < 0, -1, 1) * {abs_bin_template} AS <s>_band"),
    )


def train_classifier(readings: DataFrame, specs: Specs = DEFAULT_SPECS) -> Scorecard:
    """Train a scorecard that predicts ``fault_injected`` from each sensor's binned z-score."""
    labelled = _with_zscore_bins(readings.filter("fault_injected IS NOT NULL"), specs)
    training_df = labelled.selectExpr(
        "reading_id", "fault_injected AS label", *expand_per_sensor("<s>_band")
    ).distinct()
    feature_bins = dict.fromkeys(
        expand_per_sensor("<s>_band"), range(-len(_Z_BIN_EDGES), len(_Z_BIN_EDGES) + 1)
    )
    return Scorecard.fit(training_df, feature_bins, ridge=1e-5)


def classify(
    readings: DataFrame, model: Scorecard, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Add ``fault_probability`` and ``predicted_fault`` columns."""
    return (
        _with_zscore_bins(readings, specs)
        .selectExpr(*readings.columns, f"{model.probability} AS fault_probability")
        .selectExpr("*", "fault_probability >= 0.5 AS predicted_fault")
    )


def evaluate_classifier(
    predictions: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Compute precision, recall and F1 for both the model and the static z-score rule."""
    static_rule_expr = (
        f"{max_static_zscore_expr(specs)} >= {double(DEFAULT_THRESHOLDS.critical)}"
    )
    return compute_classification_metrics(
        predictions,
        "fault_injected",
        {"model": "predicted_fault", "static_rule": static_rule_expr},
    )


def learn_sensor_weights(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Fit a logistic fault model and return each sensor's coefficient alongside its current health score weight.

    Each feature is the fraction of the sensor's health score lost. The result is empty unless both classes are present.
    """

    def build_penalty_expr(sensor: str) -> str:
        low = specs[sensor].optimal_low
        high = specs[sensor].optimal_high
        distance_expr = (
            f"greatest({double(low)} - {sensor}, {sensor} - {double(high)}, 0D)"
        )
        return f"least(1D, {distance_expr} / {double(high - low)}) AS {sensor}"

    complete_readings = readings.dropna(subset=["fault_injected", *SENSORS])
    training_df = complete_readings.selectExpr(
        "reading_id", "fault_injected AS label", *map(build_penalty_expr, SENSORS)
    ).distinct()
    model = fit_logistic(
        training_df.drop("reading_id"), SENSORS, ridge=0.001, tolerance=1e-7
    )
    terms = [
        (sensor, coefficient, specs[sensor].weight)
        for sensor, coefficient in zip(SENSORS, model.coefficients)
    ]
    terms.append(("intercept", model.intercept, None))
    return create_local_df(
        readings.sparkSession,
        (
            [(*term, model.training_rows) for term in terms]
            if math.isfinite(model.intercept)
            else []
        ),
        "term string, coefficient double, current_weight double, training_rows bigint",
    )
