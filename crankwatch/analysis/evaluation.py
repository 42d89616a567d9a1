"""Evaluate the anomaly detectors against fault labels and against each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crankwatch.analysis.anomalies import count_sensors_reaching_threshold
from crankwatch.functions.numeric import double
from crankwatch.functions.zscores import (
    is_static_critical,
    max_abs_zscore,
    reaches_threshold,
)
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    get_sensor_columns,
    stack_sensors_expr,
)
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    Specs,
    Thresholds,
)

SWEEP_THRESHOLDS = tuple(half_steps / 2 for half_steps in range(2, 13))


def summarize_holdout(
    holdout_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare detections with fault labels per engine, on the output of ``InitialWindowBaselines.held_out``."""
    anomaly_counts = holdout_df.selectExpr(
        "*",
        f"{count_sensors_reaching_threshold(holdout_df, thresholds.critical)} AS critical",
        f"{count_sensors_reaching_threshold(holdout_df, thresholds.warning)} AS anomalous",
    )
    return aggregate(
        anomaly_counts,
        ENGINE_KEYS,
        "sum(copies) AS eval_readings",
        "sum(if(fault_injected, copies, 0)) AS eval_faults",
        "sum(copies * critical) AS critical_anomalies",
        "sum(copies * (anomalous - critical)) AS warning_anomalies",
        "sum(if(critical > 0 AND fault_injected, copies, 0)) AS caught_faults",
        "sum(if(critical > 0 AND NOT fault_injected, copies, 0)) AS false_alarms",
    )


def sweep_thresholds(
    holdout_df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Return the confusion matrix, precision and recall at each threshold for the labelled holdout readings.

    Readings are pre-aggregated by the number of thresholds they reach, so extra thresholds need no extra scans.
    """
    thresholds = sorted(thresholds)
    peaks = holdout_df.selectExpr(
        "*",
        f"{max_abs_zscore(expand_per_sensor('<s>_z', sensors=get_sensor_columns(holdout_df)))} AS peak",
    )
    level_expr = " + ".join(
        f"int(peak >= {double(threshold)})" for threshold in thresholds
    )
    level_counts = aggregate(
        peaks, ["fault_injected", f"{level_expr} AS reached"], "sum(copies) AS readings"
    )

    def confusion_count_expr(label: str, prediction: str) -> str:
        matching_levels = f"filter(levels, l -> l.fault_injected = {label} AND (l.reached > level) = {prediction})"
        return f"aggregate({matching_levels}, 0L, (total, l) -> total + l.readings)"

    return (
        level_counts.selectExpr("collect_list(struct(*)) AS levels")
        .selectExpr(
            "levels",
            f"posexplode(array({', '.join(map(double, thresholds))})) AS (level, threshold)",
        )
        .selectExpr(
            "threshold",
            f"{confusion_count_expr('true', 'true')} AS true_positives",
            f"{confusion_count_expr('false', 'true')} AS false_positives",
            f"{confusion_count_expr('false', 'false')} AS true_negatives",
            f"{confusion_count_expr('true', 'false')} AS false_negatives",
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def compare_static_and_fitted_baselines(
    zscored: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Count values per engine and sensor flagged critical by the static baseline, the fitted one, both or neither."""
    sensors = get_sensor_columns(zscored)
    flagged_df = zscored.selectExpr(
        "engine_id",
        *sensors,
        *(
            f"{is_static_critical(specs[sensor])} AS {sensor}_static"
            for sensor in sensors
        ),
        *expand_per_sensor(
            f"<s> IS NOT NULL AND {reaches_threshold('<s>_z', DEFAULT_THRESHOLDS.critical)} AS <s>_fitted",
            sensors=sensors,
        ),
    )
    totals = aggregate(
        flagged_df,
        ENGINE_KEYS,
        *expand_per_sensor(
            "count(<s>) AS <s>_values",
            "count_if(<s>_fitted AND <s>_static) AS <s>_both",
            "count_if(<s>_fitted) AS <s>_fitted",
            "count_if(<s>_static) AS <s>_static",
            sensors=sensors,
        ),
    )
    contingency_exprs = {
        "both_critical": "<s>_both",
        "fitted_only": "<s>_fitted - <s>_both",
        "static_only": "<s>_static - <s>_both",
        "neither_critical": "<s>_values - <s>_fitted - <s>_static + <s>_both",
    }
    return totals.selectExpr(
        "engine_id", stack_sensors_expr(contingency_exprs, sensors)
    )
