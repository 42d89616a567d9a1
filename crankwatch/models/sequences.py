"""Hourly pattern anomaly detection using the reconstruction error of a linear autoencoder (PCA).

The features of an engine-hour are each sensor's twelve centered five-minute means and its variability within
those slots, both scaled by the engine's own standard deviation. Principal components of the fault-free hours
capture normal correlated behavior, such as tracking the load. A sensor that ramps independently, oscillates or
freezes leaves a large residual even if each of its values is normal. A partial hour is scored on its available
slots, against a threshold widened to match the score's greater uncertainty.

Five-minute means smooth out small or fast patterns, so a second test runs at one-minute resolution. The residual
of a sensor regressed on the others should be noise, and ``persistence`` measures its serial correlation.
"""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame

from crankwatch.analysis.baselines import Baselines
from crankwatch.functions.clock import HOUR, MINUTE, period_index, period_start
from crankwatch.functions.numeric import clamp, double
from crankwatch.functions.zscores import max_abs_zscore
from crankwatch.operators.frames import aggregate, expand_per_sensor, over
from crankwatch.operators.gathering import gather
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.session import materialize
from crankwatch.settings import DEFAULT_THRESHOLDS, SENSORS
from crankwatch.sources.tables import filter_timestamped
from crankwatch.staging import stage

_ENGINE_HOUR_KEYS = ["hour_start", "engine_id"]
_SLOT_DURATION = 5 * MINUTE
_SLOTS_PER_HOUR = HOUR // _SLOT_DURATION
_GLITCH_Z = 6.0
_SPIKE_Z = 4.0
_MIN_VARIANCE = 0.01

# The minimum keeps the logarithm finite for a frozen sensor; missing variability is imputed with the typical value.
_MIN_VARIABILITY = 0.05
_TYPICAL_VARIABILITY = 0.7

_IS_NON_CRITICAL = f"peak_zscore < {double(DEFAULT_THRESHOLDS.critical)}"
_IS_TRAINING = (
    f"faults = 0 AND {_IS_NON_CRITICAL} AND least_movement > {double(_MIN_VARIABILITY)}"
)


def build_hourly_patterns(readings: DataFrame) -> DataFrame:
    """Build the ``pattern`` vector, reading and fault counts, peak z-score and minimum variability per engine-hour.

    ``coverage`` is the fraction of a full hour's features determined by the available readings. Deduplicated readings
    are repartitioned by hour once, as raw values: partial aggregates per minute or slot would shuffle several times
    as much data.
    """
    columns = ["reading_id", "engine_id", "ts", "fault_injected", *SENSORS]
    deduplicated_df = stage(
        deduplicate_with_locality(filter_timestamped(readings).selectExpr(*columns))
    )
    with_hour_df = deduplicated_df.selectExpr(
        "*", f"{period_start('ts', HOUR)} AS hour_start"
    )
    # Count faults separately: the slot and minute aggregations reuse a shuffle only if they read the same columns.
    faults_df = aggregate(
        with_hour_df.filter("fault_injected"), _ENGINE_HOUR_KEYS, "count(*) AS faults"
    )
    partitioned_df = gather(
        with_hour_df.select(*_ENGINE_HOUR_KEYS, "ts", *SENSORS), _ENGINE_HOUR_KEYS
    )
    zscored_df = Baselines.fit(
        deduplicated_df, normal="fault_injected IS NOT TRUE"
    ).with_zscores(partitioned_df)
    clamped_z = clamp("<s>_z", -_GLITCH_Z, _GLITCH_Z)
    slot_expr = f"pmod(unix_micros(ts), {HOUR}L) DIV {_SLOT_DURATION}"
    slots_df = aggregate(
        zscored_df,
        [*_ENGINE_HOUR_KEYS, f"{slot_expr} AS slot"],
        "count(*) AS readings",
        f"max({max_abs_zscore(expand_per_sensor('<s>_z'))}) AS peak",
        *expand_per_sensor(
            f"avg({clamped_z}) AS <s>", f"stddev_samp({clamped_z}) AS <s>_movement"
        ),
    )
    observed_feature_counts = expand_per_sensor(
        "greatest(count(<s>) - 1, 0) + int(count(<s>_movement) > 0)"
    )
    hourly_df = aggregate(
        slots_df,
        _ENGINE_HOUR_KEYS,
        "sum(readings) AS readings",
        "max(peak) AS peak_zscore",
        f"map_from_entries(collect_list(struct(slot, struct({', '.join(SENSORS)})))) AS slots",
        *expand_per_sensor(
            "avg(<s>) AS <s>_level", "avg(<s>_movement) AS <s>_movement"
        ),
        f"({' + '.join(observed_feature_counts)}) / {_SLOTS_PER_HOUR * len(SENSORS)} AS coverage",
    )
    feature_exprs = expand_per_sensor(
        f"transform(sequence(0L, {_SLOTS_PER_HOUR - 1}L), slot -> coalesce(try_element_at(slots, slot).<s> - <s>_level, 0D))",
        f"array(ln({double(_MIN_VARIABILITY)} + coalesce(<s>_movement, {double(_TYPICAL_VARIABILITY)})))",
    )
    return (
        hourly_df.join(_compute_serial_correlation(zscored_df), _ENGINE_HOUR_KEYS)
        .join(faults_df, _ENGINE_HOUR_KEYS, "left")
        .selectExpr(
            "engine_id",
            "hour_start",
            "readings",
            "coalesce(faults, 0) AS faults",
            "coverage",
            "peak_zscore",
            "persistence",
            f"least({', '.join(expand_per_sensor('<s>_movement'))}) AS least_movement",
            f"concat({', '.join(feature_exprs)}) AS pattern",
        )
        .withColumn("pattern", array_to_vector("pattern"))
    )


def _compute_serial_correlation(zscored_df: DataFrame) -> DataFrame:
    """Compute the maximum von Neumann serial correlation of sensor residuals per engine-hour, in standard errors."""
    minute_means_df = aggregate(
        zscored_df,
        [*_ENGINE_HOUR_KEYS, f"{period_index('ts', MINUTE)} AS minute"],
        *expand_per_sensor(
            f"avg(if(abs(<s>_z) < {double(_SPIKE_Z)}, <s>_z, NULL)) AS <s>"
        ),
    )
    total, count = (
        " + ".join(expand_per_sensor(term))
        for term in ("coalesce(<s>, 0D)", "int(<s> IS NOT NULL)")
    )
    window = over(_ENGINE_HOUR_KEYS, ["minute"])
    diffs_df = minute_means_df.selectExpr(
        "*", *expand_per_sensor(f"try_divide({total} - <s>, {count} - 1) AS <s>_rest")
    ).selectExpr(
        "*",
        *expand_per_sensor(
            *(
                f"{name} - lag({name}) {window} AS {name}_step"
                for name in ("<s>", "<s>_rest")
            )
        ),
    )
    slope = "regr_slope(<s>, <s>_rest)"
    variance = f"(var_samp(<s>) - {slope} * covar_samp(<s>, <s>_rest))"
    mean_squared_diff = (
        f"avg(<s>_step * <s>_step) - 2 * {slope} * avg(<s>_step * <s>_rest_step) "
        f"+ pow({slope}, 2) * avg(<s>_rest_step * <s>_rest_step)"
    )
    statistic_exprs = expand_per_sensor(
        f"if({variance} > 1e-9, (1 - ({mean_squared_diff}) / (2 * {variance})) * sqrt(count(<s>)), NULL)"
    )
    return aggregate(
        diffs_df,
        _ENGINE_HOUR_KEYS,
        f"greatest(0D, {', '.join(statistic_exprs)}) AS persistence",
    )


def fit_pattern_model(
    patterns_df: DataFrame, num_components: int = _SLOTS_PER_HOUR - 1
) -> PipelineModel | None:
    """Fit the scaler and PCA pipeline on hours without faults, critical values or frozen sensors.

    Each component needs two training hours, so small training sets get fewer components. Returns ``None`` if
    there are fewer than three training hours.
    """
    training_df = patterns_df.filter(_IS_TRAINING)
    num_components = min(num_components, (training_df.count() - 1) // 2)
    if num_components < 1:
        return None
    scaler = StandardScaler(inputCol="pattern", outputCol="scaled", withMean=True)
    return Pipeline(
        stages=[scaler, PCA(k=num_components, inputCol="scaled", outputCol="code")]
    ).fit(training_df)


def _anomaly_score_expr(model: PipelineModel) -> str:
    """Build the anomaly score from the squared PCA projections and residual, each normalized by its variance.

    A typical hour scores about 1. The projections are included because an anomalous training hour can be captured
    by a component of its own.
    """
    scaler, pca = model.stages
    dimensions = max(1, scaler.std.numNonzeros())
    variances = np.nan_to_num(pca.explainedVariance.toArray()) * dimensions
    noise_variance = max(
        _MIN_VARIANCE,
        (dimensions - variances.sum()) / (len(scaler.std) - len(variances)),
    )
    squared_norm = "aggregate({}, 0D, (total, x) -> total + x * x)"
    residual_term = f"abs({squared_norm.format('scaled')} - {squared_norm.format('code')}) / {double(noise_variance)}"
    component_terms = (
        f"pow(code[{i}], 2) / {double(max(noise_variance, variance))}"
        for i, variance in enumerate(variances)
    )
    return f"({' + '.join([residual_term, *component_terms])}) / nullif({dimensions} * coverage, 0D)"


def score_patterns(
    patterns_df: DataFrame, model: PipelineModel | None, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute ``pattern_score`` and ``is_unusual`` for each engine-hour.

    An hour is unusual if its score or ``persistence`` exceeds its threshold and no value is critical. Thresholds
    are Tukey fences, ``iqr_multiplier`` interquartile ranges above the upper quartile of the training hours.
    If an hour cannot be scored, ``is_unusual`` is null and ``not_judged`` gives the reason.
    """
    if model is None:
        scored_df = patterns_df.selectExpr("*", "double(NULL) AS pattern_score")
    else:
        encoded_df = model.transform(patterns_df).withColumns(
            {name: vector_to_array(name) for name in ("scaled", "code")}
        )
        scored_df = encoded_df.selectExpr(
            *patterns_df.columns, f"{_anomaly_score_expr(model)} AS pattern_score"
        )
    scored_df = materialize(scored_df.drop("pattern"))
    # The score is a mean of n squared terms, so the standard deviation of its logarithm scales with 1 / sqrt(n).
    scaled_log_score = "ln(pattern_score) * sqrt(coverage)"

    def compute_upper_fence(value_expr: str) -> Column:
        q1, q3 = (
            f"percentile_approx({value_expr}, {quantile})" for quantile in (0.25, 0.75)
        )
        return (
            scored_df.filter(_IS_TRAINING)
            .selectExpr(f"{q3} + {double(iqr_multiplier)} * ({q3} - {q1})")
            .scalar()
        )

    exceeds_threshold = (
        "(pattern_score > score_limit OR persistence > persistence_limit)"
    )
    return (
        scored_df.withColumns(
            {
                "excess_limit": compute_upper_fence(scaled_log_score),
                "persistence_limit": compute_upper_fence("persistence"),
            }
        )
        .selectExpr(
            "* EXCEPT (excess_limit)",
            "exp(try_divide(excess_limit, sqrt(coverage))) AS score_limit",
        )
        .selectExpr(
            "*",
            f"if(pattern_score IS NULL, NULL, {exceeds_threshold} AND {_IS_NON_CRITICAL}) AS is_unusual",
            "CASE WHEN coverage = 0 THEN 'too_few_values' WHEN pattern_score IS NULL THEN 'no_model' END AS not_judged",
        )
    )
