"""Predict the risk of a sustained fault within the next 15 minutes.

Sustained faults develop gradually: exhaust temperature or vibration rises, or lube pressure falls, by more than
the load explains. Each symptom is therefore adjusted for shaft speed and for the engine's own baseline over the
preceding hours. A scorecard then scores the strongest symptom, both at the current reading and over the last five minutes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.baselines import IS_NORMAL
from crankwatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    period_index,
    add_micros,
)
from crankwatch.functions.numeric import double, floor_div
from crankwatch.functions.zscores import unrounded_static_zscore
from crankwatch.models.faults import max_static_zscore_expr
from crankwatch.models.logistic import Scorecard, band
from crankwatch.models.quality import compute_ranking_metrics
from crankwatch.models.regression import LOAD_SENSOR
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    filter_without_pushdown,
    over,
    create_local_df,
)
from crankwatch.operators.gathering import gather
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.operators.trailing import with_trailing_moments
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    SENSORS,
    Specs,
    rows_per_task,
)
from crankwatch.sources.tables import filter_timestamped
from crankwatch.staging import stage

HORIZON = 15 * MINUTE

# Sensors that are leading indicators of a fault, and the direction in which each one drifts.
SYMPTOM_DIRECTIONS = {"temperature_exhaust": 1, "pressure_lube": -1, "vibration_rms": 1}

_RECENT_WINDOW = 5 * MINUTE
_BASELINE_HOURS = 4
_FEATURE_BIN_EDGES = {
    "symptom_now": (1.0, 1.5, 2.0, 2.5, 3.0, 4.0),
    "symptom_recent": (0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0),
    "critical_share": (0.1, 0.3, 0.5, 0.7),
    "static_peak": (1.0, 1.5, 2.0, 2.5, 3.0),
}
_CRITICAL_Z = double(DEFAULT_THRESHOLDS.critical)
_ID_COLUMNS = ("reading_id", "engine_id", "ts")
_NON_CRITICAL_TEMPLATE = "if(<s>_critical, NULL, <s>)"
_ENGINE_DAY_KEYS = [*ENGINE_KEYS, "day"]
_READING_DAY_EXPR = period_index("ts", DAY)


class LoadRegression(NamedTuple):
    """Fleet-wide linear regression of a sensor's static z-score on the shaft speed z-score."""

    sensor: str
    intercept: float
    slope: float
    spread: float


def fit_load_regressions(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS
) -> list[LoadRegression]:
    """Fit one regression per symptom sensor, using fault-free readings with no critical values."""
    normal_readings = readings.filter(
        f"{IS_NORMAL} AND {max_static_zscore_expr(specs)} < {_CRITICAL_Z}"
    )
    zscores = normal_readings.selectExpr(
        "reading_id",
        *(
            f"{unrounded_static_zscore(specs[s])} AS {s}"
            for s in (LOAD_SENSOR, *SYMPTOM_DIRECTIONS)
        ),
    )
    regr_args = f"(<s>, {LOAD_SENSOR})"
    regression_template = (
        f"struct('<s>', coalesce(round(regr_intercept{regr_args}, 4), 0D), coalesce(round(regr_slope{regr_args}, 4), 0D), "
        f"greatest(round(sqrt(var_pop(<s>) * abs(1 - regr_r2{regr_args})), 4), 0.1D))"
    )
    return [
        LoadRegression(*params)
        for params in zscores.distinct()
        .selectExpr(*expand_per_sensor(regression_template, sensors=SYMPTOM_DIRECTIONS))
        .first()
    ]


def build_warning_examples(
    readings: DataFrame, regressions: list[LoadRegression], specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Return deduplicated fault-free readings with backward-looking features and the ``fault_ahead`` label.

    The label is true if at least 25% of the engine's readings within the next ``HORIZON`` are labelled as faults.

    Readings are shuffled once by engine and day, with enough overlap to cover the windows, and every step reuses that
    partitioning. Skewed engines, which have a day too large for one task, are repartitioned at each step instead.
    """
    valid_readings = (
        filter_timestamped(readings)
        .select(*_ID_COLUMNS, "fault_injected", *SENSORS)
        .filter("engine_id IS NOT NULL")
    )
    daily_counts = aggregate(
        valid_readings, [*ENGINE_KEYS, _READING_DAY_EXPR], "count(*) AS size"
    )
    skewed_engines = Lookup(
        daily_counts.filter(f"size > {rows_per_task(valid_readings.sparkSession)}")
        .select(*ENGINE_KEYS)
        .distinct(),
        ENGINE_KEYS,
    )
    if skewed_engines.is_empty:
        return _build_examples_by_day(valid_readings, regressions, specs)
    unskewed_examples = _build_examples_by_day(
        skewed_engines.join(valid_readings, "left_anti"), regressions, specs
    )
    return unskewed_examples.unionByName(
        _build_examples_with_lookup(
            skewed_engines.join(valid_readings, "left_semi"), regressions, specs
        )
    )


def _build_examples_by_day(
    readings: DataFrame, regressions: list[LoadRegression], specs: Specs
) -> DataFrame:
    def explode_overlapping_days(start_micros: str, end_micros: str) -> str:
        day_bounds = floor_div(f"({start_micros} - {HORIZON}L)", DAY), floor_div(
            f"({end_micros} + {_RECENT_WINDOW}L)", DAY
        )
        return f"explode(sequence({', '.join(day_bounds)})) AS day"

    padded = readings.selectExpr(
        "*", explode_overlapping_days("unix_micros(ts)", "unix_micros(ts)")
    )
    residuals = _compute_symptom_residuals(
        gather(padded, _ENGINE_DAY_KEYS, sized_on=readings).distinct(),
        regressions,
        specs,
    )
    # A regular filter would be pushed below the shuffle, preventing exchange reuse between baselines and examples.
    baselines = aggregate(
        _compute_hourly_baselines(
            filter_without_pushdown(residuals, f"day = {_READING_DAY_EXPR}")
        ).selectExpr(
            "*",
            explode_overlapping_days(f"hour * {HOUR}L", f"(hour + 1) * {HOUR}L - 1"),
        ),
        _ENGINE_DAY_KEYS,
        "map_from_entries(collect_list(struct(hour, levels))) AS hours",
    )
    with_baselines = residuals.join(
        baselines.hint("shuffle_hash"), _ENGINE_DAY_KEYS, "left"
    ).selectExpr("*", "hours[hour] AS levels")
    return (
        _build_examples(with_baselines, _ENGINE_DAY_KEYS, padded)
        .filter(f"day = {_READING_DAY_EXPR}")
        .drop("day")
    )


def _build_examples_with_lookup(
    readings: DataFrame, regressions: list[LoadRegression], specs: Specs
) -> DataFrame:
    residuals = _compute_symptom_residuals(
        stage(deduplicate_with_locality(readings)), regressions, specs
    )
    return _build_examples(
        Lookup(_compute_hourly_baselines(residuals), [*ENGINE_KEYS, "hour"]).join(
            residuals
        ),
        ENGINE_KEYS,
        residuals,
    )


def _build_examples(
    residuals: DataFrame, keys: Sequence[str], sized_on: DataFrame
) -> DataFrame:
    """Build examples from symptom residuals and their baselines (``levels``), binning features as they are computed."""

    def bin_feature(feature: str) -> str:
        return f"{band(feature, _FEATURE_BIN_EDGES[feature])} AS {feature}_band"

    id_columns = ["reading_id", *keys, "ts"]
    non_critical_columns = expand_per_sensor("<s>_calm", sensors=SYMPTOM_DIRECTIONS)
    current_features = _subtract_engine_baselines(residuals).selectExpr(
        *id_columns,
        "fault_injected",
        "static_peak",
        bin_feature("symptom_now"),
        *non_critical_columns,
        "critical",
    )
    rolling_features = with_trailing_moments(
        current_features,
        keys,
        [*non_critical_columns, "critical"],
        _RECENT_WINDOW,
        sized_on=sized_on,
    ).selectExpr(
        "*",
        f"greatest({', '.join(f'{name}_mean' for name in non_critical_columns)}) AS symptom_recent",
        "rint(critical_mean * critical_count) / critical_count AS critical_share",
    )
    features = rolling_features.selectExpr(
        *id_columns,
        "fault_injected",
        "if(fault_injected, 1D, 0D) AS fault",
        "static_peak",
        "symptom_now_band",
        bin_feature("symptom_recent"),
        bin_feature("critical_share"),
    )
    with_lookahead = with_trailing_moments(
        features,
        keys,
        ["fault"],
        HORIZON + 1,
        clock="-unix_micros(ts)",
        include_current=False,
        sized_on=sized_on,
    )
    return with_lookahead.filter(IS_NORMAL).selectExpr(
        *id_columns,
        "coalesce(4 * rint(fault_mean * fault_count) >= fault_count, false) AS fault_ahead",
        "static_peak",
        "symptom_now_band",
        "symptom_recent_band",
        "critical_share_band",
        bin_feature("static_peak"),
    )


def _compute_symptom_residuals(
    readings: DataFrame, regressions: list[LoadRegression], specs: Specs
) -> DataFrame:
    """Compute each symptom's scaled load regression residual (positive towards a fault) and flag critical values."""
    speed_zscore = unrounded_static_zscore(specs[LOAD_SENSOR])
    load_expr = f"if(abs({speed_zscore}) < {_CRITICAL_Z}, {speed_zscore}, 0D)"
    symptom_exprs = []
    for regression in regressions:
        zscore = unrounded_static_zscore(specs[regression.sensor])
        residual_expr = f"{zscore} - {double(regression.intercept)} - {double(regression.slope)} * {load_expr}"
        symptom_exprs += [
            f"({residual_expr}) / {double(SYMPTOM_DIRECTIONS[regression.sensor] * regression.spread)} AS {regression.sensor}",
            f"coalesce(abs({zscore}) >= {_CRITICAL_Z}, false) AS {regression.sensor}_critical",
        ]
    return readings.selectExpr(
        f"* EXCEPT ({', '.join(SENSORS)})",
        f"{period_index('ts', HOUR)} AS hour",
        f"{max_static_zscore_expr(specs)} AS static_peak",
        *symptom_exprs,
    )


def _compute_hourly_baselines(residuals: DataFrame) -> DataFrame:
    """Compute ``levels``: each symptom's mean over the engine's preceding hours with data, excluding critical values."""
    trailing_window = over(
        ENGINE_KEYS,
        ["hour"],
        f"ROWS BETWEEN {_BASELINE_HOURS} PRECEDING AND 1 PRECEDING",
    )
    baseline_template = f"coalesce(try_divide(sum(<s>_sum) {trailing_window}, sum(<s>_count) {trailing_window}), 0D) AS <s>"
    return aggregate(
        residuals,
        ["engine_id", "hour"],
        *expand_per_sensor(
            f"sum({_NON_CRITICAL_TEMPLATE}) AS <s>_sum",
            f"count({_NON_CRITICAL_TEMPLATE}) AS <s>_count",
            sensors=SYMPTOM_DIRECTIONS,
        ),
    ).selectExpr(
        "engine_id",
        "hour",
        f"struct({', '.join(expand_per_sensor(baseline_template, sensors=SYMPTOM_DIRECTIONS))}) AS levels",
    )


def _subtract_engine_baselines(residuals: DataFrame) -> DataFrame:
    """Add baseline-adjusted residuals (the maximum and each non-critical one) and a flag for any critical value."""
    return residuals.selectExpr(
        "*",
        f"greatest({', '.join(expand_per_sensor('<s> - levels.<s>', sensors=SYMPTOM_DIRECTIONS))}) AS symptom_now",
        *expand_per_sensor(
            f"{_NON_CRITICAL_TEMPLATE} - levels.<s> AS <s>_calm",
            sensors=SYMPTOM_DIRECTIONS,
        ),
        f"double({' OR '.join(expand_per_sensor('<s>_critical', sensors=SYMPTOM_DIRECTIONS))}) AS critical",
    )


@dataclass(frozen=True)
class WarningModel:
    """The load regressions used to compute features, and the scorecard that maps those features to a risk score."""

    lines: list[LoadRegression]
    scorecard: Scorecard

    @classmethod
    def fit(cls, examples: DataFrame, regressions: list[LoadRegression]) -> Self:
        """Train on ``build_warning_examples`` output that was built with the same ``regressions``."""
        feature_bins = {
            f"{name}_band": range(len(edges) + 1)
            for name, edges in _FEATURE_BIN_EDGES.items()
        }
        return cls(
            regressions,
            Scorecard.fit(
                examples.withColumnRenamed("fault_ahead", "label"),
                feature_bins,
                ridge=1e-4,
            ),
        )

    @classmethod
    def from_tables(cls, regressions_df: DataFrame, scorecard_df: DataFrame) -> Self:
        """Load a model from the outputs of ``lines_table`` and ``scorecard.table``."""
        return cls(
            [LoadRegression(*row) for row in regressions_df.collect()],
            Scorecard.from_table(scorecard_df),
        )

    def lines_table(self, spark: SparkSession) -> DataFrame:
        """Return the load regressions as a DataFrame for storage."""
        return create_local_df(
            spark,
            self.lines,
            "sensor string, intercept double, slope double, spread double",
        )

    def with_risk(self, examples: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the predicted probability, between 0 and 1."""
        return examples.selectExpr("*", f"{self.scorecard.probability} AS risk")


def filter_labelled_before(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep examples whose label horizon ends before ``cutoff``, to prevent leakage from later readings."""
    return examples.filter(f"{add_micros('ts', HORIZON)} < {timestamp_literal(cutoff)}")


def evaluate_warning_model(
    predictions: DataFrame, training_examples: DataFrame
) -> DataFrame:
    """Compute ROC AUC and squared error for the model's risk, the maximum static z-score and the training base rate."""
    base_rate = training_examples.selectExpr(
        "coalesce(avg(int(fault_ahead)), 0D)"
    ).scalar()
    score_exprs = {
        "model": "risk",
        "static_peak": f"1 - exp(-static_peak / {_CRITICAL_Z})",
        "base_rate": "base_rate",
    }
    return compute_ranking_metrics(
        predictions.withColumn("base_rate", base_rate), "fault_ahead", score_exprs
    )
