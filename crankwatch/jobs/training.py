"""Jobs that train, persist and evaluate models."""

from datetime import datetime

from pyspark.sql import DataFrame

from crankwatch.functions.clock import timestamp_literal
from crankwatch.models import early_warning, faults, sequences
from crankwatch.models.outliers import OutlierModel, flag_top_percent
from crankwatch.models.regimes import cluster_operating_regimes
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.session import materialize, run_concurrently
from crankwatch.settings import DEFAULT_SPECS, SENSORS, Specs
from crankwatch.sinks.files import register_output_folder, save_output
from crankwatch.sources.folders import HadoopFolder
from crankwatch.staging import stage


def train_fault_classifier(
    readings: DataFrame, split: datetime, output: str, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Train on the readings before ``split`` and classify the rest. Writes ``model`` and ``quality``."""
    spark = readings.sparkSession
    model = faults.train_classifier(
        readings.filter(f"ts < {timestamp_literal(split)}"), specs
    )
    predictions = faults.classify(
        deduplicate_with_locality(readings.filter(f"ts >= {timestamp_literal(split)}")),
        model,
        specs,
    )
    run_concurrently(
        spark,
        lambda: save_output(model.table(spark), output, "model"),
        lambda: save_output(
            faults.evaluate_classifier(predictions, specs), output, "quality"
        ),
    )
    return predictions


def train_early_warning(
    readings: DataFrame, split: datetime, output: str, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Train on the readings before ``split`` and predict risk for the examples from ``split`` onward.

    Writes the model to ``load_lines`` and ``scorecard``, and its holdout metrics to ``quality``.
    """
    spark = readings.sparkSession
    load_regressions = early_warning.fit_load_regressions(
        readings.filter(f"ts < {timestamp_literal(split)}"), specs
    )
    examples = stage(
        early_warning.build_warning_examples(readings, load_regressions, specs)
    )
    training_examples = early_warning.filter_labelled_before(examples, split)
    model = early_warning.WarningModel.fit(training_examples, load_regressions)
    predictions = model.with_risk(examples.filter(f"ts >= {timestamp_literal(split)}"))
    run_concurrently(
        spark,
        lambda: save_output(model.lines_table(spark), output, "load_lines"),
        lambda: save_output(model.scorecard.table(spark), output, "scorecard"),
        lambda: save_output(
            early_warning.evaluate_warning_model(predictions, training_examples),
            output,
            "quality",
        ),
    )
    return predictions


def discover_regimes(
    readings: DataFrame, output: str, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Cluster the readings into operating regimes and write the centroids to ``regimes``."""
    return save_output(cluster_operating_regimes(readings, specs), output, "regimes")


def rank_outliers(readings: DataFrame, output: str) -> DataFrame:
    """Fit an unsupervised outlier model, save it to ``model``, score every reading and flag the top outliers."""
    features = stage(
        readings.selectExpr("reading_id", "engine_id", *SENSORS).distinct()
    )
    model = OutlierModel.fit(features)
    save_output(model.table(readings.sparkSession), output, "model")
    return flag_top_percent(model.score(features))


def detect_anomalous_hours(readings: DataFrame, output: str) -> DataFrame:
    """Fit a Spark ML model of normal hourly patterns, save it to ``model`` and score every hour."""
    patterns = materialize(sequences.build_hourly_patterns(readings))
    model = sequences.fit_pattern_model(patterns)
    if model is not None:
        model.write().overwrite().save(
            register_output_folder(
                HadoopFolder(readings.sparkSession, output) / "model"
            ).path
        )
    return sequences.score_patterns(patterns, model)
