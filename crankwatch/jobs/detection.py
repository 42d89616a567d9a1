"""Write baselines, anomaly events and detector evaluation results."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.anomalies import anomaly_events, anomaly_report
from crankwatch.analysis.baselines import (
    MAX_TRAINING_ROWS,
    Baselines,
    InitialWindowBaselines,
)
from crankwatch.analysis.evaluation import summarize_holdout
from crankwatch.operators.frames import with_columns
from crankwatch.settings import DEFAULT_THRESHOLDS, ENGINE_KEYS, Thresholds
from crankwatch.sinks.files import save_output
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.tables import filter_timestamped

_BASELINE_FIELDS = (
    "engine_id string, sensor string, slice_rows bigint, normal_rows bigint, value_count bigint, "
    "baseline_mean double, baseline_std double"
)


def _get_baseline_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{output}/baselines",
        _BASELINE_FIELDS,
        shard_by=ENGINE_KEYS,
        by_period=False,
    )


def store_baselines(baselines: Baselines, output: str) -> DataFrame:
    """Upsert per-engine baselines into the ``baselines`` table. Engines that were not refitted are unchanged."""
    baselines_df = baselines.table()
    missing_columns = {
        name: "bigint(NULL)"
        for name in ("slice_rows", "normal_rows")
        if name not in baselines_df.columns
    }
    table = _get_baseline_table(baselines_df.sparkSession, output)
    table.upsert(with_columns(baselines_df, missing_columns), ENGINE_KEYS)
    return table.read()


def load_baselines(spark: SparkSession, output: str) -> Baselines:
    """Load the baselines that ``store_baselines`` wrote to ``output``."""
    return Baselines.from_table(_get_baseline_table(spark, output).read())


def write_anomaly_events(
    readings: DataFrame,
    baselines: Baselines,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Detect anomalies and write them to ``anomaly_events``, partitioned by severity."""
    events = anomaly_events(
        baselines.with_zscores(filter_timestamped(readings)), thresholds
    )
    return save_output(events, output, "anomaly_events", partition_by=["severity"])


def evaluate_on_holdout(
    readings: DataFrame,
    output: str,
    training_rows: int = MAX_TRAINING_ROWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Train on each engine's first readings, write ``holdout_report`` for the rest, and evaluate against the labels."""
    holdout = InitialWindowBaselines(
        readings, limit=training_rows, divisor=1
    ).held_out()
    save_output(
        anomaly_report(holdout, thresholds, weight="copies"), output, "holdout_report"
    )
    return summarize_holdout(holdout, thresholds)
