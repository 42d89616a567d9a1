"""End-to-end batch pipeline for recorded runs: load, fit baselines, detect anomalies, score and report."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.anomalies import (
    anomaly_columns,
    count_sensors_reaching_threshold,
)
from crankwatch.analysis.baselines import InitialWindowBaselines
from crankwatch.analysis.health_summaries import score_agg_exprs
from crankwatch.analysis.metrics import run_summary_struct, explode_run_summary_metrics
from crankwatch.analysis.scoring import with_health
from crankwatch.jobs.loading import quarantine_invalid_lines, warning_of_nulls
from crankwatch.jobs.metrics import PUBLISHED_AT
from crankwatch.operators.frames import aggregate, expand_per_sensor
from crankwatch.operators.lookup import Lookup
from crankwatch.session import cached, run_concurrently
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    RUN_KEYS,
    Specs,
    Thresholds,
)
from crankwatch.sinks.exports import save_export
from crankwatch.sinks.files import GZIP_OPTIONS, save_output
from crankwatch.sources.csv_folders import parse_folder
from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.tables import validate_schema, clean_sensors
from crankwatch.sources.uploads import IS_CSV, to_readings, has_column, parse_lines
from crankwatch.staging import StagingArea

# Short runs have so few baseline values that z is often exactly 2 or 3. Rounding error must not hide these anomalies.
_TIE_TOLERANCE = 5e-10


def build_enriched_export(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Format scored readings for export, with rounded z-scores and an anomaly flag for each."""
    health_columns = ["health_score", "health_status"]
    source_columns = scored.drop(*health_columns, *expand_per_sensor("<s>_z")).columns
    return scored.selectExpr(
        *source_columns, *anomaly_columns(scored, thresholds), *health_columns
    )


def run_monitoring(
    readings: DataFrame,
    output: str,
    publish_metrics: bool = False,
    specs: Specs = DEFAULT_SPECS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    score: Callable[[DataFrame, Specs], DataFrame] = with_health,
) -> DataFrame:
    """Analyse each run against a baseline fitted on its initial window, and return one result row per run.

    Writes ``raw`` and ``enriched`` readings as gzipped CSV, ``untimed`` (readings excluded for a null timestamp)
    and ``results``. Writes ``session_metrics`` if ``publish_metrics`` is set; otherwise clears any existing ones.
    A run without a usable baseline, such as an unlabelled one, has ``is_judged`` false: it reports no anomalies
    because detection was not possible. ``score`` is the function that adds the health columns.

    The analysis reads the raw CSV back once with the declared schema, so results are always reproducible from
    the stored data. Four passes follow: two for the baselines, one for the run statistics and one for the export.
    """
    spark = readings.sparkSession
    validate_schema(readings, "engine_readings")
    raw = clean_sensors(
        save_output(readings, output, "raw", "csv", options=GZIP_OPTIONS)
    )
    thresholds = Thresholds(
        thresholds.warning - _TIE_TOLERANCE, thresholds.critical - _TIE_TOLERANCE
    )

    with StagingArea(spark) as staging:
        with warning_of_nulls(raw) as observed:
            staged = staging.stage(
                observed.selectExpr("*", "ts IS NOT NULL AS is_timed"),
                partition_by=["is_timed"],
            )
        timestamped, missing_ts = (
            staged.filter(condition).drop("is_timed")
            for condition in ("is_timed", "NOT is_timed")
        )
        # Score last to keep shuffled rows narrow when the baselines are too large to broadcast.
        scored = score(
            InitialWindowBaselines(timestamped, RUN_KEYS).with_zscores(timestamped),
            specs,
        )
        return run_concurrently(
            spark,
            lambda: _save_run_stats(
                _compute_run_stats(scored, thresholds, publish_metrics),
                output,
                publish_metrics,
            ),
            lambda: save_export(
                build_enriched_export(scored, thresholds), output, "enriched"
            ),
            lambda: save_output(missing_ts.hint("rebalance"), output, "untimed", "csv"),
        )[0]


def _compute_run_stats(
    scored: DataFrame, thresholds: Thresholds, publish_metrics: bool
) -> DataFrame:
    critical_count = count_sensors_reaching_threshold(scored, thresholds.critical)
    return aggregate(
        scored,
        RUN_KEYS[::-1],
        "count(*) AS total_readings",
        "count_if(fault_injected) AS faults_injected",
        f"sum({critical_count}) AS critical_anomalies",
        f"sum({count_sensors_reaching_threshold(scored, thresholds.warning)}) - sum({critical_count}) AS warning_anomalies",
        *score_agg_exprs(),
        f"any(coalesce({', '.join(expand_per_sensor('<s>_z'))}) IS NOT NULL) AS is_judged",
        f"if({publish_metrics}, {run_summary_struct(scored)}, NULL) AS closing",
    ).selectExpr(*RUN_KEYS, f"* EXCEPT ({', '.join(RUN_KEYS)})")


def _save_run_stats(
    run_stats: DataFrame, output: str, publish_metrics: bool
) -> DataFrame:
    with cached(run_stats):
        if (
            publish_metrics
            or (
                HadoopFolder(run_stats.sparkSession, output) / "session_metrics"
            ).exists()
        ):
            save_output(
                explode_run_summary_metrics(run_stats).selectExpr("*", PUBLISHED_AT),
                output,
                "session_metrics",
            )
        return save_output(run_stats.drop("closing"), output, "results")


def monitor_uploads(
    uploads: DataFrame,
    output: str,
    publish_metrics: bool = False,
    specs: Specs = DEFAULT_SPECS,
) -> DataFrame:
    """Apply ``run_monitoring`` to uploaded CSV files, one run per file. Invalid lines go to ``quarantine``.

    Each file is scored on the sensors in its header; a sensor that is listed but has no value scores 0.
    """
    with StagingArea(uploads.sparkSession) as staging:
        lines = quarantine_invalid_lines(
            parse_lines(uploads.filter(IS_CSV)), output, staging
        )
        return _monitor_lines(lines, output, publish_metrics, specs)


def monitor_csv_folder(
    spark: SparkSession,
    path: str,
    engine_id: str,
    output: str,
    publish_metrics: bool = False,
) -> DataFrame:
    """Apply ``run_monitoring`` to the valid lines of the CSV files under ``path``, one run per file."""
    if HadoopFolder(spark, output).lies_within(HadoopFolder(spark, path)):
        raise ValueError("the output folder must lie outside the input folder")
    with StagingArea(spark) as staging:
        lines = quarantine_invalid_lines(
            parse_folder(spark, path, engine_id, staging), output, staging
        )
        return _monitor_lines(lines, output, publish_metrics, DEFAULT_SPECS)


def _monitor_lines(
    lines: DataFrame, output: str, publish_metrics: bool, specs: Specs
) -> DataFrame:
    headers = Lookup(
        lines.selectExpr(
            "upload_id AS run_id", *expand_per_sensor("<s>_at")
        ).distinct(),
        ["run_id"],
    )

    def score_by_header(readings: DataFrame, specs: Specs) -> DataFrame:
        scored = with_health(headers.join(readings), specs, has_column)
        return scored.selectExpr(*readings.columns, "health_score", "health_status")

    return run_monitoring(
        to_readings(lines), output, publish_metrics, specs, score=score_by_header
    )
