"""Ingest readings from uploaded CSV files and profile tables before use."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from crankwatch.analysis import profiling
from crankwatch.session import run_concurrently
from crankwatch.settings import DEFAULT_SPECS, SENSORS, Specs
from crankwatch.sinks.files import save_output
from crankwatch.sources.csv_folders import parse_folder
from crankwatch.sources.tables import validate_schema, clean_sensors
from crankwatch.sources.uploads import IS_CSV, parse_lines
from crankwatch.staging import StagingArea

log = logging.getLogger(__name__)

NULLABLE_COLUMNS = ("ts", *SENSORS, "fault_injected")


@contextmanager
def warning_of_nulls(readings: DataFrame) -> Iterator[DataFrame]:
    """Observe per-column null counts during the ``with`` block's action and warn of any. The data is unchanged."""
    observation = Observation()
    yield readings.observe(
        observation,
        *(expr(f"count_if({name} IS NULL) AS {name}") for name in NULLABLE_COLUMNS),
    )
    null_counts = [
        f"{name}: {count}" for name, count in observation.get.items() if count
    ]
    if null_counts:
        log.warning("the readings hold null values (%s)", ", ".join(null_counts))


def quarantine_invalid_lines(
    parsed: DataFrame, output: str, staging: StagingArea
) -> DataFrame:
    """Stage ``parsed`` once, write invalid lines with their reason to ``quarantine``, and return the valid lines."""
    lines = staging.stage(parsed)
    invalid_lines = lines.filter("reason IS NOT NULL").selectExpr(
        "upload_id", "object_key", "line_no", "reason", "line_text"
    )
    save_output(invalid_lines.hint("rebalance"), output, "quarantine")
    return lines.filter("reason IS NULL")


def load_uploads(uploads: DataFrame, output: str) -> DataFrame:
    """Load uploaded CSV files into ``readings``, sorted by engine and timestamp, and quarantine invalid lines."""
    with StagingArea(uploads.sparkSession) as staging:
        return _load_parsed_lines(parse_lines(uploads.filter(IS_CSV)), output, staging)


def load_csv_folder(
    spark: SparkSession, path: str, engine_id: str, output: str
) -> DataFrame:
    """Load CSV files of any size under ``path`` into one typed table and quarantine invalid lines."""
    with StagingArea(spark) as staging:
        return _load_parsed_lines(
            parse_folder(spark, path, engine_id, staging), output, staging
        )


def _load_parsed_lines(
    parsed: DataFrame, output: str, staging: StagingArea
) -> DataFrame:
    sorted_lines = quarantine_invalid_lines(parsed, output, staging).orderBy(
        "engine_id", "ts", "upload_id", "line_no"
    )
    with warning_of_nulls(
        sorted_lines.selectExpr("upload_id", "engine_id", *NULLABLE_COLUMNS)
    ) as readings:
        return save_output(readings, output, "readings")


def inspect_dataset(
    readings: DataFrame, output: str, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Validate the schema of a raw readings table and write three per-engine profiling reports.

    ``sensors`` contains statistics and range checks, ``overview`` the time range and fault rate, and
    ``null_counts`` the null count per column. Returns the ``sensors`` report.
    """
    validate_schema(readings, "engine_readings")
    reports = profiling.inspect_readings(
        clean_sensors(readings), NULLABLE_COLUMNS, specs
    )
    write_tasks = (
        partial(save_output, report, output, name)
        for name, report in reports._asdict().items()
    )
    return profiling.InspectionReports(
        *run_concurrently(readings.sparkSession, *write_tasks)
    ).sensors
