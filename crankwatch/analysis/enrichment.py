"""Score uploaded files against the static baselines, using the sensors listed in each file's header."""

from pyspark.sql import DataFrame

from crankwatch.analysis.anomalies import with_static_zscores
from crankwatch.analysis.health_summaries import score_agg_exprs
from crankwatch.analysis.scoring import with_health
from crankwatch.functions.zscores import reaches_threshold
from crankwatch.operators.frames import aggregate, expand_per_sensor, with_columns
from crankwatch.settings import DEFAULT_SPECS, DEFAULT_THRESHOLDS, Specs
from crankwatch.sources.uploads import (
    KNOWN_COLUMNS,
    cell,
    validate_files,
    has_column,
    line_value_exprs,
)

_FILE_COLUMNS = (
    "upload_id",
    "engine_id",
    "bucket_name",
    "object_key",
    "uploaded_at",
    "error",
    "processed_at",
)


def enrich_files(uploads: DataFrame, specs: Specs = DEFAULT_SPECS) -> DataFrame:
    """Return one row per data line, with score, status, static z-scores and ``processed_at``.

    Unrecognized columns are preserved as JSON in ``other_cells``. A file that is invalid or has no data lines
    yields one row with a null ``line_no``, so that every file can be reported on without a join.
    """
    known_columns_sql = ", ".join(map(repr, KNOWN_COLUMNS))
    extra_cells_expr = f"filter(arrays_zip(header, cells), pair -> pair.header NOT IN ({known_columns_sql}) AND pair.cells != '')"
    lines = (
        validate_files(uploads)
        .selectExpr(
            "*",
            f"size(array_except(header, array({known_columns_sql}))) > 0 AS has_others",
        )
        .selectExpr(
            "* EXCEPT (lines)",
            "posexplode_outer(if(error IS NULL, lines, NULL)) AS (line_index, cells)",
        )
        .selectExpr(
            "*",
            "line_index + 1 AS line_no",
            f"{cell('timestamp')} AS timestamp_text",
            *line_value_exprs(),
        )
    )
    return with_columns(
        with_static_zscores(with_health(lines, specs, has_column), specs),
        {
            "health_score": "if(line_no IS NULL, NULL, health_score)",
            "health_status": "if(line_no IS NULL, NULL, health_status)",
            "other_cells": f"if(has_others, to_json(map_from_entries({extra_cells_expr})), NULL)",
            "processed_at": "current_timestamp()",
        },
    ).drop(
        "header",
        "header_size",
        "cells",
        "line_index",
        "has_others",
        *(f"{column}_at" for column in KNOWN_COLUMNS),
    )


def get_enriched_lines(uploads: DataFrame, specs: Specs = DEFAULT_SPECS) -> DataFrame:
    """Return the enriched data lines of valid files."""
    return enrich_files(uploads, specs).filter("line_no IS NOT NULL")


def summarize_files(enriched_df: DataFrame) -> DataFrame:
    """Aggregate ``enrich_files`` output to one row per file, with its outcome, metrics and ``critical_sensors``."""
    sensor_stats_exprs = expand_per_sensor(
        f"struct('<s>' AS sensor, count_if({reaches_threshold('<s>_zscore', DEFAULT_THRESHOLDS.critical)}) AS critical_count, "
        "max(abs(<s>_zscore)) AS max_zscore)"
    )
    file_stats = aggregate(
        enriched_df,
        _FILE_COLUMNS,
        "count(line_no) AS total_rows",
        *score_agg_exprs(),
        f"array({', '.join(sensor_stats_exprs)}) AS sensors",
    )
    metric_cols = file_stats.drop(*_FILE_COLUMNS, "sensors").columns
    return file_stats.selectExpr(
        *_FILE_COLUMNS,
        "if(error IS NULL, 'success', 'failed') AS outcome",
        *(f"if(error IS NULL, {column}, NULL) AS {column}" for column in metric_cols),
        "filter(sensors, s -> s.critical_count > 0) AS critical_sensors",
    )


def summarize_critical_sensors(summaries: DataFrame) -> DataFrame:
    """Return one row per file and critical sensor, with its critical count and maximum absolute z-score."""
    return summaries.selectExpr(
        "upload_id", "engine_id", "inline(critical_sensors)"
    ).selectExpr("upload_id", "sensor", "engine_id", "critical_count", "max_zscore")
