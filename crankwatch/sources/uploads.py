"""Parse uploaded CSV files using each file's own header.

Loggers send different columns in different orders, and Spark's CSV reader cannot handle a schema that varies
per file. Each upload is a single row of text, so it is parsed in place with array functions: validating a
whole file and exploding it into lines require no shuffle.
"""

from pyspark.sql import DataFrame

from crankwatch.functions.text import (
    all_numeric,
    parse_label,
    parse_timestamp,
    string_literal,
)
from crankwatch.settings import SENSORS

KNOWN_COLUMNS = ("timestamp", *SENSORS, "fault_injected")
IS_CSV = "endswith(object_key, '.csv')"

_FILE_LINES_EXPR = r"split(replace(file_text, '\r\n', '\n'), '\n')"


def engine_id_from_key(key: str, default: str) -> str:
    """Return SQL that extracts the engine ID from a key's ``engine_id=<name>`` path segment, or else ``default``."""
    return f"coalesce(nullif(regexp_extract({key}, '(?:^|/)engine_id=([^/]+)/', 1), ''), {string_literal(default)})"


def header_layout_exprs() -> list[str]:
    """Return SQL for ``header_size`` and ``<column>_at``, each known column's index in ``header`` (-1 if absent)."""
    index_exprs = (
        f"coalesce(int(array_position(header, '{name}')), 0) - 1 AS {name}_at"
        for name in KNOWN_COLUMNS
    )
    return ["size(header) AS header_size", *index_exprs]


def split_files(uploads: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header`` (null for a blank file) and ``lines``, an array of cell arrays.

    Also adds the columns from ``header_layout_exprs``.
    """
    return (
        uploads.selectExpr(
            "* EXCEPT (file_text)", f"array_remove({_FILE_LINES_EXPR}, '') AS texts"
        )
        .selectExpr(
            "* EXCEPT (texts)",
            "split(get(texts, 0), ',') AS header",
            "transform(slice(texts, 2, size(texts)), text -> split(text, ',')) AS lines",
        )
        .selectExpr("*", *header_layout_exprs())
    )


def has_column(column: str) -> str:
    """Return a SQL predicate for whether a split file's header contains ``column``."""
    return f"{column}_at >= 0"


def cell(column: str) -> str:
    """Return SQL for the raw value of ``column`` in ``cells``, or null if it is missing, empty or NaN."""
    value_expr = f"get(cells, {column}_at)"
    return f"if({value_expr} IN ('', 'NaN'), NULL, {value_expr})"


def line_error_expr() -> str:
    """Return SQL for the parse error of the line in ``cells``: ``'surplus_cells'``, ``'bad_number'`` or null."""
    is_numeric = all_numeric(f"get(cells, {sensor}_at)" for sensor in SENSORS)
    return f"CASE WHEN size(cells) > header_size THEN 'surplus_cells' WHEN NOT {is_numeric} THEN 'bad_number' END"


def line_value_exprs() -> list[str]:
    """Return SQL that parses the six sensor values and the fault label from ``cells`` into typed columns."""
    sensor_exprs = [
        f"try_cast({cell(sensor)} AS double) AS {sensor}" for sensor in SENSORS
    ]
    return [*sensor_exprs, f"{parse_label(cell('fault_injected'))} AS fault_injected"]


def validate_files(uploads: DataFrame) -> DataFrame:
    """Apply ``split_files`` and add ``error``: the reason the whole file is rejected, or null if it is valid."""
    line_errors = f"transform(lines, (cells, i) -> concat({line_error_expr()}, ' in data line ', i + 1))"
    error = f"if(header IS NULL, coalesce({_read_error_expr(uploads)}, 'blank file'), get(array_compact({line_errors}), 0))"
    return split_files(uploads).selectExpr("*", f"{error} AS error")


def diagnose_files(uploads: DataFrame) -> DataFrame:
    """Replace ``file_text`` with each file's failure reason and location. All three columns are null for valid files.

    ``reason`` is ``blank``, or the error in the first invalid data line. ``bad_line_no`` is that line's number in the
    file, counting the header and empty lines, and ``bad_sensor`` is its leftmost sensor with a non-numeric value.
    """
    line_numbers = f"array_compact(transform({_FILE_LINES_EXPR}, (text, i) -> if(text = '', NULL, i + 1L))) AS places"
    first_bad = f"int(array_position(transform(lines, cells -> {line_error_expr()} IS NOT NULL), true)) AS first_bad"
    bad_indexes = (
        f"if({all_numeric([f'get(cells, {sensor}_at)'])}, NULL, {sensor}_at)"
        for sensor in SENSORS
    )
    return (
        split_files(uploads.selectExpr("*", line_numbers))
        .selectExpr("*", first_bad)
        .selectExpr("*", "get(lines, first_bad - 1) AS cells")
        .selectExpr(
            "*",
            f"if(header IS NULL, coalesce({_read_error_expr(uploads)}, 'blank'), {line_error_expr()}) AS reason",
        )
        .selectExpr(
            *uploads.drop("file_text").columns,
            "reason",
            "if(first_bad > 0, get(places, first_bad), NULL) AS bad_line_no",
            f"if(reason = 'bad_number', get(header, least({', '.join(bad_indexes)})), NULL) AS bad_sensor",
        )
    )


def _read_error_expr(uploads: DataFrame) -> str:
    """Return ``read_error`` if present, else SQL NULL. Unreadable files in a watched folder have it instead of text."""
    return "read_error" if "read_error" in uploads.columns else "NULL"


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Explode the uploads into data lines and parse them with ``parse_cells``."""
    lines = split_files(uploads).selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_index, cells)"
    )
    id_exprs = "line_index + 1L AS line_no", "monotonically_increasing_id() AS line_id"
    return parse_cells(lines.filter("cells IS NOT NULL").selectExpr("*", *id_exprs))


def parse_cells(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed reading, setting ``reason`` and ``line_text`` for invalid lines.

    ``line_id`` increases monotonically within a file, and is unique once the result is materialized.
    """
    return (
        lines.selectExpr("*", f"{parse_timestamp('get(cells, timestamp_at)')} AS ts")
        .selectExpr(
            "upload_id",
            "engine_id",
            "object_key",
            "uploaded_at",
            "line_no",
            "line_id",
            "ts",
            *line_value_exprs(),
            *(f"{sensor}_at" for sensor in SENSORS),
            f"coalesce({line_error_expr()}, if(ts IS NULL, 'bad_time', NULL)) AS reason",
            "cells",
        )
        .selectExpr(
            "* EXCEPT (cells)",
            "if(reason IS NULL, NULL, array_join(cells, ',')) AS line_text",
        )
    )


def to_readings(lines: DataFrame) -> DataFrame:
    """Map ``parse_lines`` output, including ``line_id``, to the ``engine_readings`` schema. Each file is one run."""
    return lines.selectExpr(
        "line_id AS reading_id",
        "engine_id",
        "upload_id AS run_id",
        "ts",
        *SENSORS,
        "fault_injected",
        "uploaded_at AS received_at",
    )


def build_quality_report(uploads: DataFrame) -> DataFrame:
    """Report each upload's missing sensors, line counts by error type, and whether valid lines are in time order."""
    line_check = f"struct({line_error_expr()} AS damage, {parse_timestamp('get(cells, timestamp_at)')} AS ts)"
    missing = ", ".join(
        f"if({has_column(sensor)}, NULL, '{sensor}')" for sensor in sorted(SENSORS)
    )
    return (
        split_files(uploads)
        .selectExpr("*", f"transform(lines, cells -> {line_check}) AS verdicts")
        .selectExpr(
            "*",
            "filter(verdicts, v -> v.damage IS NULL AND v.ts IS NOT NULL).ts AS good_times",
        )
        .selectExpr(
            "upload_id",
            f"concat_ws(',', {missing}) AS missing_sensors",
            "bigint(size(verdicts)) AS data_lines",
            "bigint(size(filter(verdicts, v -> v.damage = 'surplus_cells'))) AS surplus_lines",
            "bigint(size(filter(verdicts, v -> v.damage = 'bad_number'))) AS bad_number_lines",
            "bigint(size(filter(verdicts, v -> v.damage IS NULL AND v.ts IS NULL))) AS bad_time_lines",
            "bigint(size(good_times)) AS good_lines",
            "good_times = sort_array(good_times) AS in_time_order",
        )
    )
