"""Schemas and readers for the fleet's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crankwatch.functions.numeric import finite_or_null
from crankwatch.operators.frames import (
    expand_per_sensor,
    get_sensor_columns,
    with_columns,
)
from crankwatch.settings import SENSORS, SensorSpec, Specs
from crankwatch.sources.folders import HadoopFolder

SENSOR_FIELDS = ", ".join(expand_per_sensor("<s> double"))

SCHEMAS = {
    "engine_readings": (
        f"reading_id bigint, engine_id string, run_id bigint, ts timestamp, {SENSOR_FIELDS}, "
        "fault_injected boolean, received_at timestamp"
    ),
    "upload_files": (
        "upload_id bigint, engine_id string, bucket_name string, object_key string, uploaded_at timestamp, "
        "file_text string"
    ),
    "upload_events": "event_id bigint, received_at timestamp, payload string",
    "stored_objects": "object_key string, bucket_name string, size_bytes bigint, last_modified timestamp",
    "metric_points": (
        "point_id bigint, metric_name string, dimensions array<struct<dim_name: string, dim_value: string>>, "
        "metric_value double, unit string, ts timestamp, received_at timestamp"
    ),
    "engine_logbook": (
        f"entry_id bigint, engine_id string, logged_at timestamp, hour_meter bigint, {SENSOR_FIELDS}, "
        "fault_count bigint"
    ),
    "overhauls": "overhaul_id bigint, engine_id string, overhauled_at timestamp, hour_meter bigint, reason string",
    "sensor_specs": (
        "sensor string, unit string, report_order int, score_order int, weight double, optimal_low double, "
        "optimal_high double, normal_low double, normal_high double, static_mean double, static_std double"
    ),
}
SCORED_FIELDS = (
    f"{SCHEMAS['engine_readings']}, health_score double, health_status string"
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, ingesting new files regardless of their modification time.

    By default a micro-batch includes all new files, so neither file count nor modification times can reorder its
    rows. ``files_per_batch`` splits a backlog into batches, oldest file first; use it only when order does not matter
    or when modification times match the rows' arrival order.
    """
    path = HadoopFolder(spark, table_path(data_dir, table)).require().path
    # The file source rejects a single-file path, but accepts a glob pattern that matches one file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    # By default Spark silently skips files over a week older than the newest one, which can drop backlog files.
    reader = spark.readStream.option("maxFileAge", "100000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(SCHEMAS[table]).parquet(pattern)


def clean_sensors(readings_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite sensor values with null, as all downstream analyses expect."""
    return with_columns(
        readings_df,
        {sensor: finite_or_null(sensor) for sensor in get_sensor_columns(readings_df)},
    )


def filter_timestamped(readings_df: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp, which cannot be ordered in an engine's history."""
    return readings_df.filter("ts IS NOT NULL")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all engine readings and clean their sensor values."""
    return clean_sensors(read_table(spark, data_dir, "engine_readings"))


def stream_readings(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream engine readings and clean their sensor values."""
    return clean_sensors(
        stream_table(spark, data_dir, "engine_readings", files_per_batch)
    )


def read_specs(spark: SparkSession, data_dir: str) -> Specs:
    """Load the ``sensor_specs`` table, which must contain exactly one row per sensor."""
    rows = read_table(spark, data_dir, "sensor_specs").take(len(SENSORS) + 1)
    if sorted(row.sensor for row in rows) != sorted(SENSORS):
        raise ValueError(
            f"sensor_specs must hold exactly one row for each of {', '.join(SENSORS)}"
        )
    specs = {row.sensor: SensorSpec(**row.asDict()) for row in rows}
    return {sensor: specs[sensor] for sensor in SENSORS}


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column of ``table``, with its declared type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"not a valid {table} table: {'; '.join(errors)}")
