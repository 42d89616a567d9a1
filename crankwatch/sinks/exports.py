"""Exports that are replaced atomically, so consumers can keep reading while a new version is written."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.sinks.files import GZIP_OPTIONS
from crankwatch.sinks.record import JsonStateStore
from crankwatch.sinks.table import LOCATIONS, PartitionedTable
from crankwatch.sources.folders import HadoopFolder


def save_export(df: DataFrame, folder: str, name: str) -> None:
    """Write export ``name`` to ``folder`` as gzipped CSV. The previous version stays current until this one commits."""
    schema = df.schema.toNullable().toDDL()
    table = PartitionedTable(
        df.sparkSession,
        f"{folder}/{name}",
        schema,
        "csv",
        by_period=False,
        write_options=GZIP_OPTIONS,
    )
    table.rewrite(table.partitions(), lambda existing_df: df, schema=schema)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the last committed export with its saved schema, even during a rewrite or after an interrupted one."""
    schema = JsonStateStore(HadoopFolder(spark, path) / LOCATIONS).read().get("schema")
    if schema is None:
        raise FileNotFoundError(f"no export has been completed in {path}")
    return PartitionedTable(spark, path, schema, "csv", by_period=False).read()
