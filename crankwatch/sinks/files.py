"""Parquet and CSV readers and writers configured for lossless round trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from crankwatch.sources.folders import HadoopFolder

_OUTPUT_MARKER_DIR = "_crankwatch_outputs"

# Multiline CSV (quoted line breaks) is not splittable, so each file must be small enough for a single task.
_CSV_ROWS_PER_FILE = 1_000_000

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
    },
}
# For table-sized CSV output. The files are not splittable anyway, and Spark and most tools detect gzip by extension.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
READ_OPTIONS = {
    "parquet": {},
    # With a null sentinel that never occurs, an empty field is still null but a quoted "" stays an empty string.
    "csv": {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST", "nullValue": "\0"},
}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order and types of ``schema``. A missing column raises an error."""
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def create_reader(
    spark: SparkSession, schema: StructType | str, file_format: str = "parquet"
) -> DataFrameReader:
    """Create a reader for files written with ``create_writer``."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS[file_format])
    )


def create_writer(rows: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Create a writer. CSV output has a header and preserves microseconds, whitespace and non-ASCII characters."""
    return rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def register_output_folder(
    folder: HadoopFolder, layout: str = "output"
) -> HadoopFolder:
    """Create an ownership marker for ``folder`` and its ``layout`` before writing. Only marked folders are overwritten.

    The marker is stored alongside the folder so that it survives an overwrite. Raises ``FileExistsError`` if the
    folder is non-empty and has no marker for this layout.
    """
    parent, _, name = folder.path.rpartition("/")
    marker = HadoopFolder(
        folder.spark, f"{parent or '.'}/{_OUTPUT_MARKER_DIR}/{name}/{layout}"
    )
    if not marker.exists():
        if folder.names():
            raise FileExistsError(
                f"{folder.path} holds files that this job did not write; choose another output"
            )
        marker.make()
    return folder


def save_output(
    rows: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a job's output ``name`` under ``folder``, overwriting any previous run's output, and read it back."""
    path = register_output_folder(HadoopFolder(rows.sparkSession, folder) / name).path
    writer = (
        create_writer(rows, file_format)
        .options(**(options or {}))
        .partitionBy(*partition_by)
    )
    writer.save(path, mode="overwrite", partitionOverwriteMode="static")
    return (
        create_reader(rows.sparkSession, rows.schema, file_format)
        .load(path)
        .selectExpr(*rows.columns)
    )


def create_partitioned_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
    skip_rebalance: bool = False,
) -> DataFrameWriter:
    """Create a writer that rebalances rows so that a small partition gets one file and a large one spans many tasks.

    Set ``skip_rebalance`` to avoid the shuffle when the rows are already distributed this way.
    """
    if partition_by and not skip_rebalance:
        rows = rows.hint("rebalance", *partition_by)
    if partition_by or sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    return create_writer(rows, file_format).partitionBy(*partition_by)


def disable_key_dictionary_encoding(
    writer: DataFrameWriter, schema: StructType
) -> DataFrameWriter:
    """Disable Parquet dictionary encoding for ID (bigint) and timestamp columns.

    The dictionary would contain nearly every value and would have to be loaded to read any single page.
    """
    key_columns = (
        field.name
        for field in schema
        if field.dataType.simpleString() in ("bigint", "timestamp")
    )
    return writer.options(
        **{f"parquet.enable.dictionary#{name}": False for name in key_columns}
    )
