"""The date-partitioned data lake: ``<root>/<prefix>/year=YYYY/month=MM/day=DD/kind=<kind>/load=<name>``."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crankwatch.functions.clock import utc_date
from crankwatch.functions.text import string_literal
from crankwatch.operators.frames import create_empty_df
from crankwatch.sinks.catalog import CatalogTable
from crankwatch.sinks.files import (
    register_output_folder,
    conform_to_schema,
    create_partitioned_writer,
    create_reader,
)
from crankwatch.sources.folders import HadoopFolder

RAW_PREFIX = "engine-data"
PROCESSED_PREFIX = "processed"

_DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
_PARTITION_COLUMNS = (*_DATE_PARTITION_FORMATS, "kind", "load")
_DAY_PATH_EXPR = "concat('year=', year, '/month=', month, '/day=', day)"


def date_partition_exprs(ts_column: str) -> list[str]:
    """Return SQL expressions for the zero-padded UTC ``year``, ``month`` and ``day`` of ``ts_column``."""
    return [
        f"date_format({utc_date(ts_column)}, '{pattern}') AS {name}"
        for name, pattern in _DATE_PARTITION_FORMATS.items()
    ]


class LakeDataset:
    """A dataset in the lake, identified by ``kind``, with a declared schema.

    Each kind and load has its own partition directories, all at the same depth, so jobs can write to a shared root
    in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kind: str,
        schema: str,
        prefix: str = RAW_PREFIX,
        file_format: str = "csv",
    ):
        if not root:
            raise ValueError("the lake needs a root folder or bucket")
        self.spark = spark
        self.kind = kind
        self.prefix = prefix.strip("/")
        self.folder = HadoopFolder(spark, root) / self.prefix
        self.file_format = file_format
        self.schema = StructType.fromDDL(
            ", ".join([schema, *(f"{name} string" for name in _PARTITION_COLUMNS)])
        )

    def write(
        self, df: DataFrame, ts_column: str, load_expr: str, sort_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` partitioned by the date of ``ts_column`` and ``load_expr``, overwriting matching partitions."""
        output_df = df.selectExpr(
            "*",
            *date_partition_exprs(ts_column),
            f"{string_literal(self.kind)} AS kind",
            f"{load_expr} AS load",
        )
        writer = create_partitioned_writer(
            conform_to_schema(output_df, self.schema),
            _PARTITION_COLUMNS,
            self.file_format,
            sort_by,
        )
        writer.save(
            register_output_folder(self.folder, "lake").path,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def add(
        self, df: DataFrame, ts_column: str, key: str, sort_by: Sequence[str] = ()
    ) -> None:
        """Append rows as a new load, skipping those whose ``key`` already exists in the target date partitions.

        Existing files are not modified, and no other date partitions are listed.
        """
        if self.folder.names():
            days = (
                df.selectExpr(*date_partition_exprs(ts_column))
                .distinct()
                .selectExpr(_DAY_PATH_EXPR)
                .collect()
            )
            df = df.join(
                self.read(day for (day,) in days).select(key), key, "left_anti"
            )
        self.write(
            df,
            ts_column,
            string_literal(
                f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
            ),
            sort_by,
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """All rows of this kind, or those of ``days`` such as ``year=2026/month=03/day=01`` without listing others."""
        folders = (
            [self.folder]
            if days is None
            else [self.folder / f"{day}/kind={self.kind}" for day in days]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(self.spark, self.schema).drop("kind")
        reader = create_reader(self.spark, self.schema, self.file_format).option(
            "basePath", self.folder.path
        )
        return (
            reader.load(paths)
            .filter(f"kind = {string_literal(self.kind)}")
            .drop("kind")
        )

    def register(self, view_name: str) -> None:
        """Register the existing loads as a temporary view, backed by a catalog table with a partition for each.

        Registration reads only directory names, and queries list files only for the dates they select.
        """
        table = CatalogTable(
            self.folder, self.schema, _PARTITION_COLUMNS, self.file_format, self.kind
        )
        partitions = self.folder.partition_paths(
            [*_DATE_PARTITION_FORMATS, f"kind={self.kind}", "load"]
        )
        table.hold(partitions).drop("kind").createOrReplaceTempView(view_name)

    def day_folder(self) -> str:
        """Return a SQL expression for a row's ``year``/``month``/``day`` partition path, relative to the lake root."""
        return f"concat({string_literal(self.prefix)}, '/', {_DAY_PATH_EXPR})"
