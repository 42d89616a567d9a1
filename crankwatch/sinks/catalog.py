"""Register partitioned directories as tables in the session catalog (metastore or in-memory).

Reading by path lists the entire directory before any filter applies. The catalog tracks partitions, so it can
prune them first, and a query lists only the files in the partitions it needs.
"""

import hashlib
from collections.abc import Iterable, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crankwatch.functions.text import string_literal
from crankwatch.sinks.files import READ_OPTIONS
from crankwatch.sources.folders import HadoopFolder

_PARTITIONS_PER_STATEMENT = 500


class CatalogTable:
    """An external table over ``folder``. Altering or dropping it never modifies the data files.

    The table name is a hash of its definition and ``label``, so later sessions can reuse it from a persistent catalog.
    """

    def __init__(
        self,
        folder: HadoopFolder,
        schema: StructType,
        partition_by: Sequence[str],
        file_format: str,
        label: str,
    ):
        self.spark = folder.spark
        options = ", ".join(
            f"{string_literal(name)} = {string_literal(value)}"
            for name, value in READ_OPTIONS[file_format].items()
        )
        definition = (
            f"({schema.toDDL()}) USING {file_format} {f'OPTIONS ({options})' if options else ''} "
            f"PARTITIONED BY ({', '.join(f'`{column}`' for column in partition_by)}) "
            f"LOCATION {string_literal(unquote(folder.uri))}"
        )
        self.name = f"crankwatch_{hashlib.sha256(f'{label} {definition}'.encode()).hexdigest()[:20]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def hold(self, partitions: Iterable[str]) -> DataFrame:
        """Add and drop partitions to match the given paths, such as ``year=2026/month=03``, and return the table."""
        target_partitions = set(partitions)
        existing_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for operation, separator, paths in (
            ("ADD IF NOT EXISTS", " ", target_partitions - existing_partitions),
            ("DROP", ", ", existing_partitions - target_partitions),
        ):
            for batch in batched(sorted(paths), _PARTITIONS_PER_STATEMENT):
                self.spark.sql(
                    f"ALTER TABLE {self.name} {operation} {separator.join(map(_partition_clause, batch))}"
                )
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


def _partition_clause(path: str) -> str:
    partition_spec = (segment.split("=", 1) for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'`{column}` = {string_literal(unquote(value))}' for column, value in partition_spec)})"
