"""Size-aware joins to per-engine or per-run lookup tables, which grow with the fleet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from crankwatch.operators.frames import aggregate
from crankwatch.session import materialize
from crankwatch.settings import get_broadcast_threshold_bytes, rows_per_task

_ROW_OVERHEAD_BYTES = 48


def row_bytes_expr(schema: StructType) -> str:
    """Build an expression that estimates the in-memory size of a broadcast row with this schema, in bytes."""
    return " + ".join([str(_ROW_OVERHEAD_BYTES), *map(_field_bytes_expr, schema)])


def _field_bytes_expr(field: StructField, parent: str = "") -> str:
    column = f"{parent}`{field.name}`"
    if isinstance(field.dataType, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _field_bytes_expr(nested_field, f"{column}.")
                    for nested_field in field.dataType
                ),
            ]
        )
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({column}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    raise TypeError(f"cannot measure the nested lookup column {field.name}")


class Lookup:
    """A materialized lookup table whose estimated size determines the join strategy.

    A table within ``spark.crankwatch.broadcastBytes`` is broadcast to avoid shuffling the large side.
    Larger tables use a sort-merge join, and adaptive query execution splits skewed partitions.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        self.size_bytes: int = self.table.selectExpr(
            f"coalesce(sum({row_bytes_expr(table.schema)}), 0)"
        ).first()[0]

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold_bytes(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on its keys."""
        return df.join(
            self.table.hint("broadcast" if self.is_broadcast else "merge"),
            self.keys,
            how,
        )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and oversized groups (``None`` if there are none)."""
    group_sizes_df = aggregate(df, keys, "count(*) AS size")
    hot_keys = Lookup(
        group_sizes_df.filter(f"size > {rows_per_task(df.sparkSession)}").select(*keys),
        keys,
    )
    if hot_keys.is_empty:
        return df, None
    return hot_keys.join(df, "left_anti"), hot_keys.join(df, "left_semi")
