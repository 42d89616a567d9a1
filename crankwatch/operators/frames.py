"""DataFrame helpers for aggregating, windowing and reshaping with SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crankwatch.settings import SENSORS

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters. Uses Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply the SQL aggregate expressions. Keys may be aliased expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns, replacing any that have the same name."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on an expensive computed column, such as the health score, without predicate pushdown.

    Spark pushes a plain filter below the projections it depends on, inlining their expressions at every
    reference. That evaluates them repeatedly and generates a method too large for the JVM to compile.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS is_kept"
    ).drop("is_kept")


def over(
    partition_keys: Sequence[str], sort_keys: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    order_by = f"ORDER BY {', '.join(sort_keys)}" if sort_keys else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], sort_keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies limits of up to 1,000 before the shuffle, so each task sends at most that many rows per group.
    """
    return df.selectExpr("*", f"row_number() {over(keys, sort_keys)} AS place").where(
        f"place <= {limit}"
    )


def stack_expr(rows: Sequence[Sequence[str]], column_names: Iterable[str]) -> str:
    """Build a ``stack`` expression that unpivots one row into the given rows of expressions."""
    cells = ", ".join(cell for row in rows for cell in row)
    return f"stack({len(rows)}, {cells}) AS ({', '.join(column_names)})"


def get_sensor_columns(df: DataFrame) -> list[str]:
    """Return the sensor columns present in ``df``; some loggers do not record all six."""
    columns = set(df.columns)
    return [sensor for sensor in SENSORS if sensor in columns]


def expand_per_sensor(*templates: str, sensors: Iterable[str] = SENSORS) -> list[str]:
    """Expand the templates for each sensor, replacing ``<s>`` with the sensor name."""
    return [
        template.replace("<s>", sensor) for sensor in sensors for template in templates
    ]


def stack_sensors_expr(
    templates: Mapping[str, str], sensors: Iterable[str] = SENSORS
) -> str:
    """Build an expression that unpivots to one row per sensor, with ``sensor`` and a column per ``<s>`` template."""
    rows = [
        expand_per_sensor("'<s>'", *templates.values(), sensors=[sensor])
        for sensor in sensors
    ]
    return stack_expr(rows, ["sensor", *templates])
