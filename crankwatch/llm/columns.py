"""Column helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from crankwatch.llm.batches import BATCH_BYTES, split_by_bytes, release_memory

Kernel = Callable[..., pa.Array]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is referenced repeatedly or inside lambdas."""
    return transform(F.array(value), body)[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, **defaults: Column
) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing existing columns with the same name.

    ``defaults`` provide fallbacks for null fields. They are evaluated against the input columns before replacement.
    """
    temp_name = "fields"
    while temp_name in map(str.lower, df.columns):
        temp_name += "_"
    struct_df = df.withColumn(temp_name, struct_col)
    columns = {
        name: col(temp_name)[name]
        for name in struct_df.schema[temp_name].dataType.names
    }
    columns |= {
        name: coalesce(columns[name], default) for name, default in defaults.items()
    }
    return struct_df.withColumns(columns).drop(temp_name)


def unwrap_input_columns(df: DataFrame) -> DataFrame:
    """Flatten the input columns from the ``row`` struct and append the new columns, replacing any of the same name."""
    new_cols = df.drop("row").columns
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in input_cols), *new_cols)


def map_texts(
    make_kernel: Callable[[], Kernel],
    return_type: pa.DataType,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Compute a column by applying a kernel to Arrow arrays, a few megabytes of text at a time.

    ``make_kernel`` runs once per task, so use it to load a vocabulary or model. If the session has no Arrow batch size
    configured, a small one is set, because batches use off-heap memory in both the JVM and the Python worker.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, str(2 * BATCH_BYTES))
    )

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            arrays = batch.flatten()
            for batch_slice in split_by_bytes(arrays[0]):
                yield kernel(*(array[batch_slice] for array in arrays))
        del kernel
        release_memory()

    inputs = struct(
        *(column.alias(f"input{i}") for i, column in enumerate((text, *extra_cols)))
    )
    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(compute, from_arrow_type(return_type)).asNondeterministic()(inputs)
