"""Hilbert curve sharding, which enables data skipping for filters on any of several dimensions.

Each dimension is binned into quantile buckets. Rows are sorted by the Hilbert index of their grid cell, which
preserves locality in every dimension, and the sorted rows are split into contiguous shards.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    spark_partition_id,
    struct,
)

from crankwatch.operators.frames import (
    CUMULATIVE_FRAME,
    aggregate,
    over,
    create_local_df,
)
from crankwatch.operators.lookup import Lookup
from crankwatch.session import run_concurrently
from crankwatch.staging import StagingArea, stage

# Row weight expression for each balancing strategy (``law``).
_BALANCE_WEIGHT_EXPRS = {"bytes": "size", "rows": "1L"}
_ROW_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    *,
    law: str = "bytes",
    bits: int = 6,
    group_copies: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and zero-based ``slot``.

    ``size`` is the text length in UTF-8 bytes plus 8. ``law`` selects the balancing strategy: with ``bytes``, each
    shard is within one document's size of the mean; with ``rows``, row counts differ by at most one. Rows in a cell
    are ordered by checksum, which keeps duplicate texts adjacent, then by key. A cell can span tasks and shards,
    so large cells do not cause skew.

    With ``group_copies``, duplicate texts move to the cell of the duplicate with the smallest key. They are then
    contiguous and can only be split by a shard boundary. Groups drawn from several cells would widen every shard's
    min/max ranges, so they are placed after all other rows, in a second pass over the curve.

    Null texts have zero bytes and checksum 0, null dimensions go in the lowest bucket, and null keys sort first.
    Duplicate rows each get a slot, empty input returns no rows, and other columns are ignored. Text is never shuffled.
    """
    if (
        law not in _BALANCE_WEIGHT_EXPRS
        or n_shards < 1
        or not 1 <= bits <= 10
        or not 1 <= bits * len(dimensions) <= 62
    ):
        raise ValueError(
            f"need a law among {list(_BALANCE_WEIGHT_EXPRS)}, a shard, 1 to 10 bits and a curve of at most 62 bits"
        )
    text_bytes = coalesce(col(text), lit("")).cast("binary")
    axes = [f"axis{i}" for i in range(len(dimensions))]
    metadata_df = docs.select(
        col(key).alias("key"),
        (octet_length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        monotonically_increasing_id().alias("row_no"),
        *(col(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)),
    )
    with StagingArea(docs.sparkSession) as scratch:
        metadata_df = scratch.stage(metadata_df)
        buckets = run_concurrently(
            docs.sparkSession,
            *(
                partial(_quantile_bucket, metadata_df, axis, bits, scratch)
                for axis in axes
            ),
        )
        indexed_df = metadata_df.withColumn(
            "curve_index", _build_hilbert_index_column(buckets, bits)
        ).drop(*axes)
        if group_copies:
            indexed_df = _colocate_duplicates(
                scratch.stage(indexed_df), 2 ** (bits * len(axes)), scratch
            )
        ordered = _add_global_offsets(
            indexed_df,
            ["curve_index", "text_crc32", "size", "key", "row_no"],
            _BALANCE_WEIGHT_EXPRS[law],
            stage,
        )

    midpoint_x2 = (
        f"cast(2 * weight_before + {_BALANCE_WEIGHT_EXPRS[law]} AS decimal(27))"
    )
    sharded_df = ordered.rows.selectExpr(
        "*",
        f"int({midpoint_x2} * {n_shards} div {2 * max(ordered.weight, 1)}) AS shard",
    )
    shard_offsets_df = aggregate(sharded_df, ["shard"], "min(rows_before) AS first_row")
    return sharded_df.join(shard_offsets_df.hint("broadcast"), "shard").select(
        col("key").alias(key),
        "size",
        "text_crc32",
        "curve_index",
        "shard",
        expr("rows_before - first_row AS slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    *,
    key: str = "doc_id",
    **shard_options,
) -> DataFrame:
    """Write one Parquet file per shard and a manifest to the new directory ``path``, and return the manifest.

    The manifest holds each shard's row count and the min and max of every dimension. Rows with the same key are all
    written to the lowest shard and slot assigned to that key. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    assigned_df = assign_shards(docs, n_shards, dimensions, key=key, **shard_options)
    slots_df = (
        assigned_df.groupBy(key)
        .agg(F.min(struct("shard", "slot")).alias("place"))
        .select(key, "place.*")
    )
    sharded_df = (
        docs.drop("shard", "slot")
        .join(slots_df, docs[key].eqNullSafe(slots_df[key]))
        .drop(slots_df[key])
    )
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{path}/rows")
    sharded_df.limit(0).write.parquet(f"{path}/schema")

    bounds = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    by_shard = _read_stored_rows(docs.sparkSession, path).groupBy("shard")
    by_shard.agg(
        count("*").alias("n_rows"), struct(*bounds).alias("ranges")
    ).write.parquet(f"{path}/manifest")
    return docs.sparkSession.read.parquet(f"{path}/manifest")


def find_matching_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the shards whose min/max statistics in the manifest overlap the given inclusive dimension ranges."""
    manifest_df = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in ranges.items():
        bounds = col("ranges")[name]
        manifest_df = manifest_df.filter(
            (bounds["low"] <= high) & (bounds["high"] >= low)
        )
    return sorted(row.shard for row in manifest_df.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within the given inclusive ranges, using partition pruning to skip non-matching shards."""
    df = _read_stored_rows(spark, path).filter(
        col("shard").isin(find_matching_shards(spark, path, ranges))
    )
    for name, (low, high) in ranges.items():
        df = df.filter(col(name).between(low, high))
    return df


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid point (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for bit in reversed(range(1, bits)):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
            axis ^= swap_mask

    index, parity = np.zeros_like(axes[0]), 0
    for bit in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ ((axis >> bit) & 1)
            index = index << 1 | parity
    return index


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )


def _colocate_duplicates(
    rows: DataFrame, n_cells: int, scratch: StagingArea
) -> DataFrame:
    """Give rows with the same size and checksum the curve index of the row with the smallest key.

    Groups that span several cells are offset by ``n_cells``. A checksum collision only affects row placement.
    """
    content_keys = ["size", "text_crc32"]
    index_expr = f"min(struct(key, curve_index)).curve_index + if(min(curve_index) = max(curve_index), 0, {n_cells}L)"
    groups_df = aggregate(
        rows, content_keys, "count(*) AS n", f"{index_expr} AS first_index"
    )
    joined_df = Lookup(
        scratch.stage(groups_df.filter("n > 1").drop("n")), content_keys
    ).join(rows, "left")
    return joined_df.withColumn(
        "curve_index", coalesce("first_index", "curve_index")
    ).select(*rows.columns)


@dataclass(frozen=True)
class _OrderedRows:
    rows: DataFrame
    weight: int


def _add_global_offsets(
    rows: DataFrame,
    order_by: Sequence[str],
    weight: str,
    stage_fn: Callable[[DataFrame], DataFrame],
) -> _OrderedRows:
    """Add the running totals ``rows_before`` and ``weight_before`` in global order, without a single-partition sort.

    The rows are range-partitioned and staged. Only one row of totals per shuffle partition is collected to the driver.
    """
    partitioned_df = stage_fn(
        rows.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals = sorted(
        aggregate(partitioned_df, ["range_no"], "count(*)", f"sum({weight})").collect()
    )
    partition_ids, counts, weights = zip(*totals) if totals else ((), (), ())
    offsets = zip(
        partition_ids, accumulate(counts, initial=0), accumulate(weights, initial=0)
    )
    offsets = create_local_df(
        rows.sparkSession,
        offsets,
        "range_no int, first_row_no bigint, first_weight bigint",
    )
    numbered_df = partitioned_df.join(offsets.hint("broadcast"), "range_no").selectExpr(
        *rows.columns,
        f"first_row_no + row_number() {over(['range_no'], order_by)} - 1 AS rows_before",
        f"first_weight + sum({weight}) {over(['range_no'], order_by, CUMULATIVE_FRAME)} - {weight} AS weight_before",
    )
    return _OrderedRows(numbered_df, sum(weights))


def _quantile_bucket(
    rows: DataFrame, axis: str, bits: int, scratch: StagingArea
) -> Column:
    """Return the quantile bucket: the fraction of non-null rows with a lower ``axis``, in units of ``2 ** -bits``."""
    counts_df = aggregate(rows.filter(f"{axis} IS NOT NULL"), [axis], "count(*) AS n")
    ordered = _add_global_offsets(counts_df, [axis], "n", scratch.stage)
    bucketed_df = ordered.rows.selectExpr(
        axis, f"weight_before * {2**bits} div {max(ordered.weight, 1)} AS level"
    )
    buckets = sorted(
        aggregate(bucketed_df, ["level"], f"min({axis}) AS lowest").collect()
    )
    lower_bounds = array(*(lit(bucket.lowest) for bucket in buckets)).cast(
        f"array<{dict(rows.dtypes)[axis]}>"
    )
    bucket_index = size(F.filter(lower_bounds, lambda bound: bound <= col(axis)))
    return get(lit([0, *(bucket.level for bucket in buckets)]), bucket_index)


def _build_hilbert_index_column(buckets: Sequence[Column], bits: int) -> Column:
    def compute_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([axis.to_numpy() for axis in cells.flatten()], bits)
        )

    return arrow_udf(compute_index, "long")(struct(*buckets))
