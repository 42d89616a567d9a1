"""Repartitioning that lets several downstream operations reuse one shuffle.

Spark does not shuffle again for a ``distinct``, an aggregation or a window whose keys include the existing
partition keys. These operations then share one task's memory, so the partition count scales with the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from crankwatch.settings import rows_per_task


def gather(
    df: DataFrame,
    keys: Sequence[str],
    *,
    in_ranges: bool = False,
    sized_on: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, averaging at most ``spark.crankwatch.rowsPerTask`` rows per partition.

    ``in_ranges`` selects range partitioning. ``sized_on`` is a DataFrame with a similar row count that is
    cheaper to count than ``df``.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        (df if sized_on is None else sized_on).count() / rows_per_task(spark)
    )
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(max(num_partitions, spark.sparkContext.defaultParallelism), *keys)
        if num_partitions > 1
        else repartition(*keys)
    )
