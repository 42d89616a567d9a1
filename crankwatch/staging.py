"""Stage intermediate results as Parquet tables in the shared directory.

Unlike a checkpoint, a staged table is compressed and supports column pruning on later reads.
Like a checkpoint, it survives the loss of any executor.
"""

import itertools
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from crankwatch.session import new_work_dir
from crankwatch.sources.folders import HadoopFolder


class StagingArea:
    """A temporary directory for staged tables, removed when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = HadoopFolder(spark, new_work_dir(spark, "stage"))
        self._folder.make()
        self._folder.remove_at_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back in this staging area's Spark session."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a staged table that is kept until the application exits."""
    return StagingArea(rows.sparkSession).stage(rows)
