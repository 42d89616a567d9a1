"""Shared components for streaming jobs: query lifecycle, deduplication and incremental aggregation."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crankwatch.functions.clock import utc_date
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.session import cached
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, Specs
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.folders import HadoopFolder

# Duplicates match in every column, so they always land in the same day partition.
ROW_DAY_EXPR = utc_date("coalesce(ts, received_at)")

# The columns that AppendOnlyTable needs to deduplicate readings.
DELIVERY_COLUMNS = (
    "reading_id",
    "engine_id",
    "ts",
    "received_at",
    f"{ROW_DAY_EXPR} AS day",
)
_DELIVERY_FIELDS = (
    "reading_id bigint, engine_id string, received_at timestamp, day date"
)

_POLL_SECONDS = 0.5
_CHECKPOINT_DIR = "checkpoint"
_OWNER_MARKER = "_stream"


def has_started(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` contains a checkpoint from an earlier streaming run."""
    return (HadoopFolder(spark, output) / _CHECKPOINT_DIR).exists()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``output`` and resume from there."""

    def __init__(self, spark: SparkSession, output: str, specs: Specs = DEFAULT_SPECS):
        if not output:
            raise ValueError("an output folder is required")
        self.spark = spark
        self.output = output
        self.specs = specs
        self.checkpoint = HadoopFolder(spark, output) / _CHECKPOINT_DIR

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``, or with ``availableNow`` by default."""
        self._claim_output()
        writer = self.prepare(stream).writeStream.foreachBatch(self.process)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.checkpoint.path).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def run(self, stream: DataFrame, every: str = "") -> DataFrame:
        """Run ``catch_up`` or, given a trigger interval such as ``'10 seconds'``, run until stopped or interrupted."""
        if not every:
            return self.catch_up(stream)
        query = self.start(stream, every)
        try:
            with suppress(KeyboardInterrupt):
                # Poll, because KeyboardInterrupt cannot cleanly interrupt a blocking JVM call.
                while query.isActive:
                    time.sleep(_POLL_SECONDS)
                query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _claim_output(self) -> None:
        """Mark the output folder as owned by this job, or validate its existing owner and checkpoint.

        The tables depend on the batch IDs of one checkpoint; using another would silently corrupt them.
        """
        folder = HadoopFolder(self.spark, self.output)
        job_name = type(self).__name__
        owners = (folder / _OWNER_MARKER).names()
        if not owners:
            self.checkpoint.make()
            (folder / _OWNER_MARKER / job_name).make()
        elif owners != [job_name]:
            raise FileExistsError(
                f"{self.output} belongs to the stream {owners[0]}; give {job_name} its own output"
            )
        elif not self.checkpoint.exists():
            raise FileNotFoundError(
                f"the checkpoint in {self.output} is gone; start again with a new output"
            )


class AppendOnlyTable:
    """A table with idempotent appends: each micro-batch is written exactly once, even if it is replayed.

    ``schema`` must start with the source row's ID, end with its day, and include ``engine_id``. Rows that are
    deduplicated against the table need those three columns, the ``found_by`` timestamp and ``ts``. Rows with the
    same ID are assumed to be exact duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = _DELIVERY_FIELDS,
        found_by: str = "received_at",
    ):
        self.table = PartitionedTable(
            spark,
            path,
            f"batch_id bigint, {schema}",
            shard_by=ENGINE_KEYS,
            found_by=found_by,
        )
        self.id_column = self.table.columns[1]

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``df`` and drop rows whose ID was stored by an earlier batch.

        Duplicates share their timestamps, so only IDs stored with the timestamps in ``df`` are read. The stored IDs
        are not shuffled unless the batch is large.
        """
        deduplicated = deduplicate_with_locality(df, order=["ts", self.id_column])
        if not self.table.periods():
            return deduplicated
        join_keys = [self.id_column]
        seen_ids = (
            self.table.read_around(df)
            .filter(f"batch_id < {batch_id}")
            .select(*join_keys)
        )
        if seen_ids.isEmpty():
            return deduplicated
        duplicate_ids = (
            Lookup(df.select(*join_keys).distinct(), join_keys)
            .join(seen_ids, "left_semi")
            .distinct()
        )
        return Lookup(duplicate_ids, join_keys).join(deduplicated, "left_anti")

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.table.append(df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    @contextmanager
    def first_deliveries(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the unseen rows of ``df``, and record them as seen once the ``with`` block succeeds."""
        with cached(self.unseen(df, batch_id)) as new_rows:
            yield new_rows
            self.append(new_rows, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def merge_batch_aggregates(
    table: PartitionedTable,
    delta: DataFrame,
    batch_id: int,
    merge_exprs: Mapping[str, str],
) -> None:
    """Merge one micro-batch's partial aggregates into an aggregate table that has a ``batch_id`` column.

    ``merge_exprs`` maps each aggregate column to SQL over the structs ``old`` and ``new``; the other columns of
    ``delta`` are the merge key. Rows that already have this batch's ID are left unchanged, so replays are idempotent.
    """
    keys = [column for column in delta.columns if column not in merge_exprs]
    agg_columns = ", ".join(merge_exprs)
    merged_struct = f"struct({', '.join(f'{expr} AS {name}' for name, expr in merge_exprs.items())}, new.batch_id)"
    updates = delta.selectExpr(
        *keys, f"struct({agg_columns}, {batch_id}L AS batch_id) AS new"
    )

    def apply_updates(existing: DataFrame) -> DataFrame:
        return (
            updates.join(
                existing.selectExpr(*keys, f"struct({agg_columns}, batch_id) AS old"),
                keys,
                "full",
            )
            .selectExpr(
                *keys,
                f"if(old.batch_id < new.batch_id, {merged_struct}, coalesce(old, new)) AS total",
            )
            .selectExpr(*keys, "total.*")
        )

    table.merge(delta, apply_updates)


def sums(columns: Sequence[str]) -> dict[str, str]:
    """Return merge expressions for additive aggregates."""
    return {column: f"old.{column} + new.{column}" for column in columns}
