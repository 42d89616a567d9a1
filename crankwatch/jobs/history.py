"""Merge late-arriving, duplicate and corrected readings into history tables."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.functions.clock import utc_date
from crankwatch.operators.frames import aggregate, over
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.slices import find_split_points
from crankwatch.settings import ENGINE_KEYS
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.tables import SCHEMAS, SCORED_FIELDS, filter_timestamped

_READING_DATE = f"{utc_date('ts')} AS reading_date"
_DEDUP_KEY = ("engine_id", "ts")
_LATEST_READING_AGG = "max(struct(received_at, reading_id))"
_VERSION_EXPRS = (
    "coalesce(rivals, 1) AS versions",
    "coalesce(reading_id = winner, true) AS is_current",
)


class ScoredHistory:
    """Deduplicated scored readings, partitioned by reading date."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = PartitionedTable(
            spark,
            f"{output}/scored_readings",
            f"{SCORED_FIELDS}, reading_date date",
            shard_by=ENGINE_KEYS,
        )

    def load(self, scored: DataFrame) -> None:
        """Insert readings that are not already stored, rewriting only the shards for the affected dates."""
        incoming = (
            filter_timestamped(scored)
            .selectExpr("*", _READING_DATE)
            .selectExpr(*self.table.columns)
        )
        self.table.merge(
            incoming, lambda existing: _union_new_readings(existing, incoming)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentReadings:
    """Tracks the current reading per engine and timestamp: the latest received, with ties broken by highest ID.

    Superseded readings are retained with ``is_current`` false. This provides an audit trail and distinguishes
    redelivered readings from new corrections, making loads idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{SCHEMAS['engine_readings']}, versions bigint, is_current boolean, reading_date date"
        self.table = PartitionedTable(
            spark, f"{output}/current_readings", schema, shard_by=ENGINE_KEYS
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert new and corrected readings, rewriting only the shards for the affected dates."""
        columns = [
            name
            for name in self.table.columns
            if name not in ("versions", "is_current")
        ]
        incoming = (
            filter_timestamped(readings)
            .selectExpr("*", _READING_DATE)
            .selectExpr(*columns)
        )
        self.table.merge(
            incoming,
            lambda existing: self._merged(existing.selectExpr(*columns), incoming),
            is_gathered=True,
        )

    def read(self) -> DataFrame:
        """Return the current readings, with the number of ``versions`` for each engine and timestamp."""
        return self.table.read().filter("is_current").drop("is_current")

    def _merged(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge both inputs. Deduplication, flagging current versions and repartitioning for the write share one shuffle."""
        combined = existing.selectExpr("*", "false AS is_new").unionByName(
            incoming.selectExpr("*", "true AS is_new")
        )
        if find_split_points(combined, _DEDUP_KEY, ["reading_id"]) is not None:
            # A skewed key (e.g. from a stopped clock) is too large for one task, so count its versions across tasks.
            return self.table.gather(
                _mark_current(existing, incoming),
                [*_DEDUP_KEY, "reading_id"],
                sized_on=combined,
            )
        window_keys = [*self.table.partition_by, *_DEDUP_KEY]
        is_duplicate = f"lag(reading_id) {over(window_keys, ['reading_id', 'is_new', 'received_at DESC'])} = reading_id"
        return (
            self.table.gather(combined, _DEDUP_KEY)
            .selectExpr("*", f"{is_duplicate} AS is_copy")
            .filter("is_copy IS NOT TRUE")
            .selectExpr(
                "*",
                f"if(engine_id IS NULL, NULL, count(*) {over(window_keys)}) AS rivals",
                f"if(engine_id IS NULL, NULL, {_LATEST_READING_AGG} {over(window_keys)}).reading_id AS winner",
            )
            .selectExpr("*", *_VERSION_EXPRS)
        )


def _union_new_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union existing readings with the distinct incoming rows whose ``reading_id`` is new."""
    return existing.unionByName(
        incoming.distinct().join(
            existing.select("reading_id"), "reading_id", "left_anti"
        )
    )


def _mark_current(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Flag current readings. Keys with multiple versions are rare, so find them on a narrow projection and join back."""
    versions = (
        existing.unionByName(incoming)
        .selectExpr(*_DEDUP_KEY, "received_at", "reading_id")
        .distinct()
    )
    version_counts = aggregate(
        versions,
        _DEDUP_KEY,
        "count(*) AS rivals",
        f"{_LATEST_READING_AGG}.reading_id AS winner",
    )
    conflicts = Lookup(version_counts.filter("rivals > 1"), _DEDUP_KEY)
    return conflicts.join(_union_new_readings(existing, incoming), "left").selectExpr(
        "*", *_VERSION_EXPRS
    )
