"""Incremental updates to a partitioned file-based table. Cost scales with the update size, not the table size."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crankwatch.operators.frames import create_empty_df
from crankwatch.operators.gathering import gather
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.spans import build_time_range_predicate
from crankwatch.session import cached, run_concurrently
from crankwatch.settings import get_max_shard_bytes, get_initial_shard_count
from crankwatch.sinks.catalog import CatalogTable
from crankwatch.sinks.files import (
    register_output_folder,
    conform_to_schema,
    disable_key_dictionary_encoding,
    create_partitioned_writer,
    create_reader,
    create_writer,
)
from crankwatch.sinks.record import JsonStateStore
from crankwatch.sources.folders import HadoopFolder

# Compact a partition once it has accumulated more than this many writes.
COMPACT_AFTER_WRITES = 16

LOCATIONS = "_locations"

_SHARD = "shard"
_PIECE = "piece"


def period_of(partition: str) -> str:
    return partition.partition("/")[0]


class PartitionedTable:
    """A file-based table partitioned by period: the last column in ``schema``, holding a date or a simple string.

    With ``shard_by``, each period is hash-sharded on those columns, or the whole table if ``by_period`` is false.
    An update that rewrites part of a period with oversized shards also reshards it, which bounds the cost of later
    updates. A partition is identified by its values, e.g. ``2026-03-01/5``; the name is valid until the next update.
    ``found_by`` names a non-null timestamp column whose value is the same for all rows with the same key. Files are
    sorted by it, so key lookups can skip files and pages outside the relevant time ranges.

    An update writes its rows to new ``piece`` directories, then atomically commits the locations of all affected
    partitions. ``read`` and views created by ``register`` therefore see either the old or the new rows, even if the
    update is interrupted. Between updates, any tool can read the folder as ordinary Parquet or CSV. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
        *,
        shard_by: Sequence[str] = (),
        by_period: bool = True,
        found_by: str = "",
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.shard_by = shard_by
        self.partition_by = self.columns[-1:] * by_period + [_SHARD] * bool(shard_by)
        self.file_format = file_format
        self.write_options = write_options or {}
        self.found_by = found_by
        self.sort_by = [found_by, *sort_by] if found_by else sort_by
        self._record = JsonStateStore(self.folder / LOCATIONS)
        self._views: set[str] = set()
        self._made_here: set[str] = set()

    def periods(self) -> list[str]:
        """Return the sorted values of the top-level partition column."""
        return sorted(set(map(period_of, self._pieces())))

    def partitions(self, periods: Iterable[str] | None = None) -> set[str]:
        """Return the existing partitions, optionally filtered to ``periods``, without listing any files."""
        requested = None if periods is None else set(periods)
        return {
            partition
            for partition in self._pieces()
            if requested is None or period_of(partition) in requested
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that ``rows`` belong to."""
        name_expr = f"concat_ws('/', array({', '.join(f'string({column})' for column in self.partition_by)}))"
        return {
            row[0]
            for row in self._with_shard(rows).selectExpr(name_expr).distinct().collect()
        }

    def same_shards(
        self, partitions: Iterable[str], periods: Iterable[str]
    ) -> set[str]:
        """Return the partitions in ``periods`` that may share keys with ``partitions``, even if shard counts differ."""
        default_count, overrides = self._shard_counts()

        def get_shard_spec(partition: str) -> tuple[int, int]:
            period, _, shard = partition.rpartition("/")
            return int(shard), overrides.get(period, default_count)

        requested = set(map(get_shard_spec, partitions))
        existing = {name: get_shard_spec(name) for name in self.partitions(periods)}
        overlapping = {
            (i, m)
            for i, m in set(existing.values())
            if any((i - j) % min(m, n) == 0 for j, n in requested)
        }
        return {name for name in existing if existing[name] in overlapping}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of other partitions."""
        pieces = self._pieces()
        requested = None if partitions is None else set(partitions)
        paths = self._paths(
            {
                name: pieces[name]
                for name in pieces
                if requested is None or name in requested
            }
        )
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = create_reader(self.spark, self.schema, self.file_format).option(
            "basePath", self.folder.path
        )
        rows = reader.load([f"{self.folder.path}/{path}" for path in paths]).selectExpr(
            *self.columns
        )
        return rows if self._pieces() == pieces else self.read(requested)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows that may share a key with ``rows``, pruning by partition and time range."""
        existing_df = self.read(self.partitions_of(rows))
        return (
            existing_df.filter(build_time_range_predicate(rows, self.found_by))
            if self.found_by
            else existing_df
        )

    def register(self, view: str) -> None:
        """Register the table as a temporary view that reflects updates made through this instance."""
        self._views.add(view)
        self._switch_views()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch as new files. Idempotent: an already committed ``batch_id`` is skipped."""
        self.recover()
        if batch_id > self._record.read().get("batch_id", -1):
            self.rewrite([], lambda _: rows, batch_id=batch_id)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` on ``keys``. A key must not move between partitions.

        Only partitions containing a matching key are rewritten; rows for other partitions are appended as new files.
        """
        updates_df = conform_to_schema(rows, self.schema)
        if not self._pieces():
            self.replace(updates_df)
            return
        with cached(updates_df):
            key_lookup = Lookup(updates_df.select(*keys).distinct(), keys)
            matched_partitions = self.partitions_of(
                key_lookup.join(self.read_around(updates_df), "left_semi")
            )
            self.rewrite(
                matched_partitions,
                lambda df: key_lookup.join(df, "left_anti").unionByName(updates_df),
            )

    def gather(
        self, rows: DataFrame, keys: Sequence[str], sized_on: DataFrame | None = None
    ) -> DataFrame:
        """Range-partition ``rows`` by the partition columns and ``keys`` in preparation for writing.

        The result includes the ``partition_by`` columns. Grouping by those columns and ``keys`` needs no further
        shuffle, nor does an update with ``is_gathered``.
        """
        return gather(
            self._with_shard(rows),
            [*self.partition_by, *keys],
            in_ranges=True,
            sized_on=sized_on,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        is_gathered: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` by applying ``merge_fn`` to their existing rows."""
        self.rewrite(
            self.partitions_of(changes_df) if self._pieces() else [],
            merge_fn,
            is_gathered,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self.rewrite(self.partitions(), lambda _: rows)

    def rewrite(
        self,
        partitions: Iterable[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        is_gathered: bool = False,
        **metadata: Any,
    ) -> None:
        """Overwrite ``partitions`` with ``merge_fn(existing rows)``. Output rows for other partitions are appended."""
        register_output_folder(self.folder, "pieces")
        self.recover()
        if "shards" not in self._record.read():
            self._record.update(shards=get_initial_shard_count(self.spark))
        replaced = self.partitions() & set(partitions)
        rows = conform_to_schema(merge_fn(self.read(replaced)), self.schema)
        if new_shard_counts := self._overgrown(replaced):
            siblings = {
                name
                for name in self.partitions() - replaced
                if name.rpartition("/")[0] in new_shard_counts
            }
            rows, replaced = rows.union(self.read(siblings)), replaced | siblings
            metadata["grown"] = self._shard_counts()[1] | new_shard_counts
            is_gathered = False
        rows = self._with_shard(rows, new_shard_counts)
        staging_dir = self.folder / f"_staged/{uuid.uuid4().hex}"
        try:
            writer = create_partitioned_writer(
                rows, self.partition_by, self.file_format, self.sort_by, is_gathered
            )
            (
                disable_key_dictionary_encoding(writer, self.schema)
                if self.found_by
                else writer
            ).save(staging_dir.path, **self.write_options)
            self._publish(staging_dir, replaced, metadata)
        finally:
            staging_dir.remove()
        if fragmented := [
            name
            for name, pieces in self._pieces().items()
            if len(pieces) > COMPACT_AFTER_WRITES
        ]:
            self.rewrite(fragmented, lambda df: df)

    def recover(self) -> None:
        """Clean up ``piece`` directories that were superseded, or left uncommitted by an interrupted update."""
        if unused := set(self._record.read().get("unused", [])):
            self._switch_views()
            run_concurrently(
                self.spark,
                *(partial(self._empty, path) for path in unused - self._made_here),
            )
            # Directories created by this instance are deleted outright, deepest first.
            for path in sorted(
                {prefix for path in unused for prefix in _path_prefixes(path)}
                & self._made_here,
                reverse=True,
            ):
                if path in unused or not (self.folder / path).names():
                    (self.folder / path).remove()
                    self._made_here.remove(path)
            self._record.update(unused=[])

    def _publish(
        self, staging_dir: HadoopFolder, replaced: set[str], metadata: dict[str, Any]
    ) -> None:
        pieces = self._pieces()
        version = self._record.read()["number"]
        targets = {
            path: f"{path}/{_PIECE}={version}".lstrip("/")
            for path in staging_dir.partition_paths(self.partition_by)
        }
        if not targets and not replaced:
            return
        self._record.update(unused=list(targets.values()))
        stale_paths = self._paths(
            {partition: pieces.pop(partition) for partition in replaced}
        )
        for path, target in targets.items():
            self._made_here.update(
                prefix
                for prefix in _path_prefixes(target)
                if not (self.folder / prefix).exists()
            )
            (staging_dir / path).move_to(self.folder / target)
            pieces.setdefault(
                "/".join(level.partition("=")[2] for level in path.split("/")), []
            ).append(version)
        self._record.update(pieces=pieces, unused=stale_paths, **metadata)
        if stale_paths:
            self.recover()
        else:
            self._switch_views()

    def _switch_views(self) -> None:
        """Refresh the views via a standby table, because catalog updates are not atomic across partitions."""
        partition_cols = [*self.partition_by, _PIECE]
        for replica in ("spare", "main") if self._views else ():
            ddl = ", ".join(
                [
                    self.schema.toDDL(),
                    *(
                        f"{name} int"
                        for name in partition_cols
                        if name not in self.columns
                    ),
                ]
            )
            table = CatalogTable(
                self.folder,
                StructType.fromDDL(ddl),
                partition_cols,
                self.file_format,
                replica,
            )
            rows = table.hold(self._paths(self._pieces())).selectExpr(*self.columns)
            for view in self._views:
                rows.createOrReplaceTempView(view)

    def _empty(self, path: str) -> None:
        if (self.folder / path).exists():
            empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
            create_writer(empty_df, self.file_format).mode("overwrite").save(
                (self.folder / path).path
            )

    def _pieces(self) -> dict[str, list[int]]:
        return self._record.read().get("pieces", {})

    def _paths(self, pieces: dict[str, list[int]]) -> list[str]:
        return sorted(
            "/".join(
                [
                    *map("=".join, zip(self.partition_by, partition.split("/"))),
                    f"{_PIECE}={version}",
                ]
            )
            for partition, versions in pieces.items()
            for version in versions
        )

    def _shard_counts(self) -> tuple[int, dict[str, int]]:
        """Return the default shard count and the overrides for resharded periods."""
        state = self._record.read()
        return state.get("shards") or get_initial_shard_count(self.spark), state.get(
            "grown", {}
        )

    def _overgrown(self, partitions: Iterable[str]) -> dict[str, int]:
        """Return new shard counts for the periods of any oversized ``partitions``.

        Counts are based on the period's mean shard size, since resharding cannot fix skew from a single hot key.
        """
        if not self.shard_by or not partitions:
            return {}
        max_bytes, (default_count, overrides) = (
            get_max_shard_bytes(self.spark),
            self._shard_counts(),
        )

        def get_size_bytes(name: str) -> int:
            values = name.split("/") if name else []
            return (
                self.folder / "/".join(map("=".join, zip(self.partition_by, values)))
            ).size()

        new_shard_counts = {}
        for period in {
            name.rpartition("/")[0]
            for name in partitions
            if get_size_bytes(name) > max_bytes
        }:
            shard_count = overrides.get(period, default_count)
            if (size_ratio := get_size_bytes(period) / (shard_count * max_bytes)) > 1:
                new_shard_counts[period] = shard_count * 2 ** math.ceil(
                    math.log2(size_ratio)
                )
        return new_shard_counts

    def _with_shard(
        self, rows: DataFrame, new_shard_counts: dict[str, int] | None = None
    ) -> DataFrame:
        if not self.shard_by:
            return rows
        count_expr, overrides = self._shard_counts()
        overrides |= new_shard_counts or {}
        period_expr = (
            f"string({self.partition_by[0]})" if len(self.partition_by) > 1 else "''"
        )
        for count in set(overrides.values()):
            periods = ", ".join(
                repr(name) for name in overrides if overrides[name] == count
            )
            count_expr = f"if({period_expr} IN ({periods}), {count}, {count_expr})"
        keys = ", ".join(
            f"CAST({key} AS {self.schema[key].dataType.simpleString()})"
            for key in self.shard_by
        )
        return rows.selectExpr(
            "*", f"int(pmod(xxhash64({keys}), {count_expr})) AS {_SHARD}"
        )


def _path_prefixes(path: str) -> Iterable[str]:
    return accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}")
