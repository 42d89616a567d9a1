"""Versioned backfills of stored readings with new scoring settings, with rollback support."""

import hashlib
import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import utc_date
from crankwatch.functions.health import SCORE_HUNDREDTHS, mean_score
from crankwatch.operators.frames import aggregate
from crankwatch.settings import ENGINE_KEYS, SensorSpec, Specs
from crankwatch.sinks.files import register_output_folder
from crankwatch.sinks.record import JsonStateStore
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.tables import SCORED_FIELDS, read_specs, filter_timestamped

_ARRIVAL_ORDER = ("received_at", "reading_id")


class ScoreVersions:
    """Versioned store of deduplicated, timestamped readings, with one version per set of scoring settings.

    Each version is a separate table in ``score_versions``, identified by a hash of its settings. A single metadata
    record tracks the committed versions, their settings and the current version, so readers switch atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, root) / "score_versions"
        self._record = JsonStateStore(self.folder / "_versions")
        self._views: set[str] = set()

    @property
    def current(self) -> str:
        return self._recorded("current", "holds no scored readings")

    @property
    def previous(self) -> str:
        """The version that was current before the last switch."""
        return self._recorded("previous", "has had no other current version")

    def settings(self) -> dict[str, Specs]:
        """Return the scoring settings of each committed version."""
        return {
            version: {spec["sensor"]: SensorSpec(**spec) for spec in specs}
            for version, specs in self._record.read().get("settings", {}).items()
        }

    def read(self, version: str = "") -> DataFrame:
        """Return the scored readings of ``version``, defaulting to the current version."""
        return self._table(self._known(version or self.current)).read()

    def register(self, view: str) -> None:
        """Register the current version as a SQL view that is refreshed on changes made through this instance."""
        self._views.add(view)
        self._switch_views()

    def load(self, readings: DataFrame) -> None:
        """Append readings that are not yet stored to every version. Rerun an interrupted load to complete it."""
        incoming = filter_timestamped(readings).selectExpr(
            "*", f"{utc_date('ts')} AS reading_date"
        )
        # Write to the current version last, because new versions are backfilled from it.
        current = self.current
        for version, specs in sorted(
            self.settings().items(), key=lambda item: item[0] == current
        ):
            self._add_new(self._table(version), incoming, specs)
        self._switch_views()

    def add_version(self, specs: Specs) -> str:
        """Backfill a version scored with ``specs`` unless it already exists, and return its ID.

        The current version is unchanged, except that a store's first version starts empty and becomes current.
        """
        serialized_specs = [asdict(specs[sensor]) for sensor in sorted(specs)]
        version = hashlib.sha256(json.dumps(serialized_specs).encode()).hexdigest()[:12]
        settings = self._record.read().get("settings", {})
        if version not in settings:
            register_output_folder(self.folder, "versions")
            if settings:
                table = self._table(version)
                rescored = with_health(table.gather(self.read(), _ARRIVAL_ORDER), specs)
                table.rewrite(table.partitions(), lambda _: rescored, is_gathered=True)
            current = self.current if settings else version
            self._record.update(
                settings=settings | {version: serialized_specs}, current=current
            )
        return version

    def make_current(self, version: str) -> None:
        """Switch readers to an existing version without rescoring."""
        if self._known(version) != self.current:
            self._record.update(current=version, previous=self.current)
        self._switch_views()

    def roll_out(self, specs: Specs) -> str:
        """Add a version for ``specs`` and make it current. This operation is idempotent."""
        version = self.add_version(specs)
        self.make_current(version)
        return version

    @staticmethod
    def _add_new(table: PartitionedTable, incoming: DataFrame, specs: Specs) -> None:
        """Append new readings, shuffling them once before scoring and deduplicating within the write tasks."""
        new_readings = incoming
        if table.periods():
            new_readings = incoming.join(
                table.read_around(incoming).select("reading_id"),
                "reading_id",
                "left_anti",
            )
        deduplicated = table.gather(
            new_readings, _ARRIVAL_ORDER, sized_on=incoming
        ).distinct()
        table.rewrite([], lambda _: with_health(deduplicated, specs), is_gathered=True)

    def _table(self, version: str) -> PartitionedTable:
        schema = f"{SCORED_FIELDS}, reading_date date"
        return PartitionedTable(
            self.spark,
            f"{self.folder.path}/{version}",
            schema,
            shard_by=ENGINE_KEYS,
            found_by="received_at",
        )

    def _switch_views(self) -> None:
        for view in self._views:
            self._table(self.current).register(view)

    def _recorded(self, key: str, error_message: str) -> str:
        version = self._record.read().get(key)
        if version is None:
            raise FileNotFoundError(f"{self.folder.path} {error_message}")
        return version

    def _known(self, version: str) -> str:
        if version not in self.settings():
            raise FileNotFoundError(f"{self.folder.path} holds no version {version}")
        return version


def widen_optimal_to_normal_range(specs: Specs) -> Specs:
    """Return specs under which each sensor scores 100 throughout its normal range."""
    return {
        sensor: replace(
            spec, optimal_low=spec.normal_low, optimal_high=spec.normal_high
        )
        for sensor, spec in specs.items()
    }


def summarize_status_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the reading count and the old and new mean scores per engine and status transition."""

    def select_scores(df: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        health_exprs = (
            f"health_status AS {prefix}_status",
            f"{SCORE_HUNDREDTHS} AS {prefix}",
        )
        return df.selectExpr("reading_id", *extra_columns, *health_exprs)

    return aggregate(
        select_scores(old_df, "old", "engine_id").join(
            select_scores(new_df, "new"), "reading_id"
        ),
        ["engine_id", "old_status", "new_status"],
        "count(*) AS readings",
        *(
            f"{mean_score(f'sum({prefix})', 'count(*)')} AS {prefix}_avg_score"
            for prefix in ("old", "new")
        ),
    )


def roll_out_settings(spark: SparkSession, store: str, specs_from: str) -> DataFrame:
    """Rescore a store with a data folder's ``sensor_specs``, make that version current and summarize the changes."""
    versions = ScoreVersions(spark, store)
    old_df = versions.read()
    return summarize_status_changes(
        old_df, versions.read(versions.roll_out(read_specs(spark, specs_from)))
    )


def roll_back_settings(spark: SparkSession, store: str, version: str = "") -> DataFrame:
    """Roll back to ``version`` (the previous one by default) without rescoring, and summarize the changes."""
    versions = ScoreVersions(spark, store)
    old_df = versions.read()
    versions.make_current(version or versions.previous)
    return summarize_status_changes(old_df, versions.read())
