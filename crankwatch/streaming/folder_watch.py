"""Watch a folder of CSV files, processing each file version on arrival and recording its outcome."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crankwatch.functions.clock import timestamp_literal
from crankwatch.functions.text import string_literal
from crankwatch.jobs.failures import FailureTracker
from crankwatch.jobs.revisions import RevisionLog
from crankwatch.jobs.uploads import ProcessedFiles, key_partition_date
from crankwatch.session import run_concurrently
from crankwatch.settings import DEFAULT_SPECS, Specs
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.folder_changes import PREFIXES_PER_LOOK, stream_folder_changes
from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.listing import ENTRY_FIELDS, with_file_texts
from crankwatch.sources.tables import read_specs
from crankwatch.sources.uploads import IS_CSV, engine_id_from_key
from crankwatch.staging import StagingArea
from crankwatch.streaming.job import StreamJob

MAX_FILE_BYTES = 32 << 20

_FILE_VERSION_COLUMNS = ["object_key", "size_bytes", "last_modified"]


class FolderWatcher(StreamJob):
    """Ingests CSV files under ``path`` that are new or have a new size or modification time, as if uploaded now.

    Valid files are enriched into ``store``, ``revisions`` logs what each new version changed, and ``ledger`` holds the
    outcomes. Each file is validated in a single task, so files larger than ``max_file_bytes`` fail as ``too_large``.
    ``taken`` holds the metadata of each file's latest version. It is written last, so an interrupted batch is rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        engine_id: str,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        max_file_bytes: int = MAX_FILE_BYTES,
    ):
        super().__init__(spark, output, specs)
        self.folder = HadoopFolder(spark, path)
        if HadoopFolder(spark, output).lies_within(self.folder):
            raise ValueError("the output folder must lie outside the watched folder")
        self.engine_id = engine_id
        self.max_file_bytes = max_file_bytes
        self.store = ProcessedFiles(spark, output, specs=specs)
        self.revisions = RevisionLog(spark, output, specs)
        self.ledger = FailureTracker(spark, output)
        self.taken = PartitionedTable(
            spark,
            f"{output}/taken",
            f"{ENTRY_FIELDS}, key_day string",
            shard_by=["object_key"],
        )

    def changes(self, prefixes_per_look: int = PREFIXES_PER_LOOK) -> DataFrame:
        """Return the stream of folder changes that this job consumes."""
        return stream_folder_changes(self.folder, prefixes_per_look)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_CSV).selectExpr(
            "*", f"{key_partition_date('object_key')} AS key_day"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with StagingArea(self.spark) as staging:
            changed = staging.stage(batch)
            if self.taken.periods():
                changed = staging.stage(
                    changed.join(
                        self.taken.read_around(changed),
                        _FILE_VERSION_COLUMNS,
                        "left_anti",
                    )
                )
            if changed.isEmpty():
                return
            files = with_file_texts(
                changed, self.folder, self.max_file_bytes
            ).selectExpr(
                "*",
                f"xxhash64({', '.join(_FILE_VERSION_COLUMNS)}, {batch_id}L) AS upload_id",
                f"{engine_id_from_key('object_key', self.engine_id)} AS engine_id",
                f"{string_literal(self.folder.path)} AS bucket_name",
                f"{timestamp_literal(datetime.now(UTC))} AS uploaded_at",
            )
            uploads = staging.stage(files)
            sinks = (self.store, self.revisions, self.ledger)
            run_concurrently(
                self.spark, *(partial(sink.add, uploads) for sink in sinks)
            )
            self.taken.upsert(self.prepare(uploads), ["object_key"])

    def catch_up(self, stream: DataFrame) -> DataFrame:
        # With a Python source, availableNow runs a single batch. If that is a replay, new data needs a second run.
        planned, committed = (
            set((self.checkpoint / log_dir).names())
            for log_dir in ("offsets", "commits")
        )
        if any(name.isdigit() for name in planned - committed):
            super().catch_up(stream)
        return super().catch_up(stream)

    def result(self) -> DataFrame:
        return self.store.manifest.read()


def process_csv_folder(
    spark: SparkSession,
    path: str,
    engine_id: str,
    output: str,
    every: str = "",
    specs_from: str = "",
    max_file_bytes: int = MAX_FILE_BYTES,
    prefixes_per_look: int = PREFIXES_PER_LOOK,
) -> DataFrame:
    """Enrich the CSV files under ``path`` that were added or overwritten since the last call; return the manifest.

    If ``every`` is a trigger interval such as ``'10 seconds'``, poll until stopped. Each poll lists the
    ``prefixes_per_look`` most active subfolders, plus as many others in round-robin order. ``specs_from`` is a data
    folder whose ``sensor_specs`` override the defaults.
    """
    specs = read_specs(spark, specs_from) if specs_from else DEFAULT_SPECS
    watcher = FolderWatcher(spark, path, engine_id, output, specs, max_file_bytes)
    return watcher.run(watcher.changes(prefixes_per_look), every)
