"""Distributed file listing and reading, parallelized by prefix.

Spark's built-in readers keep all file metadata on the driver and skip empty files. Here, executors access the folder
through Arrow, so it must be on a shared disk, HDFS, S3 or GCS. As in Spark, names starting with ``.`` or ``_`` are
treated as hidden.
"""

import math
import re
import sys
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from crankwatch.functions.text import string_literal
from crankwatch.sources.folders import HadoopFolder
from crankwatch.staging import StagingArea

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_FIELDS = "object_key string, size_bytes bigint, last_modified timestamp"

# Each task lists up to this many of the prefixes it discovers and returns the rest for redistribution.
PREFIXES_PER_TASK = 256

_ENTRY = pa.schema(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us", "UTC"),
    }
)
_BYTES_PER_BATCH = 16 << 20

# (object key, size in bytes, modification time in microseconds)
FileEntry = tuple[str, int | None, int | None]


class Bucket:
    """Executor-side access to a folder. Keys are relative paths, and a prefix is empty or ends in a slash."""

    def __init__(self, uri: str):
        self._system, root = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        self._root = root.rstrip("/")

    def list_prefix(self, prefix: str) -> tuple[list[FileEntry], list[str]]:
        """Return the files and child prefixes directly under ``prefix``, both sorted."""
        file_infos = self._system.get_file_info(
            FileSelector(f"{self._root}/{prefix}", allow_not_found=True)
        )
        visible = [
            (prefix + info.base_name, info)
            for info in file_infos
            if not info.base_name.startswith((".", "_"))
        ]
        files = sorted(
            (key, info.size, info.mtime_ns // 1000)
            for key, info in visible
            if info.type == FileType.File
        )
        return files, sorted(
            f"{key}/" for key, info in visible if info.type == FileType.Directory
        )

    def read_text(self, key: str, max_bytes: int) -> tuple[str | None, str | None]:
        """Return ``(text, None)`` on success, ``("", error)`` if unreadable, or ``(None, None)`` if missing."""
        try:
            with self._system.open_input_file(f"{self._root}/{key}") as file:
                return (
                    ("", "too_large")
                    if file.size() > max_bytes
                    else (file.read().decode("utf-8-sig"), None)
                )
        except UnicodeDecodeError:
            return "", "bad_encoding"
        except PermissionError:
            return "", "no_access"
        except FileNotFoundError:
            return None, None


def to_record_batch(entries: list[FileEntry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(_ENTRY)))


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List all files under ``path``, including empty ones, with the ``stored_objects`` schema. No content is read."""
    folder = HadoopFolder(spark, path).require()
    staging = StagingArea(spark)
    listings = []
    prefixes_df = spark.sql("SELECT '' AS object_key")
    while True:
        entries_df = staging.stage(
            prefixes_df.mapInArrow(
                partial(_list_prefixes, folder.uri, PREFIXES_PER_TASK), ENTRY_FIELDS
            )
        )
        listings.append(entries_df.filter("size_bytes IS NOT NULL"))
        prefixes_df = entries_df.filter("size_bytes IS NULL").select("object_key")
        if not (n_prefixes := prefixes_df.count()):
            columns = (
                "object_key",
                f"{string_literal(folder.path)} AS bucket_name",
                "size_bytes",
                "last_modified",
            )
            return reduce(DataFrame.union, listings).selectExpr(*columns)
        n_partitions = max(
            min(n_prefixes, spark.sparkContext.defaultParallelism),
            math.ceil(n_prefixes / PREFIXES_PER_TASK),
        )
        prefixes_df = prefixes_df.repartition(n_partitions, "object_key")


def _list_prefixes(
    uri: str, further: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the input prefixes and up to ``further`` descendants. Unvisited prefixes are emitted with a null size."""
    bucket = Bucket(uri)
    pending = deque(
        prefix for batch in batches for prefix in batch["object_key"].to_pylist()
    )
    for _ in range(len(pending) + further):
        if pending:
            files, child_prefixes = bucket.list_prefix(pending.popleft())
            pending.extend(child_prefixes)
            yield to_record_batch(files)
    yield to_record_batch([(prefix, None, None) for prefix in pending])


def with_file_texts(
    entries_df: DataFrame, folder: HadoopFolder, max_bytes: int
) -> DataFrame:
    """Read each file in ``entries_df`` from ``folder`` into ``file_text``, dropping files deleted since the listing.

    An unreadable file does not block the others: its text is empty and its ``read_error`` is ``too_large``,
    ``bad_encoding`` (not UTF-8) or ``no_access``. Any other error is treated as transient and fails the task.
    """
    uri = folder.uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(uri)
        for batch in batches:
            buffer, buffer_size = [], 0
            for stop, key in enumerate(batch["object_key"].to_pylist(), 1):
                buffer.append(bucket.read_text(key, max_bytes))
                buffer_size += len(buffer[-1][0] or "")
                if buffer_size >= _BYTES_PER_BATCH or stop == len(batch):
                    texts, errors = (
                        pa.array(column, pa.string()) for column in zip(*buffer)
                    )
                    batch_slice = batch[stop - len(buffer) : stop]
                    yield batch_slice.append_column("file_text", texts).append_column(
                        "read_error", errors
                    )
                    buffer, buffer_size = [], 0

    # Metadata rows are small regardless of file size, so prevent Spark from coalescing their partitions.
    n_partitions = int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = entries_df.select(*_ENTRY.names).repartition(
        max(1, min(n_partitions, entries_df.count())), "object_key"
    )
    files_df = repartitioned_df.mapInArrow(
        read_files, f"{ENTRY_FIELDS}, file_text string, read_error string"
    )
    return files_df.filter("file_text IS NOT NULL")
