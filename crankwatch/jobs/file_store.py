"""Versioned storage for uploaded files in the date-partitioned data lake."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crankwatch.functions.clock import HOUR, period_index
from crankwatch.functions.text import string_literal
from crankwatch.operators.frames import aggregate
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.running import with_position
from crankwatch.operators.slices import SLICE, with_slices
from crankwatch.sinks.lake import RAW_PREFIX, LakeDataset
from crankwatch.sources.tables import SCHEMAS
from crankwatch.staging import stage

VERSION_ORDER = ("uploaded_at", "upload_id")

_STORED_OBJECT_KEY = ("bucket_name", "stored_key")
_DAY_PARTITION_KEY = ("bucket_name", "day_folder")


class FileStore:
    """Stores raw uploads partitioned by upload date, compacting many small files into a few Parquet files.

    A file's ``stored_key`` is its partition path, then ``reports/`` for HTML files, then its file name. Uploads with
    the same bucket and stored key are versions of one object. Version numbers are assigned on read by upload time,
    so loads may arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = RAW_PREFIX):
        self.lake = LakeDataset(
            spark, root, "files", SCHEMAS["upload_files"], prefix, "parquet"
        )

    def load(self, uploads: DataFrame) -> None:
        """Append uploads that are not already stored, leaving existing records unchanged."""
        self.lake.add(
            uploads, "uploaded_at", "upload_id", sort_by=["bucket_name", "object_key"]
        )

    def catalogue(self) -> DataFrame:
        """Return one row per upload with its key, version, size, checksum and the object count for its bucket and day."""
        file_metadata = self._files().selectExpr(
            "* EXCEPT (file_text)",
            "bigint(octet_length(file_text)) AS size_bytes",
            "sha2(file_text, 256) AS content_sha256",
        )
        files = stage(file_metadata)
        daily_counts = Lookup(
            aggregate(
                files, _DAY_PARTITION_KEY, "count(DISTINCT stored_key) AS day_objects"
            ),
            _DAY_PARTITION_KEY,
        )
        metadata_columns = [
            "version_no",
            "is_current",
            "size_bytes",
            "content_sha256",
            "day_objects",
        ]
        return daily_counts.join(_with_versions(files)).select(
            "upload_id", "engine_id", *_STORED_OBJECT_KEY, *metadata_columns
        )

    def fetch(
        self, bucket_name: str, stored_key: str, version_no: int | None = None
    ) -> str:
        """Return the text of a file version, by default the current one. Only the key's date partition is listed."""
        partitions = re.findall(
            rf"\A{re.escape(self.lake.prefix)}/(year=\d+/month=\d+/day=\d+)/",
            stored_key,
        )
        versions = self._files(partitions).filter(
            f"bucket_name = {string_literal(bucket_name)} AND stored_key = {string_literal(stored_key)}"
        )
        version_filter = (
            "is_current" if version_no is None else f"version_no = {version_no:d}"
        )
        version_row = (
            _with_versions(versions.drop("file_text")).filter(version_filter).first()
        )
        if version_row is None:
            raise FileNotFoundError(f"no such version of {stored_key} in {bucket_name}")
        return versions.filter(f"upload_id = {version_row.upload_id}").first().file_text

    def _files(self, partitions: Iterable[str] | None = None) -> DataFrame:
        file_name = "substring_index(object_key, '/', -1)"
        return self.lake.read(partitions).selectExpr(
            *VERSION_ORDER,
            "engine_id",
            "bucket_name",
            f"{self.lake.day_folder()} AS day_folder",
            f"concat({self.lake.day_folder()}, if(endswith({file_name}, '.html'), '/reports/', '/'), {file_name}) AS stored_key",
            "file_text",
        )


def _with_versions(files: DataFrame) -> DataFrame:
    sliced = with_slices(
        files,
        _STORED_OBJECT_KEY,
        VERSION_ORDER,
        period=period_index("uploaded_at", HOUR),
        has_copies=False,
    )
    numbered = with_position(sliced, _STORED_OBJECT_KEY, VERSION_ORDER).drop(SLICE)
    return numbered.selectExpr(
        "*", "int(position + 1) AS version_no", "position + 1 = total AS is_current"
    )
