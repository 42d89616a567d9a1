"""A streaming source that detects new, overwritten and truncated files.

Spark's file source processes each path only once and skips empty files. This source's offset stores digests of the
file names, sizes and modification times under every prefix, one per group of about a thousand files. A micro-batch
lists, on the executors, the prefixes that differ between its start and end offsets, and emits the files in the
changed groups.

Only the first poll of a run lists every prefix. Later polls list new prefixes, the most recently changed ones and a
round-robin subset of the rest, so storage requests do not increase as the folder's history grows.
"""

import hashlib
import heapq
import sys
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.listing import ENTRY_FIELDS, Bucket, FileEntry, to_record_batch

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIXES_PER_LOOK = 512

_FILES_PER_LOT = 1024
_PREFIXES_PER_PARTITION = 16
_LISTING_THREADS = 16

Offset = dict[str, str]


def stream_folder_changes(
    folder: HadoopFolder, prefixes_per_look: int = PREFIXES_PER_LOOK
) -> DataFrame:
    """Stream the metadata of all files in a group whenever any of them changes, regardless of file age.

    Each trigger lists the ``prefixes_per_look`` most recently changed prefixes, plus as many others in round-robin
    order. With ``n`` prefixes, a change is therefore detected within ``n / prefixes_per_look`` triggers.
    """
    if prefixes_per_look < 1:
        raise ValueError("prefixes_per_look must be positive")
    folder.spark.dataSource.register(FolderChanges)
    reader = folder.spark.readStream.format(FolderChanges.name())
    return reader.options(
        uri=folder.require().uri, prefixes_per_look=prefixes_per_look
    ).load()


class FolderChanges(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return ENTRY_FIELDS

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FolderChangesReader(
            self.options["uri"], int(self.options["prefixes_per_look"])
        )


class _PrefixState(NamedTuple):
    """Cached listing of a prefix. ``changed`` is (last poll that detected a change, latest file modification time)."""

    digests: str
    deeper: list[str]
    listed: int
    changed: tuple[int, int]


class FolderChangesReader(DataSourceStreamReader):
    def __init__(self, uri: str, prefixes_per_look: int = PREFIXES_PER_LOOK):
        self.uri = uri
        self.prefixes_per_look = prefixes_per_look
        self._known: dict[str, _PrefixState] = {}
        self._look = 0

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        """Traverse the folder breadth-first, reusing the cached state of prefixes that are not due for a refresh."""
        self._look += 1
        refresh_prefix, due, states, level = (
            partial(self._list, Bucket(self.uri)),
            self._due(),
            {},
            [""],
        )
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while level:
                to_refresh = [
                    prefix
                    for prefix in level
                    if prefix in due or prefix not in self._known
                ]
                refreshed = dict(zip(to_refresh, pool.map(refresh_prefix, to_refresh)))
                states |= {
                    prefix: refreshed.get(prefix) or self._known[prefix]
                    for prefix in level
                }
                level = [child for prefix in level for child in states[prefix].deeper]
        self._known = states
        return {
            prefix: state.digests for prefix, state in states.items() if state.digests
        }

    def partitions(self, start: Offset, end: Offset) -> Sequence[InputPartition]:
        changed = [
            (prefix, _flag_changed_groups(start.get(prefix, ""), digests))
            for prefix, digests in end.items()
            if start.get(prefix) != digests
        ]
        return [
            InputPartition(chunk)
            for chunk in list(batched(changed, _PREFIXES_PER_PARTITION)) or [()]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(self.uri)
        for prefix, change_flags in partition.value:
            groups = _assign_file_groups(
                bucket.list_prefix(prefix)[0], len(change_flags)
            )
            yield from (
                to_record_batch(group)
                for group, has_changed in zip(groups, change_flags)
                if has_changed
            )

    def _due(self) -> set[str]:
        """Return the prefixes to refresh: the most recently changed, their ancestors and the least recently listed.

        Ancestors are included because the next day's prefixes will appear under them.
        """
        states = self._known
        hot_prefixes = heapq.nlargest(
            self.prefixes_per_look, states, key=lambda prefix: states[prefix].changed
        )
        due = {
            ancestor
            for prefix in hot_prefixes
            for ancestor in _ancestor_prefixes(prefix)
        }
        remaining = (prefix for prefix in states if prefix not in due)
        return due.union(
            heapq.nsmallest(
                self.prefixes_per_look,
                remaining,
                key=lambda prefix: states[prefix].listed,
            )
        )

    def _list(self, bucket: Bucket, prefix: str) -> _PrefixState:
        files, child_prefixes = bucket.list_prefix(prefix)
        digests = _compute_group_digests(files)
        previous = self._known.get(prefix)
        if previous and (previous.digests, previous.deeper) == (
            digests,
            child_prefixes,
        ):
            return previous._replace(listed=self._look)
        return _PrefixState(
            digests,
            child_prefixes,
            self._look,
            (self._look, max((mtime for _, _, mtime in files), default=0)),
        )


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=8).hexdigest()


def _ancestor_prefixes(prefix: str) -> Iterator[str]:
    """Return all prefixes from the root down to and including ``prefix``."""
    return accumulate((f"{name}/" for name in prefix.split("/")[:-1]), initial="")


def _assign_file_groups(files: list[FileEntry], n_groups: int) -> list[list[FileEntry]]:
    groups = [[] for _ in range(n_groups)]
    for entry in files:
        groups[int(_digest(entry[0]), 16) % n_groups].append(entry)
    return groups


def _compute_group_digests(files: list[FileEntry]) -> str:
    """Return comma-separated digests, one per group. The group count grows by doubling, so rehashing is rare."""
    groups = (
        _assign_file_groups(files, 1 << (len(files) // _FILES_PER_LOT).bit_length())
        if files
        else []
    )
    return ",".join(_digest(repr(group)) for group in groups)


def _flag_changed_groups(before: str, after: str) -> list[bool]:
    seen = set(before.split(","))
    return [digest not in seen for digest in after.split(",")]
