"""A two-level index that maps URLs to the locations of their captures in an archive.

Index lines have the format ``key page_id type digest file offset length``. They are sorted and stored in gzip blocks,
and a sparse directory records the first line and byte range of each block. A lookup takes a binary search of the
directory, one range read, and a binary search of the block. Blocks and directory are sharded into parts, one per
sort partition, so readers never need to load the whole directory.
"""

import gzip
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from crankwatch.llm.warc_records import (
    AtomicFileWriter,
    Store,
    compress,
    encode_target_uri,
)

PARTS_SCHEMA = "first_line string, blocks_file string, directory_file string"

_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {None: "80", "http": "80", "https": "443"}
_MAX_KEY_SENTINEL = "\x7f"


def to_surt_key(url: str | None) -> str:
    """Convert a URL to a SURT key, reversing the host so that a site's pages and subdomains sort together.

    ``https://www.Example.com/a?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``. Any string is accepted.
    """
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(
        encode_target_uri(url).lower()
    ).groups()
    host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{host}{port}){path or '/'}{query}"


def url_prefix(url: str | None) -> str:
    """Return the index line prefix shared by all captures of a URL."""
    return f"{to_surt_key(url)} "


def capture_prefix(url: str | None, page_id: int | str | None) -> str:
    """Return the index line prefix for a single capture."""
    return f"{url_prefix(url)}{'-' if page_id is None else page_id} "


def build_record_prefix(
    url: str | None, page_id: int | str | None, record_type: str, digest: str
) -> str:
    """Build an index line without the record's location (file, offset and length)."""
    return f"{capture_prefix(url, page_id)}{record_type} {digest} "


def find_blocks_with_prefix(first_lines: Sequence[str], prefix: str) -> range:
    """Given the first line of each sorted block, return the indices of the blocks that may match ``prefix``."""
    return range(
        max(0, bisect_left(first_lines, prefix) - 1),
        bisect_left(first_lines, prefix + _MAX_KEY_SENTINEL),
    )


def write_index(lines_df: DataFrame, uri: str, lines_per_block: int) -> DataFrame:
    """Sort and write the ``line`` column, returning one row per part. A URL's captures may span multiple parts."""

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = Store(uri)
        block_writer = None
        entries = []
        for block in batched(
            (line for batch in batches for line in batch["line"].to_pylist()),
            lines_per_block,
        ):
            block_writer = block_writer or AtomicFileWriter(store)
            entries.append(
                (
                    block[0],
                    *block_writer.append(
                        compress("".join(f"{line}\n" for line in block).encode())
                    ),
                )
            )
        if block_writer:
            dir_writer = AtomicFileWriter(store)
            dir_writer.append(
                "".join(
                    f"{line}\t{offset}\t{length}\n" for line, offset, length in entries
                ).encode()
            )
            part = {
                "first_line": entries[0][0],
                "blocks_file": block_writer.publish("index/{}.cdx.gz"),
                "directory_file": dir_writer.publish("index/{}.idx"),
            }
            yield pa.RecordBatch.from_pylist([part])

    return (
        lines_df.repartitionByRange("line")
        .sortWithinPartitions("line")
        .mapInArrow(write_part, PARTS_SCHEMA)
    )


class CaptureIndex:
    """Per-task index reader. ``parts`` is the sorted output of ``write_index``."""

    def __init__(self, store: Store, parts: Sequence[tuple[str, str, str]]):
        self.store = store
        self.parts = parts
        self.first_lines = [first_line for first_line, _, _ in parts]
        self._directory = lru_cache(64)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)

    def find(self, prefix: str) -> Iterator[tuple[str, str, int, int]]:
        """Yield the record type, file, offset and length of every capture whose line starts with ``prefix``."""
        for part_index in find_blocks_with_prefix(self.first_lines, prefix):
            yield from self.find_in_part(part_index, prefix)

    def find_in_part(
        self, part_index: int, prefix: str
    ) -> Iterator[tuple[str, str, int, int]]:
        first_lines, byte_ranges = self._directory(part_index)
        for block_index in find_blocks_with_prefix(first_lines, prefix):
            lines = self._block(part_index, *byte_ranges[block_index])
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_KEY_SENTINEL
                )
            ]:
                _, _, record_type, _, file, offset, length = line.split(" ")
                yield record_type, file, int(offset), int(length)

    def _read_directory(
        self, part_index: int
    ) -> tuple[list[str], list[tuple[int, int]]]:
        entries = [
            entry.split("\t")
            for entry in self.store.read(self.parts[part_index][2])
            .decode()
            .splitlines()
        ]
        return [line for line, _, _ in entries], [
            (int(offset), int(length)) for _, offset, length in entries
        ]

    def _read_block(self, part_index: int, offset: int, length: int) -> list[str]:
        return (
            gzip.decompress(
                self.store.read_range(self.parts[part_index][1], offset, length)
            )
            .decode()
            .splitlines()
        )
