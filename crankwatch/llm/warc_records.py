"""WARC 1.1 record serialization (one gzip member per record) and executor-side file I/O."""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from urllib.parse import quote

from pyarrow import fs

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_MAX_OPEN_FILES = 32

# Ranges at most _MAX_GAP_BYTES apart are coalesced into a single read of up to _MAX_READ_BYTES.
_MAX_GAP_BYTES = 32 << 10
_MAX_READ_BYTES = 4 << 20


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, safe=_VISIBLE_ASCII) if url else "about:blank"


def compress(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=4, mtime=0)


def pack_record(
    headers: Mapping[str, object], payload_length: int, payload: bytes
) -> bytes:
    """Serialize an HTTP response as a WARC record. Revisits declare the payload length but omit the payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_length}"
    block = http_headers.encode() + _BLANK_LINE + payload
    headers = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return compress(
        "\r\n".join(header_lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def unpack_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and HTTP payload."""
    raw_headers, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *header_lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in header_lines)
    if not version.startswith("WARC/") or len(body) != int(
        headers["Content-Length"]
    ) + len(_BLANK_LINE):
        raise ValueError("not a whole WARC record")
    return headers, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


class Store:
    """A directory on a shared disk, HDFS or an object store, accessed by URI through an Arrow filesystem."""

    def __init__(self, uri: str):
        self.system, self.root = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self._open = lru_cache(_MAX_OPEN_FILES)(
            lambda name: self.system.open_input_file(f"{self.root}/{name}")
        )

    def read(self, name: str) -> bytes:
        return self.read_range(name, 0, self._open(name).size())

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        return self._open(name).read_at(length, offset)

    def read_ranges(self, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
        """Yield the bytes for each (file name, offset, length) range, coalescing nearby ranges into one read."""
        for group in _coalesce_ranges(ranges):
            (name, start, _), (_, last_offset, last_length) = group[0], group[-1]
            data = self.read_range(name, start, last_offset + last_length - start)
            yield from (
                data[offset - start : offset - start + length]
                for _, offset, length in group
            )


def _coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]],
) -> Iterator[list[tuple[str, int, int]]]:
    group, group_end = [], 0
    for name, offset, length in ranges:
        is_within_gap = (
            group and name == group[0][0] and 0 <= offset - group_end <= _MAX_GAP_BYTES
        )
        if group and not (
            is_within_gap and offset + length - group[0][1] <= _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((name, offset, length))
        group_end = offset + length
    if group:
        yield group


class AtomicFileWriter:
    """Write to a temporary file and move it to a content-addressed name once it is complete.

    A failed task leaves no partial file at a final path, and attempts of the same task cannot corrupt each other's files.
    """

    def __init__(self, store: Store):
        self.store = store
        self.size = 0
        self._digest = hashlib.sha1()
        self._draft = f"{store.root}/_drafts/{uuid.uuid4().hex}"
        self._stream = store.system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )

    def append(self, data: bytes) -> tuple[int, int]:
        """Append ``data`` and return its offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, name_template: str) -> str:
        self._stream.close()
        name = name_template.format(self._digest.hexdigest())
        self.store.system.move(self._draft, f"{self.store.root}/{name}")
        return name
