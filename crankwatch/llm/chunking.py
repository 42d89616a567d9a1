"""Content-defined chunking: boundaries depend on content rather than offset, so repeated passages share chunks."""

from bisect import bisect_left

import numpy as np
import xxhash

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_WINDOW_BYTES = 32


def find_chunk_boundaries(texts: list[bytes], mean_bytes: int) -> list[list[int]]:
    """Return the chunk end offsets for each UTF-8 text. An empty text has no chunks.

    A chunk ends at a character boundary where the rolling hash of the previous 32 bytes is at or below a threshold.
    The minimum chunk size is a quarter of ``mean_bytes``, except for the last chunk of a text.
    """
    padding = bytes(_WINDOW_BYTES)
    data = np.frombuffer(padding.join([b"", *texts]), np.uint8)
    hashes, width = _GEAR_TABLE[data], 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2

    min_bytes = max(1, mean_bytes // 4)
    candidates = (
        np.flatnonzero(hashes[:-1] <= (2**32 - 1) // max(1, mean_bytes - min_bytes)) + 1
    )
    boundaries = [
        *candidates[data[candidates] & 0xC0 != 0x80].tolist(),
        len(data) + min_bytes,
    ]

    ends_per_text, start = [], _WINDOW_BYTES
    for text in texts:
        ends = []
        position = start
        stop = start + len(text)
        while position < stop:
            position = min(
                boundaries[bisect_left(boundaries, position + min_bytes)], stop
            )
            ends.append(position - start)
        ends_per_text.append(ends)
        start = stop + _WINDOW_BYTES
    return ends_per_text


def fingerprint(chunk: bytes) -> bytes:
    return xxhash.xxh3_128_digest(chunk)
