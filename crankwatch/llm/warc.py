"""Write pages to WARC files with a capture index, and fetch them by URL.

An archive directory contains ``records/*.warc.gz``, the index blocks and block directories under ``index/``, and the
``parts`` table. That table is written last and commits the archive: files not reachable from it are never read.
"""

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crankwatch.llm.batches import BATCH_BYTES, split_by_bytes
from crankwatch.llm.capture_index import (
    PARTS_SCHEMA,
    CaptureIndex,
    capture_prefix,
    build_record_prefix,
    find_blocks_with_prefix,
    url_prefix,
    write_index,
)
from crankwatch.llm.columns import sanitize_text
from crankwatch.llm.screened_lookup import BloomFilteredLookup
from crankwatch.llm.warc_records import (
    REVISIT_PROFILE,
    AtomicFileWriter,
    Store,
    pack_record,
    encode_target_uri,
    unpack_record,
)
from crankwatch.operators.frames import aggregate
from crankwatch.sources.folders import HadoopFolder
from crankwatch.staging import StagingArea, stage

_CAPTURES = "page_id long, url string, record_type string, refers_to long, html string"
_REVISIT = "struct<page_id: long, url: string, record_type: string, refers_to: long, digest: string>"
_PLACE = ["file", "offset", "length"]
_ROWS_PER_LOT = 10_000


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    lines_per_block: int = 1000,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), plus the index, to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes a
    response and the rest become revisit records with no payload. Smaller payloads and rows tied for the largest ID
    are always responses. Null HTML is written as empty, a null or empty URL becomes ``about:blank``, and a row with
    a null ID is stored but never referenced by a revisit. Duplicate rows each get a record, empty input produces an
    empty archive, and other columns are ignored. An oversized payload is still written as a single record: it is
    processed in its own batch and may exceed ``file_bytes``.
    """
    spark = pages.sparkSession
    folder = HadoopFolder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    for name in ("records", "index", "_drafts"):
        (folder / name).make()
    uri = folder.uri
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals = aggregate(
        payloads.where(f"length(payload) >= {min_revisit_bytes}").drop("payload"),
        ["digest"],
        "count(*) AS n",
        "max(struct(page_id, url)) AS page",
    ).where("n > 1 AND page.page_id IS NOT NULL")
    originals = originals.selectExpr(
        "digest", "page.page_id AS original_id", "page.url AS original_url"
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in split_by_bytes(batch["payload"])
        )
        for index_lines in _write_files(
            Store(uri),
            (row for chunk in chunks for row in chunk.to_pylist()),
            warc_date,
            file_bytes,
        ):
            yield pa.record_batch({"line": index_lines})

    records = BloomFilteredLookup(originals, ["digest"]).join(payloads, "left")
    with StagingArea(spark) as staging_area:
        index_lines = staging_area.stage(
            records.mapInArrow(write_records, "line string")
        )
        write_index(index_lines, uri, lines_per_block).write.parquet(
            f"{folder.path}/parts"
        )


def fetch_captures(requests: DataFrame, path: str) -> DataFrame:
    """Fetch the captures for each requested ``url``, also matching on ``page_id`` if that column is present.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html``, all fetched from the records with range
    reads. A revisit gets its HTML from the original response through a second index lookup, and every payload is
    verified against its digest. Requests are deduplicated, and unmatched requests return no rows.

    Index lookups run in index order and records are read in file order. Each response is decompressed once
    for itself and all its revisits, or once per task if the revisits span multiple tasks.
    """
    spark = requests.sparkSession
    folder = HadoopFolder(spark, path)
    # Safe to collect: there is one row per partition of the sorted index, regardless of archive size.
    parts = sorted(
        map(
            tuple,
            spark.read.schema(PARTS_SCHEMA)
            .parquet((folder / "parts").require().path)
            .collect(),
        )
    )
    extra_keys, prefix_fn = (
        (["page_id"], capture_prefix)
        if "page_id" in requests.columns
        else ([], url_prefix)
    )
    uri = folder.uri

    def build_prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((prefix_fn(*row),) for row in rows)

    request_prefixes = _map_partitions(
        requests.select(sanitize_text("url").alias("url"), *extra_keys),
        build_prefixes,
        "prefix string",
    )
    index_matches = stage(_search_index(request_prefixes, uri, parts).drop("prefix"))
    read_requests = index_matches.where("record_type = 'response'").select(
        *_PLACE, lit(None).cast(_REVISIT).alias("revisit")
    )

    if not (
        revisit_locations := index_matches.where("record_type = 'revisit'").select(
            *_PLACE
        )
    ).isEmpty():
        schema = f"prefix string, revisit {_REVISIT}"
        revisits = stage(
            _map_partitions(
                _range_partition_and_sort(revisit_locations),
                lambda rows: _read_revisits(Store(uri), rows),
                schema,
            )
        )
        responses_by_prefix = _search_index(
            revisits.select("prefix"), uri, parts
        ).groupBy("prefix")
        first_responses = stage(
            responses_by_prefix.agg(F.min(struct(*_PLACE)).alias("place"))
        )
        read_requests = read_requests.union(
            revisits.join(first_responses, "prefix", "left").select(
                "place.*", "revisit"
            )
        )
    return _map_partitions(
        _range_partition_and_sort(read_requests),
        lambda rows: read_captures(Store(uri), rows),
        _CAPTURES,
    )


def read_captures(store: Store, read_requests: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one capture per request, given as a response's file, offset and length plus an optional revisit.

    Requests must be sorted. They are processed in bounded batches, even if many reference the same response.
    """
    last_location = None
    for batch in batched(read_requests, _ROWS_PER_LOT):
        if orphaned_revisits := [
            revisit for file, _, _, revisit in batch if file is None
        ]:
            raise ValueError(
                f"the archive lacks the response of the revisit {orphaned_revisits[0]}"
            )
        gzip_members = store.read_ranges(
            location
            for location in dict.fromkeys(row[:3] for row in batch)
            if location != last_location
        )
        for row in batch:
            location, revisit = row[:3], row[3]
            if location != last_location:
                last_location, (headers, payload) = location, unpack_record(
                    next(gzip_members)
                )
                digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
            capture = revisit or _parse_capture(headers)
            if capture["digest"] != digest:
                raise ValueError(
                    f"the payload at {location} does not match the digest of {capture['url']}"
                )
            yield capture["page_id"], capture["url"], capture["record_type"], capture[
                "refers_to"
            ], payload


def _read_revisits(store: Store, places: Iterable[tuple]) -> Iterator[tuple]:
    """For each revisit record, yield the index prefix of its original response and its own capture metadata."""
    for gzip_member in store.read_ranges(places):
        headers, _ = unpack_record(gzip_member)
        capture = _parse_capture(headers)
        original_url = headers["WARC-Refers-To-Target-URI"]
        yield build_record_prefix(
            original_url, capture["refers_to"], "response", capture["digest"]
        ), capture


def _parse_capture(headers: dict[str, str]) -> dict:
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "digest": headers["WARC-Payload-Digest"],
    }


def _search_index(prefixes: DataFrame, uri: str, parts: list[tuple]) -> DataFrame:
    """Return the ``record_type`` and record location of every index line matching each distinct ``prefix``."""
    first_lines = [part[0] for part in parts]

    def route_to_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (part, prefix)
            for (prefix,) in rows
            for part in find_blocks_with_prefix(first_lines, prefix)
        )

    def look_up_prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        index = CaptureIndex(Store(uri), parts)
        return (
            (prefix, *entry)
            for part, prefix in rows
            for entry in index.find_in_part(part, prefix)
        )

    lookup_keys = _range_partition_and_sort(
        _map_partitions(prefixes, route_to_parts, "part int, prefix string").distinct()
    )
    return _map_partitions(
        lookup_keys,
        look_up_prefixes,
        "prefix string, record_type string, file string, offset long, length long",
    )


def _range_partition_and_sort(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by all columns, so a task opens each file and reads each block only once.

    The partition count is explicit because Spark would base it on the size of these rows, not the data they fetch.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(num_partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )


def _map_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's rows as tuples, emitting Arrow batches of bounded byte size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema_ddl)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in partition_fn(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(result)
            buffered_bytes += sum(map(sys.getsizeof, result))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(process_batches, schema_ddl)


def _write_files(
    store: Store, rows: Iterable[dict], warc_date: str, file_bytes: int
) -> Iterator[list[str]]:
    """Write rows to WARC files of roughly ``file_bytes`` each, yielding the index lines for each file."""
    numbered_rows = enumerate(rows)
    while True:
        writer, index_entries = None, []
        for row_number, row in numbered_rows:
            writer = writer or AtomicFileWriter(store)
            prefix, gzip_member = _record(row, row_number, warc_date)
            index_entries.append((prefix, *writer.append(gzip_member)))
            if writer.size >= file_bytes:
                break
        if not writer:
            return
        file_name = writer.publish("records/{}.warc.gz")
        yield [
            f"{prefix}{file_name} {offset} {length}"
            for prefix, offset, length in index_entries
        ]


def _record(row: dict, number: int, warc_date: str) -> tuple[str, bytes]:
    """Build the index prefix and compressed WARC record for a page."""
    is_revisit = row["original_id"] not in (None, row["page_id"])
    record_key = f"{warc_date} {TaskContext.get().partitionId()} {number} {row['page_id']} {row['digest']}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Page-ID": row["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": encode_target_uri(row["original_url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": row["original_id"],
        }
    prefix = build_record_prefix(
        row["url"], row["page_id"], headers["WARC-Type"], headers["WARC-Payload-Digest"]
    )
    return prefix, pack_record(
        headers, len(row["payload"]), b"" if is_revisit else row["payload"]
    )
