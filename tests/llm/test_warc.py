"""Test that WARC archives round-trip exactly and that capture index lookups match a full scan."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crankwatch.llm import warc
from crankwatch.llm.capture_index import CaptureIndex, capture_prefix, to_surt_key
from crankwatch.llm.tables import SCHEMAS
from crankwatch.llm.warc import fetch_captures, read_captures, write_archive
from crankwatch.llm.warc_records import Store
from crankwatch.operators.frames import create_local_df
from tests.llm.corpus import generate_text, with_clashing_columns

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (
            page_id,
            f"https://host{page_id % 7}.example.org/{page_id}",
            generate_text(20, page_id),
        )
        for page_id in range(200)
    ),
    *((page_id, "http://busy.example.com/", LARGE) for page_id in range(200, 300)),
    (299, "http://busy.example.com/", LARGE),
    (None, "http://no-id.example.com/", LARGE),
    (300, "http://example.com/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (301, None, None),
    (302, "", ""),
    (303, "http://bücher.example/ü", SMALL),
    (-304, "http://[broken", SMALL),
    (305, "http://example.com/long", generate_text(200_000, 1)),
]


def make_pages_df(spark, rows=PAGES):
    return with_clashing_columns(
        create_local_df(spark, rows, SCHEMAS["pages"]), "digest", "payload", "part"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    """Write an archive with small files, small blocks and several index parts, so a URL's captures span all three."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(
        make_pages_df(session), str(archive_dir), file_bytes=5000, lines_per_block=4
    )
    return archive_dir


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, archive):
    actual = Counter(
        fetch_captures(make_pages_df(spark), str(archive))
        .select("page_id", "html", "refers_to")
        .collect()
    )
    assert actual == Counter(
        (page_id, html or "", 299 if html == LARGE and page_id != 299 else None)
        for page_id, _, html in PAGES
    )


def test_output_files_are_valid_warc(archive):
    type_counts, record_ids = Counter(), set()
    for path in archive.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header_block.decode("ascii").split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert headers["WARC-Type"] == "response" or length < 200
            type_counts[headers["WARC-Type"]] += 1
            record_ids.add(headers["WARC-Record-ID"])
            remaining = remaining[length + 4 :]
    assert type_counts == {"revisit": 100, "response": len(PAGES) - 100}
    assert len(record_ids) == len(PAGES)


def test_lookup_by_url_returns_all_captures(spark, archive):
    urls = [
        ("HTTPS://www.Busy.example.com:443#top",),
        ("http://host3.example.org/3",),
        ("http://unknown.example/",),
    ]
    captures_df = fetch_captures(
        create_local_df(spark, urls, "url string"), str(archive)
    )
    assert sorted(row.page_id for row in captures_df.collect()) == [
        3,
        *range(200, 300),
        299,
    ]


def test_index_lookup_reads_at_most_two_blocks(archive):
    class CountingStore(Store):
        blocks_read = 0

        def read_range(self, name, offset, length):
            self.blocks_read += name.endswith(".cdx.gz")
            return super().read_range(name, offset, length)

    parts = sorted(
        tuple(part.values()) for part in pq.read_table(archive / "parts").to_pylist()
    )
    assert len(parts) > 1
    for page_id, url, _ in PAGES[:250]:
        store = CountingStore(archive.as_uri())
        assert (
            len(list(CaptureIndex(store, parts).find(capture_prefix(url, page_id))))
            == 1
        )
        assert store.blocks_read <= 2


def test_range_reads_are_coalesced_and_revisits_share_one_response_read(
    spark, tmp_path, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    record_count = spark.sparkContext.accumulator(0)

    class CountingStore(Store):
        def read_range(self, name, offset, length):
            read_count.add(name.endswith(".warc.gz"))
            return super().read_range(name, offset, length)

        def read_ranges(self, ranges):
            for member in super().read_ranges(ranges):
                record_count.add(1)
                yield member

    payload_expr = "string(if(id % 3 = 0, 0, id % 1000))"
    pages_df = spark.range(0, 3000, 1, 4).selectExpr(
        "id AS page_id", "md5(string(id)) AS url", f"{payload_expr} AS html"
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=1)
    monkeypatch.setattr(warc, "Store", CountingStore)
    assert (
        sorted(
            fetch_captures(pages_df, str(tmp_path)).select(pages_df.columns).collect()
        )
        == pages_df.collect()
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 3000 <= record_count.value < 3000 + n_tasks
    assert read_count.value <= 2 * (4 + n_tasks)


def test_revisit_with_mismatched_or_missing_response_raises(archive):
    store = Store(archive.as_uri())
    parts = sorted(
        tuple(part.values()) for part in pq.read_table(archive / "parts").to_pylist()
    )
    [(_, *location)] = CaptureIndex(store, parts).find(capture_prefix(PAGES[0][1], 0))
    revisit = {"url": "http://example.com/", "digest": "sha1:another"}
    with pytest.raises(ValueError, match="does not match"):
        list(read_captures(store, [(*location, revisit)]))
    with pytest.raises(ValueError, match="lacks the response"):
        list(read_captures(store, [(None, None, None, revisit)]))


def test_surt_key_reverses_host_and_canonicalizes_url():
    assert (
        to_surt_key("https://user@www.Blog.Example.com:443/A?y=1&x=2#top")
        == "com,example,blog)/a?x=2&y=1"
    )
    assert to_surt_key("example.com:8080") == "com,example:8080)/"


@given(st.text())
def test_surt_key_is_always_printable_ascii_without_whitespace(url):
    assert re.fullmatch(r"[!-~]+", to_surt_key(url))


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark), str(archive))


def test_empty_archive_has_no_captures(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert fetch_captures(make_pages_df(spark), str(tmp_path)).isEmpty()


def test_revisits_resolve_when_responses_exceed_lookup_limit(screening_spark, tmp_path):
    pages_df = screening_spark.range(500).selectExpr(
        "id AS page_id", "string(id) AS url", "string(id % 300) AS html"
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=1)
    actual = {
        row.page_id: (row.refers_to, row.html)
        for row in fetch_captures(pages_df, str(tmp_path)).collect()
    }
    assert actual == {
        page_id: (page_id + 300 if page_id < 200 else None, str(page_id % 300))
        for page_id in range(500)
    }
