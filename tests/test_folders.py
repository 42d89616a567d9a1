"""Test listing, loading and watching plain folders. All files, including the malformed ones, are synthetic."""

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest

from crankwatch.analysis.storage import get_latest_csv
from crankwatch.jobs.loading import load_csv_folder, load_uploads
from crankwatch.settings import BROADCAST_BYTES
from crankwatch.sources import folder_changes, listing
from crankwatch.sources.csv_folders import parse_folder, read_lines
from crankwatch.sources.folder_changes import FolderChangesReader
from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.listing import list_folder
from crankwatch.staging import StagingArea
from crankwatch.streaming.folder_watch import FolderWatcher
from tests import fleet
from tests.compare import assert_same_rows, to_pandas
from tests.fleet import make_df, make_upload


def write_file_atomically(folder: Path, key: str, content: str | bytes) -> Path:
    """Write to a hidden temporary file and rename it, so a running watcher never sees a partial file."""
    temp_path = (folder / key).with_name(".incoming")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(content.encode() if isinstance(content, str) else content)
    return temp_path.rename(folder / key)


@pytest.mark.parametrize("prefixes_per_task", [256, 2])
def test_listing_is_complete_regardless_of_prefixes_per_task(
    spark, tmp_path, monkeypatch, prefixes_per_task
):
    monkeypatch.setattr(listing, "PREFIXES_PER_TASK", prefixes_per_task)
    folder = tmp_path / "my bucket"
    sizes = {
        f"engine-data/month={n % 3}/day={n}/100% a+b é.csv": n % 4 for n in range(20)
    } | {"top.txt": 1}
    for key, size in sizes.items():
        os.utime(
            write_file_atomically(folder, key, "x" * size), (0, 1000 - len(key) - size)
        )
    write_file_atomically(folder, "_hidden/file.csv", "x")
    (folder / "nothing here").mkdir()

    objects_df = list_folder(spark, str(folder))
    assert sorted(objects_df.select("object_key", "size_bytes").collect()) == sorted(
        sizes.items()
    )
    latest_df = get_latest_csv(objects_df).selectExpr(
        "object_key", "size_bytes", "unix_seconds(last_modified)", "csv_objects"
    )
    assert latest_df.collect() == [
        ("engine-data/month=0/day=0/100% a+b é.csv", 0, 960, 20)
    ]


@pytest.mark.parametrize("is_cramped", [False, True])
def test_large_file_split_across_tasks_quarantines_same_rows(
    spark, tmp_path, alongside, is_cramped
):
    rpm_values = ["9 5", "95,1", "", *map(str, range(90, 100))]
    lines = [
        (
            f"{fleet.at(n):%Y-%m-%dT%H:%M:%S},{rpm_values[n % 13]}"
            if n % 17
            else "\r\nnoon"
        )
        for n in range(3000)
    ]
    texts = [
        upload["file_text"] for upload in fleet.make_edge_case_tables()["upload_files"]
    ]
    texts.append("\n" * 9000 + "\r\n".join(["timestamp,rpm", *lines]))

    def check(is_cramped: bool) -> None:
        session = spark.newSession()
        root = tmp_path / str(is_cramped)
        session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
        session.conf.set(BROADCAST_BYTES, "0" if is_cramped else "1000000")
        large_file = [
            write_file_atomically(root / "in", f"{i}.csv", text)
            for i, text in enumerate(texts)
        ][-1]
        assert (
            read_lines(HadoopFolder(session, str(large_file)))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 5
        )

        uploads_df = make_df(
            session,
            [make_upload(n, text, f"{n}.csv") for n, text in enumerate(texts)],
            "upload_files",
        )
        split_result_df = load_csv_folder(session, f"{root}/in", "A", f"{root}/split")
        assert_same_rows(
            split_result_df.drop("upload_id"),
            load_uploads(uploads_df, f"{root}/whole").drop("upload_id"),
        )
        quarantines = (
            pd.read_parquet(root / name / "quarantine") for name in ("split", "whole")
        )
        assert_same_rows(
            *(quarantine.drop(columns="upload_id") for quarantine in quarantines)
        )
        with StagingArea(session) as staging:
            parsed_pdf = to_pandas(parse_folder(session, f"{root}/in", "A", staging))
        assert parsed_pdf.line_id.is_unique
        assert set(
            (parsed_pdf.line_id - parsed_pdf.line_no)
            .groupby(parsed_pdf.upload_id)
            .nunique()
        ) == {1}

    alongside(check)


def micro_batches(
    source: FolderChangesReader, start_offset: dict | None = None
) -> Iterator[list[str]]:
    """Yield the sorted object keys that the source emits for each successive trigger."""
    start_offset = start_offset or source.initialOffset()
    while True:
        end_offset = source.latestOffset()
        batches = [
            batch
            for partition in source.partitions(start_offset, end_offset)
            for batch in source.read(partition)
        ]
        yield sorted(
            key for batch in batches for key in batch["object_key"].to_pylist()
        )
        start_offset = end_offset


def write_dated_files(folder: Path, months: int) -> list[str]:
    """Write ten daily files per month and return their keys, oldest first."""
    keys = [
        f"month={month:02}/day={day}/run.csv"
        for month in range(months)
        for day in range(10)
    ]
    for mtime, key in enumerate(keys, 1):
        os.utime(write_file_atomically(folder, key, "rpm"), (mtime, mtime))
    return keys


def test_micro_batch_lists_only_changed_prefixes(tmp_path):
    for key in ("a/1.csv", "b/1.csv", "b/2.csv", "b/deeper/1.csv"):
        write_file_atomically(tmp_path, key, "rpm")
    batches = micro_batches(FolderChangesReader(tmp_path.as_uri()))
    assert len(next(batches)) == 4 and next(batches) == []
    write_file_atomically(tmp_path, "b/1.csv", "")
    assert next(batches) == ["b/1.csv", "b/2.csv"]


@pytest.mark.parametrize("months", [5, 50])
def test_poll_has_constant_cost_and_detects_recent_partition_changes_immediately(
    tmp_path, monkeypatch, months
):
    keys = write_dated_files(tmp_path, months)
    list_calls = []
    original_list_prefix = listing.Bucket.list_prefix
    batches = micro_batches(FolderChangesReader(tmp_path.as_uri(), prefixes_per_look=4))
    assert next(batches) == keys

    monkeypatch.setattr(
        listing.Bucket,
        "list_prefix",
        lambda *args: list_calls.append(args) or original_list_prefix(*args),
    )
    assert next(batches) == [] and len(list_calls) == 10
    for key in (
        keys[-2],
        f"month={months - 1:02}/day=next/run.csv",
        "month=next/day=0/run.csv",
    ):
        write_file_atomically(tmp_path, key, "")
        assert next(batches) == [key]


def test_old_partition_changes_are_detected_once_within_scan_cycle_and_immediately_after_restart(
    tmp_path,
):
    keys = write_dated_files(tmp_path, 10)
    checkpoint_offset = FolderChangesReader(tmp_path.as_uri()).latestOffset()
    batches = micro_batches(FolderChangesReader(tmp_path.as_uri(), prefixes_per_look=8))
    assert next(batches) == keys

    changed_keys = sorted([*keys[::3], "month=02/day=late/deeper/run.csv"])
    for key in changed_keys:
        os.utime(write_file_atomically(tmp_path, key, ""), (1, 1))
    cycle_batches = [next(batches) for _ in range(111 // 8 + 1)]
    assert (
        sorted(key for batch in cycle_batches for key in batch)
        == changed_keys
        != cycle_batches[0]
    )
    assert (
        next(
            micro_batches(
                FolderChangesReader(tmp_path.as_uri(), prefixes_per_look=8),
                checkpoint_offset,
            )
        )
        == changed_keys
    )


def test_large_prefix_emits_only_changed_shard_and_misses_no_changes_when_resharding(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_changes, "_FILES_PER_LOT", 8)
    batches = micro_batches(FolderChangesReader(tmp_path.as_uri()))
    batch_sizes = []
    for i in range(200):
        write_file_atomically(tmp_path, f"{i}.csv", "rpm")
        assert f"{i}.csv" in (batch := next(batches))
        batch_sizes.append(len(batch))
    write_file_atomically(tmp_path, "7.csv", "")
    assert (
        "7.csv" in (batch := next(batches))
        and len(batch) < 16
        and sum(batch_sizes) < 10 * len(batch_sizes)
    )


def test_watcher_ingests_overwritten_and_truncated_files_and_isolates_failures(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    files = {
        "run.csv": "rpm\n95\n96\n",
        "engine_id=B/latin.csv": "rpm,°C\n".encode("latin-1"),
        "huge.csv": "rpm" * 99,
    }
    for key, content in files.items():
        write_file_atomically(input_dir, key, content)
    watcher = FolderWatcher(
        spark, str(input_dir), "A", str(tmp_path / "out"), max_file_bytes=100
    )
    query = watcher.start(watcher.changes(), every="50 milliseconds")

    def await_rpm_values() -> list[float]:
        # Wait twice: the first call may return after a poll that started before the latest file change.
        query.processAllAvailable()
        query.processAllAvailable()
        return sorted(line.rpm for line in watcher.store.lines.read().collect())

    try:
        assert await_rpm_values() == [95, 96]
        write_file_atomically(input_dir, "run.csv", "")
        write_file_atomically(
            input_dir, "engine_id=B/latin.csv", "rpm,°C\n91\n".encode("utf-8-sig")
        )
        assert await_rpm_values() == [91]
    finally:
        query.stop()
    columns = (
        "object_key",
        "engine_id",
        "size_bytes",
        "reason",
        "repaired_by IS NOT NULL",
    )
    assert sorted(watcher.ledger.read().selectExpr(*columns).collect()) == [
        ("engine_id=B/latin.csv", "B", 7, "bad_encoding", True),
        ("huge.csv", "A", 297, "too_large", False),
        ("run.csv", "A", 0, "blank", False),
    ]
    assert [entry.error for entry in sorted(watcher.result().collect())] == [
        None,
        "too_large",
        "blank file",
    ]
    assert watcher.ledger.outcomes.read().count() == 5


def test_watcher_records_outcomes_exactly_once_after_mid_batch_failure(spark, tmp_path):
    def raise_interrupted(*args) -> None:
        raise InterruptedError

    write_file_atomically(tmp_path / "in", "first.csv", "rpm\nfast\n")
    watcher = FolderWatcher(spark, str(tmp_path / "in"), "A", str(tmp_path / "out"))
    watcher.taken.upsert = raise_interrupted
    with pytest.raises(Exception, match="InterruptedError"):
        watcher.run(watcher.changes())
    write_file_atomically(tmp_path / "in", "later/second.csv", "rpm\n95\n")
    watcher = FolderWatcher(spark, str(tmp_path / "in"), "A", str(tmp_path / "out"))
    watcher.run(watcher.changes())
    outcomes_df = watcher.ledger.outcomes.read().select(
        "object_key", "outcome", "bad_line_no", "bad_sensor"
    )
    assert sorted(outcomes_df.collect()) == [
        ("first.csv", "failed", 2, "rpm"),
        ("later/second.csv", "success", None, None),
    ]
