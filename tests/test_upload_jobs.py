"""Tests for loading and processing uploaded files. The malformed files used here are synthetic."""

import json
import os
import time

import pandas as pd
import pytest

from crankwatch.jobs.failures import FailureTracker
from crankwatch.jobs.file_store import FileStore
from crankwatch.jobs.loading import load_csv_folder, load_uploads
from crankwatch.jobs.monitoring import monitor_csv_folder, monitor_uploads
from crankwatch.jobs.revisions import RevisionLog
from crankwatch.jobs.uploads import ProcessedFiles, process_notifications
from crankwatch.sources.tables import read_table
from crankwatch.streaming.folder_watch import process_csv_folder
from tests.compare import get_data_file_mtimes, view
from tests.fleet import HEADER, make_df, make_s3_event, make_upload

INPUT_KEY = "engine-data/year=2026/month=03/day=01/it's 100% (año).csv"
OUTPUT_KEY = INPUT_KEY.replace("engine-data", "processed")


def make_uploads_df(spark, *uploads):
    return make_df(spark, list(uploads), "upload_files")


def test_every_line_is_loaded_in_timestamp_order_or_quarantined(
    spark, awkward_dir, tmp_path, caplog
):
    loaded_df = load_uploads(
        read_table(spark, awkward_dir, "upload_files"), str(tmp_path)
    )
    quarantined = pd.read_parquet(tmp_path / "quarantine")
    lines = view(
        awkward_dir,
        "FROM upload_lines JOIN upload_files USING (upload_id) WHERE object_key LIKE '%.csv'",
    )

    assert loaded_df.count() + len(quarantined) == len(lines)
    assert set(quarantined.reason) == {"surplus_cells", "bad_number", "bad_time"}
    assert quarantined[["upload_id", "line_no", "line_text"]].notna().all(axis=None)
    assert pd.read_parquet(tmp_path / "readings").ts.is_monotonic_increasing
    assert "null values" in caplog.text


def test_csv_files_with_mixed_schemas_load_by_header(spark, tmp_path):
    (tmp_path / "in/engine_id=B").mkdir(parents=True)
    (tmp_path / "in/one.csv").write_text("rpm,timestamp\n91,2026-03-01 00:00:00\n")
    (tmp_path / "in/engine_id=B/two.csv").write_text(
        "timestamp,fault_injected,rpm\r\n2026-03-01T00:00:00Z,1,92"
    )
    (tmp_path / "in/report.html").write_text("<html>\n</html>")
    loaded_df = load_csv_folder(spark, str(tmp_path / "in"), "A", str(tmp_path / "out"))
    assert sorted(loaded_df.select("engine_id", "rpm", "fault_injected").collect()) == [
        ("A", 91, None),
        ("B", 92, True),
    ]


def test_monitoring_job_processes_csv_file_end_to_end(spark, tmp_path):
    speeds = [94, 95, 96, *[95] * 7, 97.5, 105]
    lines = [
        f"2026-03-01T00:{minute:02d}:00+00:00,{speed},{speed > 100}"
        for minute, speed in enumerate(speeds)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/run.csv").write_text(
        "\n".join(["timestamp,rpm,fault_injected", *reversed(lines), "noon,95,0"])
    )
    (summary,) = monitor_csv_folder(
        spark, str(tmp_path / "in"), "A", str(tmp_path / "out")
    ).collect()
    assert (
        summary.total_readings,
        summary.faults_injected,
        summary.warning_anomalies,
        summary.critical_anomalies,
    ) == (12, 1, 1, 1)
    assert (summary.min_health_score, summary.optimal_count) == (50, 11)
    assert list(pd.read_parquet(tmp_path / "out/quarantine").line_text) == ["noon,95,0"]


def test_monitoring_scores_by_header_flags_unevaluated_files_and_assigns_unique_ids(
    spark, tmp_path
):
    nan_lube_lines = [
        f"2026-03-01T00:0{minute}:00,95,350,77,NaN,9,2,False" for minute in range(8)
    ]
    unlabelled_lines = [f"2026-03-01T00:0{minute}:00,95" for minute in range(8)]
    uploads = make_upload(1, "\n".join([HEADER, *nan_lube_lines])), make_upload(
        1 + 2**40, "\n".join(["timestamp,rpm", *unlabelled_lines])
    )
    results_df = monitor_uploads(make_uploads_df(spark, *uploads), str(tmp_path))
    assert sorted(results_df.select("avg_health_score", "is_judged").collect()) == [
        (65, True),
        (100, False),
    ]
    assert (
        spark.read.csv(f"{tmp_path}/enriched", header=True)
        .select("reading_id")
        .distinct()
        .count()
        == 16
    )


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_csv_folder(spark, str(tmp_path / "nowhere"), "A", str(tmp_path / "out"))


def test_notification_writes_readable_output_and_isolates_malformed_file(
    spark, tmp_path
):
    valid_upload = make_upload(1, "rpm,remarks\n95,\n130,racing\n", INPUT_KEY)
    malformed_upload = make_upload(2, "rpm\n95\nERR\n")
    events_df = make_df(
        spark, [make_s3_event(1, malformed_upload, valid_upload)], "upload_events"
    )
    outcomes_df = process_notifications(
        events_df,
        make_uploads_df(
            spark, valid_upload, malformed_upload, make_upload(3, "rpm\n95\n")
        ),
        str(tmp_path),
    )
    assert [(row.error, row.output_key) for row in sorted(outcomes_df.collect())] == [
        ("bad_number in data line 2", None),
        (None, OUTPUT_KEY),
    ]

    store = ProcessedFiles(spark, str(tmp_path))
    lines = store.read_output("harbour", OUTPUT_KEY).orderBy("line_no").collect()
    assert [(line.health_status, line.rpm_zscore) for line in lines] == [
        ("OPTIMAL", -0.01),
        ("CRITICAL", 6.108),
    ]
    assert json.loads(lines[1].other_cells) == {"remarks": "racing"}
    entry, _ = store.manifest.read().orderBy("upload_id").collect()
    assert (entry.avg_health_score, entry.source, entry.processed_at) == (
        50,
        store.source,
        lines[0].processed_at,
    )
    assert entry.critical_sensors == [("rpm", 1, 6.108)]


def test_only_newer_version_overwrites_file_output(spark, tmp_path):
    store = ProcessedFiles(spark, str(tmp_path))

    def add_and_read_rpms(upload: dict) -> list[float]:
        store.add(make_uploads_df(spark, upload))
        return sorted(
            line.rpm for line in store.read_output("harbour", OUTPUT_KEY).collect()
        )

    assert add_and_read_rpms(make_upload(5, "rpm\n91\n92\n", INPUT_KEY, minute=1)) == [
        91,
        92,
    ]
    assert add_and_read_rpms(make_upload(4, "rpm\n93\n", INPUT_KEY, minute=3)) == [93]
    assert add_and_read_rpms(make_upload(6, "rpm\n94\n", INPUT_KEY, minute=2)) == [93]
    assert add_and_read_rpms(make_upload(7, "rpm\n1,2\n", INPUT_KEY, minute=4)) == []
    assert store.manifest.read().select("upload_id", "outcome").collect() == [
        (7, "failed")
    ]


def test_new_upload_does_not_rewrite_existing_files(spark, tmp_path):
    store = ProcessedFiles(spark, str(tmp_path))
    store.add(make_uploads_df(spark, make_upload(1, "rpm\n91\n")))
    mtimes_before = get_data_file_mtimes(tmp_path)
    store.add(make_uploads_df(spark, make_upload(2, "rpm\n92\n")))
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert sorted(line.rpm for line in store.lines.read().collect()) == [91, 92]


def test_rejects_output_path_under_input_path(spark, tmp_path):
    with pytest.raises(ValueError, match="output prefix"):
        ProcessedFiles(spark, str(tmp_path), output_prefix="engine-data/done")
    with pytest.raises(ValueError, match="outside the watched folder"):
        process_csv_folder(spark, str(tmp_path), "A", str(tmp_path / "done"))


def test_watched_folder_processes_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "first file.csv").write_text("rpm\n95\n")
    (initial_entry,) = process_csv_folder(
        spark, str(input_dir), "A", str(tmp_path / "out")
    ).collect()
    (input_dir / "second.csv").write_text("rpm\n105\n")
    first_entry, second_entry = sorted(
        process_csv_folder(spark, str(input_dir), "A", str(tmp_path / "out")).collect()
    )
    assert first_entry == initial_entry
    assert (
        first_entry.object_key,
        second_entry.object_key,
        second_entry.avg_health_score,
    ) == ("first file.csv", "second.csv", 50)


def test_watched_folder_ingests_overwritten_and_backdated_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "run.csv").write_text("rpm\n95\n96\n")
    process_csv_folder(spark, str(input_dir), "A", output_dir)
    for name in ("run.csv", "backlog.csv"):
        (input_dir / name).write_text("rpm\n95\n105\n105\n105\n")
        os.utime(input_dir / name, (time.time() - 30 * 86_400,) * 2)
    manifest_df = process_csv_folder(spark, str(input_dir), "A", output_dir)
    assert sorted(manifest_df.select("object_key", "total_rows").collect()) == [
        ("backlog.csv", 4),
        ("run.csv", 4),
    ]
    assert [row[4:] for row in RevisionLog(spark, output_dir).read().collect()] == [
        (3, 1, 100, 62.5)
    ]


def test_late_version_recomputes_diff_of_next_version(spark, tmp_path):
    revision_log = RevisionLog(spark, str(tmp_path))
    revision_log.add(
        make_uploads_df(
            spark,
            make_upload(1, "rpm\n91\n", INPUT_KEY, minute=1),
            make_upload(3, "rpm\n92\n93\n", INPUT_KEY, minute=3),
        )
    )
    revision_log.add(
        make_uploads_df(spark, make_upload(2, "rpm\n92\n", INPUT_KEY, minute=2))
    )
    changes_df = revision_log.read().select(
        "upload_id", "replaced_upload_id", "lines_added", "lines_removed"
    )
    assert sorted(changes_df.collect()) == [(2, 1, 1, 1), (3, 2, 1, 0)]


def test_failure_tracker_records_first_error_and_updates_on_late_versions(
    spark, tmp_path
):
    tracker = FailureTracker(spark, str(tmp_path))

    def add_and_read_failures(*uploads: dict) -> list[tuple]:
        tracker.add(
            make_uploads_df(spark, *uploads).selectExpr(
                "*", "octet_length(file_text) AS size_bytes"
            )
        )
        return sorted(
            tracker.read()
            .select("upload_id", "reason", "bad_line_no", "bad_sensor", "repaired_by")
            .collect()
        )

    malformed_upload = make_upload(
        2,
        "\r\nvibration_rms,remarks,rpm\r\n2,x,95\n\nlow,x,fast\n1,2,3,4\n",
        INPUT_KEY,
        minute=2,
    )
    assert add_and_read_failures(
        malformed_upload, make_upload(1, "rpm", INPUT_KEY, minute=1)
    ) == [(2, "bad_number", 5, "vibration_rms", None)]
    assert add_and_read_failures(make_upload(9, "rpm", INPUT_KEY, minute=9)) == [
        (2, "bad_number", 5, "vibration_rms", 9)
    ]
    assert add_and_read_failures(
        malformed_upload,
        make_upload(3, "rpm", INPUT_KEY, minute=2),
        make_upload(4, "rpm\nx,1", INPUT_KEY, minute=4),
    ) == [
        (2, "bad_number", 5, "vibration_rms", 3),
        (4, "surplus_cells", 2, None, 9),
    ]


def test_file_store_fetches_every_version_and_load_is_idempotent(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    first_upload = make_upload(2, ' "é" \r\n', INPUT_KEY, minute=1)
    second_upload = make_upload(1, "", INPUT_KEY, minute=2)
    store.load(make_uploads_df(spark, second_upload))
    store.load(make_uploads_df(spark, first_upload))
    mtimes_before = get_data_file_mtimes(tmp_path)
    store.load(make_uploads_df(spark, first_upload, second_upload))
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert [store.fetch("harbour", INPUT_KEY, version) for version in (1, 2, None)] == [
        first_upload["file_text"],
        "",
        "",
    ]
    with pytest.raises(FileNotFoundError):
        store.fetch("harbour", INPUT_KEY, 3)
