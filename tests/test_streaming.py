"""Tests that streaming results match batch results despite late data, redeliveries, restarts and micro-batch replays."""

import os
import random
import shutil
import time
from pathlib import Path

import pytest

from crankwatch.plans.catalog import load_expected_sql
from crankwatch.sinks import table as tables
from crankwatch.sources.tables import clean_sensors, stream_readings
from crankwatch.streaming.alarms import HealthAlarm, MetricAlarm
from crankwatch.streaming.alerts import AlertBursts
from crankwatch.streaming.ingest import ReadingIngest
from crankwatch.streaming.statistics import MetricPublisher
from tests import fleet
from tests.compare import (
    count_bytes_read,
    get_data_file_mtimes,
    count_scanned_rows,
    to_pandas,
)
from tests.feeds import minutes_since_start
from tests.fleet import FAULT_VALUES, START, make_df, reading

MINUTES_PER_DAY = 24 * 60
SOURCE_TABLES = {
    "stream_health_alarm": "engine_readings",
    "stream_process_uploads": "upload_files",
    "stream_reprocess_replaced_files": "upload_files",
    "stream_failed_uploads": "upload_files",
    "stream_ingest_readings": "engine_readings",
    "stream_metric_alarm_windows": "metric_points",
    "stream_reading_metrics": "engine_readings",
    "stream_detect_anomalies": "engine_readings",
    "stream_engine_state": "engine_readings",
    "stream_running_baselines": "engine_readings",
    "stream_sliding_sensor_stats": "engine_readings",
    "stream_alert_bursts": "engine_readings",
}


def test_stream_rejects_mismatched_or_missing_checkpoint(spark, empty_dir, tmp_path):
    readings_df = stream_readings(spark, empty_dir)
    AlertBursts(spark, str(tmp_path)).catch_up(readings_df)
    with pytest.raises(FileExistsError, match="belongs to the stream AlertBursts"):
        HealthAlarm(spark, str(tmp_path)).start(readings_df)
    shutil.rmtree(tmp_path / "checkpoint")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        AlertBursts(spark, str(tmp_path)).start(readings_df)


def run_micro_batch(
    job, batch_id: int, rows: list[dict], table: str = "engine_readings"
):
    job.process(job.prepare(clean_sensors(make_df(job.spark, rows, table))), batch_id)
    return to_pandas(job.result())


def test_late_reading_moves_notification_to_later_day(spark, tmp_path):
    job = HealthAlarm(spark, str(tmp_path))
    fault_readings = [
        reading(minute, **FAULT_VALUES)
        for minute in (0, 3 * MINUTES_PER_DAY, 3 * MINUTES_PER_DAY + 5)
    ]
    before = run_micro_batch(
        job, 0, [*fault_readings, reading(6 * MINUTES_PER_DAY)]
    ).sort_values("window_start")
    assert list(zip(minutes_since_start(before.window_start), before.new_state)) == [
        (0, "ALARM"),
        (6 * MINUTES_PER_DAY, "OK"),
    ]

    unaffected_mtimes = get_data_file_mtimes(tmp_path / "notifications/day=2026-03-07")
    after = run_micro_batch(job, 1, [reading(1), reading(2)]).sort_values(
        "window_start"
    )
    assert list(zip(minutes_since_start(after.window_start), after.new_state)) == [
        (3 * MINUTES_PER_DAY, "ALARM"),
        (6 * MINUTES_PER_DAY, "OK"),
    ]
    assert (
        unaffected_mtimes
        and get_data_file_mtimes(tmp_path / "notifications/day=2026-03-07")
        == unaffected_mtimes
    )


@pytest.mark.parametrize("table", ["windows", "closing_states", "notifications"])
def test_replay_recovers_from_crash_between_alarm_table_writes(
    table, spark, tmp_path, alongside
):
    def simulate_crash(*args) -> None:
        raise InterruptedError

    def run(table: str) -> None:
        job = HealthAlarm(spark, str(tmp_path / table))
        run_micro_batch(
            job,
            0,
            [reading(0, **FAULT_VALUES), reading(MINUTES_PER_DAY, **FAULT_VALUES)],
        )
        late_readings = [
            reading(1),
            reading(2),
            reading(MINUTES_PER_DAY + 1, **FAULT_VALUES),
            reading(2 * MINUTES_PER_DAY),
        ]
        getattr(job, table)._publish = simulate_crash
        with pytest.raises(InterruptedError):
            run_micro_batch(job, 1, late_readings)
        transitions = run_micro_batch(
            HealthAlarm(spark, str(tmp_path / table)), 1, late_readings
        ).sort_values("window_start")
        assert list(
            zip(minutes_since_start(transitions.window_start), transitions.readings)
        ) == [(MINUTES_PER_DAY, 2), (2 * MINUTES_PER_DAY, 1)]

    alongside(run)


def test_late_alert_merges_sessions_across_midnight(spark, tmp_path):
    job = AlertBursts(spark, str(tmp_path))
    assert (
        len(
            run_micro_batch(
                job, 0, [reading(minute, **FAULT_VALUES) for minute in (-12, -9, 11)]
            )
        )
        == 2
    )
    for _ in range(2):
        merged = run_micro_batch(
            job,
            1,
            [reading(1, **FAULT_VALUES), reading(11, **FAULT_VALUES), reading(2)],
        )
        assert (
            minutes_since_start(merged.start_ts),
            minutes_since_start(merged.end_ts),
            list(merged.alerts),
        ) == ([-12], [11], [4])


def test_readings_with_null_timestamp_are_quarantined_once(spark, tmp_path):
    job = ReadingIngest(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        ingested = run_micro_batch(job, batch_id, [reading(1), reading(2, ts=None)] * 2)
    assert list(ingested.reading_id) == [1]
    assert [row.reading_id for row in job.quarantine.read().collect()] == [2]


def test_late_and_invalid_points_are_quarantined_with_reason(spark, tmp_path):
    job = MetricAlarm(spark, str(tmp_path))
    points = fleet.make_edge_case_tables()["metric_points"]
    windows = run_micro_batch(job, 0, points, "metric_points")
    quarantined = to_pandas(job.set_aside.read())
    health_point_ids = {
        point["point_id"] for point in points if point["metric_name"] == "HealthScore"
    }
    assert set(quarantined.reason) == {"late", "no_engine", "no_time", "no_value"}
    assert (quarantined.reason == "late").sum() == windows.late_points.sum()
    assert len(quarantined) + windows.timely_points.sum() == len(health_point_ids)


@pytest.mark.parametrize("job_class", [HealthAlarm, AlertBursts])
def test_late_row_rewrites_only_affected_day_and_shard(
    job_class, sharding_spark, tmp_path, alongside
):
    def run(job_class) -> None:
        output_dir = tmp_path / job_class.__name__
        job = job_class(sharding_spark, str(output_dir))
        history = [
            (engine, day * MINUTES_PER_DAY + 600)
            for engine in "ABCDEF"
            for day in range(4)
        ]
        run_micro_batch(
            job,
            0,
            [
                reading(n, minute, engine_id=engine, **FAULT_VALUES)
                for n, (engine, minute) in enumerate(history)
            ],
        )
        mtimes_before = get_data_file_mtimes(output_dir)
        run_micro_batch(job, 1, [reading(100, MINUTES_PER_DAY + 601, **FAULT_VALUES)])
        rewritten_dirs = {
            Path(name).parents[1]
            for name in mtimes_before.keys() - get_data_file_mtimes(output_dir).keys()
        }
        assert len({shard_dir.name for shard_dir in rewritten_dirs}) == 1
        assert {
            shard_dir.parent.name.partition("day=")[2] for shard_dir in rewritten_dirs
        } - {""} == {"2026-03-02"}

    alongside(run)


def test_alarm_state_persists_across_months_of_inactivity(spark, tmp_path):
    job = HealthAlarm(spark, str(tmp_path))
    run_micro_batch(
        job,
        0,
        [
            reading(0, **FAULT_VALUES),
            *(reading(days * MINUTES_PER_DAY, engine_id="B") for days in (35, 65, 95)),
        ],
    )
    transitions = run_micro_batch(job, 1, [reading(96 * MINUTES_PER_DAY)]).sort_values(
        "window_start"
    )
    assert list(transitions.new_state) == ["ALARM", "OK"]


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 3)
    job = ReadingIngest(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 3):
        ingested = run_micro_batch(job, batch_id, [reading(0), reading(batch_id)])
    assert sorted(ingested.reading_id) == [0, 1, 2, 3]
    assert len(get_data_file_mtimes(tmp_path / "readings")) == 1


def test_small_batch_scans_only_stored_points_in_its_time_ranges(spark, tmp_path):
    def make_batch(id_range: range):
        ts_expr = f"timestamp_millis({int(START.timestamp())}000L + 500 * id)"
        base_exprs = [
            "xxhash64(id) AS reading_id",
            "'A' AS engine_id",
            f"{ts_expr} AS ts",
            f"{ts_expr} AS received_at",
        ]
        sensor_exprs = [
            f"{value}D AS {sensor}" for sensor, value in fleet.HEALTHY_VALUES.items()
        ]
        return job.prepare(
            spark.range(id_range.start, id_range.stop).selectExpr(
                *base_exprs, *sensor_exprs
            )
        )

    job = MetricPublisher(spark, str(tmp_path))
    job.process(make_batch(range(100_000)), 0)
    new_df = make_batch(range(100_000, 100_200))
    duplicates_df = make_batch(range(7, 9)).union(make_batch(range(60_000, 60_001)))
    assert count_scanned_rows(job.points.table.read_around(new_df)) == 0
    assert (
        15
        <= count_scanned_rows(job.points.table.read_around(new_df.union(duplicates_df)))
        < 500_000 // 5
    )
    full_scan_bytes, new_scan_bytes, mixed_scan_bytes = (
        count_bytes_read(stored_df.select("reading_id"))
        for stored_df in (
            job.points.table.read(),
            *map(job.points.table.read_around, (new_df, new_df.union(duplicates_df))),
        )
    )
    assert (
        0 < new_scan_bytes < full_scan_bytes / 20
        and mixed_scan_bytes < full_scan_bytes / 2
    )
    job.process(new_df.union(duplicates_df), 1)
    assert (
        job.points.read().count()
        == to_pandas(job.result()).sample_count.sum()
        == 5 * 100_200
    )
