"""Test the outputs and idempotency of the batch jobs."""

import gzip

import pytest

from crankwatch.analysis.scoring import with_health
from crankwatch.jobs import loading, metrics, reports
from crankwatch.jobs.history import CurrentReadings, ScoredHistory
from crankwatch.jobs.monitoring import run_monitoring
from crankwatch.jobs.retention import RetainedReadings
from crankwatch.plans.catalog import QUERIES
from crankwatch.sources.tables import read_readings
from tests.compare import assert_same_rows, get_data_file_mtimes, to_pandas
from tests.fleet import FAULT_VALUES, at, make_df, reading

MINUTES_PER_DAY = 24 * 60


def make_scored_df(spark, *rows):
    return with_health(make_df(spark, list(rows)))


def test_monitoring_job_writes_outputs_and_overwrites_them_on_rerun(
    spark, tmp_path, caplog
):
    readings_df = make_df(
        spark, [*map(reading, range(8)), reading(8, rpm=None), reading(9, ts=None)]
    )
    run_monitoring(readings_df, str(tmp_path))
    assert not (tmp_path / "session_metrics").exists()
    results_df = run_monitoring(readings_df, str(tmp_path), publish_metrics=True)

    assert results_df.select("total_readings", "min_health_score").collect() == [
        (9, 86.0)
    ]
    outputs = {
        name: spark.read.csv(f"{tmp_path}/{name}", header=True)
        for name in ("raw", "untimed", "enriched")
    }
    assert {name: df.count() for name, df in outputs.items()} == {
        "raw": 10,
        "untimed": 1,
        "enriched": 9,
    }
    assert {"ts", "rpm_zscore", "rpm_anomaly", "health_score", "health_status"} <= set(
        outputs["enriched"].columns
    )
    assert spark.read.parquet(f"{tmp_path}/session_metrics").count() == 6
    assert "null values (ts: 1, rpm: 1)" in caplog.text

    run_monitoring(readings_df, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/session_metrics").isEmpty()


def test_monitoring_job_compresses_raw_and_enriched_outputs(
    spark, sample_dir, tmp_path
):
    run_monitoring(read_readings(spark, sample_dir), str(tmp_path))
    for name in ("raw", "enriched"):
        compressed = [path.read_bytes() for path in (tmp_path / name).rglob("part-*")]
        decompressed = list(map(gzip.decompress, compressed))
        assert all(
            content.startswith(b"reading_id,engine_id,run_id,ts,")
            for content in decompressed
        )
        assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_dashboard_outputs_are_consistent(spark, sample_dir, tmp_path):
    summary_df = reports.refresh_dashboard(
        read_readings(spark, sample_dir), str(tmp_path)
    )
    totals_df, min_scores_df = (
        summary_df.select("engine_id", name)
        for name in ("total_readings", "min_health_score")
    )
    counts_df, alerts_df, timeline_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("status_counts", "recent_alerts", "timeline")
    )
    export_df = spark.read.csv(f"{tmp_path}/export", header=True)

    assert counts_df.count() == 5 * summary_df.count()
    assert_same_rows(
        counts_df.groupBy("engine_id").sum("readings").toDF(*totals_df.columns),
        totals_df,
    )
    assert_same_rows(
        export_df.where("ts IS NOT NULL")
        .groupBy("engine_id")
        .count()
        .toDF(*totals_df.columns),
        totals_df,
    )
    assert_same_rows(
        timeline_df.groupBy("engine_id")
        .min("health_score")
        .toDF(*min_scores_df.columns),
        min_scores_df,
    )
    alerts_per_engine = (
        to_pandas(counts_df.where("status_order >= 3"))
        .groupby("engine_id")
        .readings.sum()
    )
    assert alerts_df.count() == alerts_per_engine.clip(upper=15).sum()


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("job", "queries"),
    [
        (
            "dashboard_refresh",
            {"recent_alerts": "recent_alerts", "timeline": "health_timeline_points"},
        ),
        (
            "inspect_dataset",
            {"overview": "dataset_summary", "null_counts": "null_counts"},
        ),
    ],
)
def test_shared_scan_outputs_match_standalone_queries(
    job, queries, data, spark, sample_dir, awkward_dir, tmp_path, alongside
):
    def check(job: str, queries: dict[str, str], data: str) -> None:
        data_dir = sample_dir if data == "sample" else awkward_dir
        output_dir = f"{tmp_path}/{job}/{data}"
        QUERIES[job](spark, data_dir, output_dir)
        for name, query in queries.items():
            assert_same_rows(
                spark.read.parquet(f"{output_dir}/{name}"),
                QUERIES[query](spark, data_dir),
            )

    alongside(check)


def test_rerun_overwrites_only_affected_reports(spark, tmp_path):
    reports.write_daily_reports(
        make_scored_df(
            spark, reading(1), reading(2, engine_id="B"), reading(MINUTES_PER_DAY)
        ),
        str(tmp_path),
    )
    other_day_mtimes = get_data_file_mtimes(
        tmp_path / "reports/timelines/report_date=2026-03-02"
    )
    daily_stats_df = reports.write_daily_reports(
        make_scored_df(spark, reading(1), reading(3, **FAULT_VALUES)), str(tmp_path)
    )

    assert sorted(
        daily_stats_df.selectExpr(
            "engine_id", "day(report_date)", "optimal_count", "critical_count"
        ).collect()
    ) == [
        ("A", 1, 1, 1),
        ("A", 2, 1, 0),
        ("B", 1, 1, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/reports/timelines").count() == 4
    assert (
        get_data_file_mtimes(tmp_path / "reports/timelines/report_date=2026-03-02")
        == other_day_mtimes
    )


def test_weekly_percentiles_are_computed_from_stored_daily_aggregates(spark, tmp_path):
    reports.update_weekly_health_percentiles(
        make_scored_df(spark, reading(0, **FAULT_VALUES)), str(tmp_path)
    )
    weekly_df = reports.update_weekly_health_percentiles(
        make_scored_df(
            spark, reading(6 * MINUTES_PER_DAY), reading(7 * MINUTES_PER_DAY)
        ),
        str(tmp_path),
    )
    assert [(week.readings, week.p02) for week in sorted(weekly_df.collect())] == [
        (1, 2),
        (2, 2),
        (2, 100),
    ]


def test_republishing_reading_metrics_creates_no_duplicates(spark, tmp_path):
    metrics.publish_reading_metrics(
        make_scored_df(spark, reading(1), reading(2, rpm=None)), str(tmp_path)
    )
    points_df = metrics.publish_reading_metrics(
        make_scored_df(spark, reading(2, rpm=None), reading(3)), str(tmp_path)
    )
    assert sorted(points_df.groupBy("reading_id").count().collect()) == [
        (1, 5),
        (2, 4),
        (3, 5),
    ]


def test_republishing_session_metrics_replaces_all_points_for_run(spark, tmp_path):
    metrics.publish_session_metrics(
        make_scored_df(spark, reading(1), reading(2, run_id=2)), str(tmp_path)
    )
    metrics.publish_session_metrics(
        make_scored_df(spark, reading(1), reading(3, rpm=None)), str(tmp_path)
    )
    points_df = metrics.publish_session_metrics(
        make_df(spark, [reading(4, run_id=3)]), str(tmp_path)
    )
    assert sorted(
        points_df.where("published_at IS NOT NULL").groupBy("run_id").count().collect()
    ) == [(1, 6), (2, 7)]


def test_backfill_does_not_rewrite_other_partitions(spark, tmp_path):
    history = ScoredHistory(spark, str(tmp_path))
    history.load(make_scored_df(spark, reading(1), reading(MINUTES_PER_DAY)))
    first_day_mtimes = get_data_file_mtimes(
        tmp_path / "scored_readings/reading_date=2026-03-01"
    )
    for _ in range(2):
        history.load(
            make_scored_df(
                spark,
                reading(MINUTES_PER_DAY + 1),
                reading(MINUTES_PER_DAY + 1),
                reading(2 * MINUTES_PER_DAY),
            )
        )
    assert sorted(row.reading_id for row in history.read().collect()) == [
        1,
        MINUTES_PER_DAY,
        MINUTES_PER_DAY + 1,
        2 * MINUTES_PER_DAY,
    ]
    assert (
        first_day_mtimes
        and get_data_file_mtimes(tmp_path / "scored_readings/reading_date=2026-03-01")
        == first_day_mtimes
    )


def test_merge_keeps_corrections_across_out_of_order_and_repeated_loads(
    spark, tmp_path
):
    original = reading(9, 0)
    correction = reading(5, 0, rpm=None, received_at=at(30))
    current_readings = CurrentReadings(spark, str(tmp_path))
    for batch in ([correction], [original, reading(1)], [original, correction]):
        current_readings.merge(make_df(spark, batch))
    assert sorted(
        current_readings.read().select("reading_id", "rpm", "versions").collect()
    ) == [(1, 95, 1), (5, None, 2)]


def test_inspect_dataset_reports_null_counts_and_fault_rate(spark, tmp_path):
    rows = [
        reading(1, ts=None),
        reading(2, fault_injected=None),
        reading(32, fault_injected=True),
    ]
    loading.inspect_dataset(make_df(spark, rows), str(tmp_path))
    null_counts_df = spark.read.parquet(f"{tmp_path}/null_counts").where(
        "null_count > 0"
    )
    assert sorted(row.column_name for row in null_counts_df.collect()) == [
        "fault_injected",
        "ts",
    ]
    assert spark.read.parquet(f"{tmp_path}/overview").select(
        "duration_hours", "fault_rate"
    ).collect() == [(0.5, 0.5)]


def test_inspect_dataset_reports_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = make_df(spark, [reading(1)]).selectExpr(
        "* EXCEPT (rpm, ts)", "string(ts) AS ts"
    )
    with pytest.raises(
        ValueError,
        match="ts should be timestamp but is string; rpm should be double but is missing",
    ):
        loading.inspect_dataset(invalid_df, str(tmp_path))


@pytest.mark.parametrize("table", ["expired", "summaries", "raw"])
def test_interrupted_expiry_and_repeated_loads_count_each_value_once(
    table, spark, tmp_path, alongside
):
    def raise_interrupted(*args) -> None:
        raise InterruptedError

    def get_rpm_stats(store: RetainedReadings) -> tuple:
        return store.statistics().where("sensor = 'rpm'").first()[2:6]

    def check(table: str) -> None:
        root = tmp_path / table
        cutoff_date = at(MINUTES_PER_DAY).date()
        store = RetainedReadings(spark, str(root))
        initial_rows = [reading(1, rpm=90.0), reading(MINUTES_PER_DAY, rpm=92.0)]
        store.load(make_df(spark, initial_rows))
        store.expire(cutoff_date)
        assert not (root / "raw/day=2026-03-01").exists()
        store.load(make_df(spark, [*initial_rows, reading(2, rpm=94.0)]))
        retained_day_mtimes = get_data_file_mtimes(root / "raw/day=2026-03-02")
        getattr(store, table).rewrite = raise_interrupted
        with pytest.raises(InterruptedError):
            store.expire(cutoff_date)

        store = RetainedReadings(spark, str(root))
        assert sum(get_rpm_stats(store)[:2]) == 3
        store.load(make_df(spark, [reading(2, rpm=94.0), reading(3, rpm=96.0)]))
        store.expire(cutoff_date)
        store.expire(cutoff_date)
        assert get_rpm_stats(store) == pytest.approx((1, 3, 1, 93))
        assert (
            store.raw.read().count()
            == spark.read.parquet(str(root / "raw")).count()
            == 1
        )
        assert store.raw.periods() == ["2026-03-02"]
        assert (
            retained_day_mtimes
            and get_data_file_mtimes(root / "raw/day=2026-03-02") == retained_day_mtimes
        )

    alongside(check)


def test_expired_ids_are_stored_as_bitmaps_and_counted_once(spark, tmp_path):
    def make_readings_df(ids: range):
        return make_df(
            spark, [reading(1) | {"reading_id": reading_id} for reading_id in ids]
        )

    store = RetainedReadings(spark, str(tmp_path))
    for ids in (range(-128, 128, 3), range(-128, 128)):
        store.load(make_readings_df(ids))
        store.expire(at(MINUTES_PER_DAY).date())
    store.load(make_readings_df(range(-129, 129)))
    assert [row.id_bits for row in store.expired.read().collect()] == [-1] * 4
    assert set(store.statistics().select("raw_values", "expired_values").collect()) == {
        (2, 256)
    }
