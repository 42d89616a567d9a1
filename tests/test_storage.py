"""Tests for partitioned tables, the data lake and the shared directory: rewrites, crash recovery and round trips."""

from itertools import count, groupby
from types import SimpleNamespace

import pytest

from crankwatch.analysis.scoring import with_health
from crankwatch.jobs import archive
from crankwatch.jobs.file_store import FileStore
from crankwatch.operators.frames import create_local_df
from crankwatch.operators.spans import MAX_RANGES, build_time_range_predicate
from crankwatch.session import CHECKPOINT_DIR, get_shared_dir, new_work_dir
from crankwatch.settings import SHARD_BYTES
from crankwatch.sinks.exports import read_export, save_export
from crankwatch.sinks.files import save_output
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    get_data_file_mtimes,
    count_listed_files,
    get_physical_plan,
)
from tests.fleet import FAULT_VALUES, make_df, reading, make_upload

MINUTES_PER_DAY = 24 * 60
FIELDS = "id int, note string, shard int"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def rows(spark, *values):
    return create_local_df(spark, values, FIELDS)


@pytest.fixture(params=["parquet", "csv"])
def table(spark, tmp_path, request):
    table = PartitionedTable(spark, str(tmp_path), FIELDS, request.param)
    table.upsert(rows(spark, (1, "one", 0), (2, "", 0), (3, None, 1)), ["id"])
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path / "shard=1")
    table.upsert(rows(spark, (1, "new", 0), (4, "four", 2)), ["id"])
    assert sorted(table.read().collect()) == [
        (1, "new", 0),
        (2, "", 0),
        (3, None, 1),
        (4, "four", 2),
    ]
    assert get_data_file_mtimes(tmp_path / "shard=1") == mtimes_before
    assert not get_data_file_mtimes(tmp_path / "_staged")


def test_upsert_appends_new_keys_without_rewriting_files(spark, table, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path)
    table.upsert(rows(spark, (4, "four", 0)), ["id"])
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert table.read(["0"]).count() == 3


def test_table_preserves_initial_shard_count(spark, sharding_spark, tmp_path):
    for session, note in ((sharding_spark, "old"), (spark, "new")):
        table = PartitionedTable(
            session,
            str(tmp_path),
            "id int, note string",
            shard_by=["id"],
            by_period=False,
        )
        table.upsert(session.range(20).selectExpr("id", f"'{note}' AS note"), ["id"])
    assert table.partitions() == {"0", "1", "2"}
    assert sorted(table.read().collect()) == [(row_id, "new") for row_id in range(20)]


@pytest.mark.parametrize("by_period", [True, False])
def test_upsert_reshards_large_period_to_limit_later_rewrites(
    spark, tmp_path, by_period
):
    session = spark.newSession()
    session.conf.set(SHARD_BYTES, "100000")

    def open_table() -> PartitionedTable:
        return PartitionedTable(
            session,
            str(tmp_path),
            "id int, note string, day string",
            shard_by=["id"],
            by_period=by_period,
        )

    initial_df = session.range(20_000).selectExpr(
        "int(id)", "md5(string(id)) AS note", "if(id < 9, 'calm', 'busy') AS day"
    )
    updated_df = initial_df.selectExpr(
        "id", "if(id IN (10, 11), 'new', note) AS note", "day"
    )
    open_table().replace(initial_df)
    open_table().upsert(updated_df.filter("id = 10"), ["id"])
    resharded_partitions = open_table().partitions()
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert resharded_partitions == (
        {"calm/0", *(f"busy/{n}" for n in range(8))}
        if by_period
        else set(map(str, range(8)))
    )

    open_table().upsert(updated_df.filter("id = 11"), ["id"])
    assert (
        len(
            [
                name
                for name in mtimes_before.keys() - get_data_file_mtimes(tmp_path).keys()
                if "piece=" in str(name)
            ]
        )
        == 1
    )
    assert open_table().partitions() == resharded_partitions
    assert open_table().read_around(updated_df.filter("id = 11")).count() < 3000
    assert_same_rows(open_table().read(), updated_df)
    if by_period:
        assert open_table().same_shards(["busy/5"], ["busy", "calm"]) == {
            "busy/5",
            "calm/0",
        }
        assert (
            open_table().same_shards(["calm/0"], ["busy", "calm"])
            == resharded_partitions
        )


def test_skewed_key_does_not_trigger_repeated_resharding(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SHARD_BYTES, "100000")
    table = PartitionedTable(
        session, str(tmp_path), "id int, note string", shard_by=["id"], by_period=False
    )
    for _ in range(4):
        table.replace(
            session.range(20_000).selectExpr("7 AS id", "md5(string(id)) AS note")
        )
    assert len(table.partitions_of(session.range(1000))) == 8


def test_rewrite_can_empty_partition(table):
    table.rewrite({"0"}, lambda df: df.filter("id > 2"))
    assert table.read().collect() == [(3, None, 1)]


def test_staging_failure_leaves_table_unchanged(table):
    rows_before = sorted(table.read().collect())
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(
            {"0"}, lambda df: df.filter("assert_true(id < 2, 'stopped') IS NULL")
        )
    table.recover()
    assert sorted(table.read().collect()) == rows_before


CHANGED_ROWS = (1, "new", 0), (4, "four", 1), (5, "five", 2)
OLD_NOTES = ("one", "", None)
NEW_NOTES = ("new", "", None, "four", "five")


def notes(df) -> tuple:
    return tuple(row.note for row in sorted(df.collect()))


@pytest.mark.parametrize("is_restarted", [False, True])
def test_upsert_is_atomic_for_readers(spark, table, monkeypatch, is_restarted):
    def open_table() -> PartitionedTable:
        return PartitionedTable(spark, table.folder.path, FIELDS, table.file_format)

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(*args):
            result = original_method(*args)
            if method_name != "sql" or args[1].startswith("ALTER"):
                path_snapshots.append(notes(open_table().read()))
                view_snapshots.append(notes(spark.table("notes")))
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    path_snapshots = []
    view_snapshots = []
    writer = open_table() if is_restarted else table
    writer.register("notes")
    spy_targets = {
        "write_bytes": HadoopFolder,
        "move_to": HadoopFolder,
        "remove": HadoopFolder,
        "_empty": PartitionedTable,
        "sql": type(spark),
    }
    for method_name, cls in spy_targets.items():
        spy_on(cls, method_name)
    writer.upsert(rows(spark, *CHANGED_ROWS), ["id"])
    for snapshots in (path_snapshots, view_snapshots):
        assert len(snapshots) >= 10 and [state for state, _ in groupby(snapshots)] == [
            OLD_NOTES,
            NEW_NOTES,
        ]


@pytest.mark.parametrize(
    "whole_writes, expected", [(0, OLD_NOTES), (1, OLD_NOTES), (2, NEW_NOTES)]
)
def test_partial_write_leaves_table_consistent_and_next_write_recovers(
    spark, tmp_path, monkeypatch, whole_writes, expected
):
    original_write = HadoopFolder.write_bytes
    write_counter = count()

    def crash_mid_write(file: HadoopFolder, content: bytes) -> None:
        should_crash = next(write_counter) == whole_writes
        original_write(file, content[: len(content) // 2] if should_crash else content)
        if should_crash:
            raise SimulatedCrash

    PartitionedTable(spark, str(tmp_path), FIELDS).replace(
        rows(spark, (1, "one", 0), (2, "", 0), (3, None, 1))
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFolder, "write_bytes", crash_mid_write)
        PartitionedTable(spark, str(tmp_path), FIELDS).upsert(
            rows(spark, *CHANGED_ROWS), ["id"]
        )
    table = PartitionedTable(spark, str(tmp_path), FIELDS)
    assert notes(table.read()) == expected
    table.append(rows(spark, (6, "six", 0)), batch_id=0)
    assert (
        notes(table.read())
        == notes(spark.read.parquet(str(tmp_path)))
        == (*expected, "six")
    )


def test_export_stays_readable_until_replacement_is_complete(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, f"{tmp_path}/notes")
    save_export(rows(spark, (1, "one", 0)), str(tmp_path), "notes")
    with pytest.raises(Exception, match="stopped"):
        save_export(
            spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL"),
            str(tmp_path),
            "notes",
        )
    assert read_export(spark, f"{tmp_path}/notes").collect() == [(1, "one", 0)]
    save_export(spark.range(1), str(tmp_path), "notes")
    assert read_export(spark, f"{tmp_path}/notes").collect() == [(0,)]


def test_time_range_predicate_covers_all_timestamps_within_max_ranges(spark):
    timestamps_df = spark.range(20_000).selectExpr(
        "timestamp_seconds((id DIV 200) * 1000000 + id * 61 - 5000000) AS ts"
    )
    predicate = build_time_range_predicate(timestamps_df, "ts")
    assert (
        predicate.count(" OR ") == MAX_RANGES - 1
        and timestamps_df.filter(predicate).count() == 20_000
    )
    assert timestamps_df.filter(
        build_time_range_predicate(timestamps_df.filter("false"), "ts")
    ).isEmpty()


def test_csv_lake_round_trip_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    readings_df = read_table(spark, awkward_dir, "engine_readings")
    for _ in range(2):
        lake = archive.store_raw_readings(readings_df, str(tmp_path), "raw")
    assert_same_rows(lake.read().select(*readings_df.columns), readings_df, tolerance=0)
    sample_file = next((tmp_path / "raw/year=2026/month=03/day=01").rglob("*.csv"))
    assert sample_file.read_text().startswith("reading_id,engine_id,run_id,ts,")


def test_named_load_overwrites_only_its_own_rows_within_day(spark, tmp_path):
    for load_name, reading_id in (
        ("first watch", 1),
        ("second watch", 2),
        ("second watch", 3),
    ):
        lake = archive.store_raw_readings(
            make_df(spark, [reading(reading_id)]), str(tmp_path), load=load_name
        )
    assert sorted(lake.read().select("reading_id", "load").collect()) == [
        (1, "first watch"),
        (3, "second watch"),
    ]


@pytest.mark.parametrize(
    "order", ["archive first second first", "second first archive grown"]
)
def test_archive_and_multiple_loads_share_root(spark, tmp_path, order):
    reading_ids_by_load = {"first": [1, 1, 2], "second": [3], "grown": [1, 1, 2, 3]}
    for step in order.split():
        if step == "archive":
            archive.archive_latest_runs(
                with_health(make_df(spark, [reading(9)])), str(tmp_path)
            )
        else:
            lake = archive.store_raw_readings(
                make_df(spark, list(map(reading, reading_ids_by_load[step]))),
                str(tmp_path),
            )
    assert sorted(row.reading_id for row in lake.read().collect()) == [1, 1, 2, 3]
    archived_df = archive.open_readings_archive(spark, str(tmp_path)).read()
    assert archived_df.select("reading_id", "health_score").collect() == [(9, 100)]


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    unmanaged_file = tmp_path / "engine-data/year=2026/month=03/day=01/upload.csv"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("rpm")
    readings_df = make_df(spark, [reading(1)])
    with pytest.raises(FileExistsError, match="did not write"):
        archive.store_raw_readings(readings_df, str(tmp_path))
    with pytest.raises(FileExistsError, match="did not write"):
        save_output(readings_df, str(tmp_path), "engine-data")
    assert unmanaged_file.read_text() == "rpm"


def test_lake_requires_root_path(spark):
    with pytest.raises(ValueError, match="root"):
        archive.store_raw_readings(make_df(spark, [reading(1)]), "")


def test_monthly_average_prunes_partitions(spark, tmp_path):
    lake = archive.store_scored_readings(
        with_health(make_df(spark, [reading(-5, **FAULT_VALUES), reading(5)])),
        str(tmp_path),
    )
    for path in (tmp_path / "processed/year=2026/month=02").rglob("*.parquet"):
        # Deliberately corrupt the file so that the query fails if it is scanned.
        path.write_text("not Parquet")
    average_df = archive.query_monthly_average(lake, 2026, 3, view="lake_under_test")
    assert "(month" in get_physical_plan(average_df).split("PartitionFilters")[1]
    assert average_df.collect() == [("2026", "03", 1, 100.0)]
    assert spark.sql(
        "SELECT day FROM lake_under_test WHERE month = '03'"
    ).collect() == [("01",)]


def test_monthly_query_lists_only_files_in_requested_month(spark, tmp_path):
    history_df = with_health(
        make_df(spark, [reading(day * MINUTES_PER_DAY) for day in range(-20, 3)])
    )
    archive.store_scored_readings(history_df, str(tmp_path / "my lake"))
    lake = archive.store_scored_readings(
        history_df.filter("reading_id = 0"), str(tmp_path / "my lake"), load="50% a=b"
    )
    listed_before = count_listed_files(spark)
    assert (
        archive.query_monthly_average(lake, 2026, 3, view="lake_under_test")
        .first()
        .readings
        == 4
    )
    assert count_listed_files(spark) - listed_before == 4


def test_load_and_fetch_list_only_relevant_day_partitions(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [
                make_upload(day, f"day {day}", "a.csv", day * MINUTES_PER_DAY)
                for day in range(20)
            ],
            "upload_files",
        )
    )
    listed_before = count_listed_files(spark)
    store.load(
        make_df(
            spark,
            [make_upload(99, "again", "a.csv", 3 * MINUTES_PER_DAY + 1)],
            "upload_files",
        )
    )
    assert count_listed_files(spark) - listed_before == 1
    assert (
        store.fetch("harbour", "engine-data/year=2026/month=03/day=04/a.csv", 1)
        == "day 3"
    )
    assert count_listed_files(spark) - listed_before == 1 + 2


def test_archiving_adds_new_runs_and_preserves_existing_runs(spark, tmp_path):
    first_batch = [
        reading(1, run_id=1),
        reading(2, run_id=2),
        reading(3, run_id=2, **FAULT_VALUES),
    ]
    for batch in (first_batch, first_batch, [reading(4, engine_id="a", run_id=2)]):
        tags_df = archive.archive_latest_runs(
            with_health(make_df(spark, batch)), str(tmp_path), source="night-shift"
        )
    assert sorted(
        tags_df.select("engine_id", "readings", "avg_health_score", "source").collect()
    ) == [
        ("A", 2, 51.0, "night-shift"),
        ("a", 1, 100.0, "night-shift"),
    ]
    archived_df = spark.read.csv(f"{tmp_path}/engine-data", header=True)
    assert sorted(
        row.reading_id for row in archived_df.filter("ts IS NOT NULL").collect()
    ) == ["2", "3", "4"]
    listing = spark.read.parquet(f"{tmp_path}/archive_listing").collect()
    assert {row.object_key for row in listing} == set(
        get_data_file_mtimes(tmp_path / "engine-data")
    )


def test_work_dir_is_under_session_shared_dir(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR))


def test_cluster_requires_configured_shared_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=stub_context))
