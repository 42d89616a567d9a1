"""Tests for rollout and rollback of scoring settings in a versioned score store."""

from dataclasses import replace

import pytest

from crankwatch.jobs.rescoring import (
    ScoreVersions,
    roll_back_settings,
    roll_out_settings,
    widen_optimal_to_normal_range,
)
from crankwatch.settings import DEFAULT_SPECS
from tests.compare import get_data_file_mtimes
from tests.fleet import make_df, reading

MINUTES_PER_DAY = 24 * 60
WIDENED_SPECS = widen_optimal_to_normal_range(DEFAULT_SPECS)


@pytest.fixture
def store(spark, tmp_path) -> ScoreVersions:
    versions = ScoreVersions(spark, str(tmp_path))
    versions.add_version(DEFAULT_SPECS)
    versions.load(
        make_df(
            spark,
            [
                reading(1, rpm=105.0),
                reading(1, rpm=105.0),
                reading(MINUTES_PER_DAY, rpm=110.0),
            ],
        )
    )
    versions.register("current_scores")
    return versions


def read_scores(store: ScoreVersions) -> list[float]:
    """Read health scores through a new store instance, as another process would, and assert that the view matches."""
    reader = ScoreVersions(store.spark, store.folder.path.rpartition("/")[0])
    stored_rows, view_rows = (
        sorted(df.collect())
        for df in (reader.read(), store.spark.table("current_scores"))
    )
    assert stored_rows == view_rows
    return [row.health_score for row in stored_rows]


def test_rollout_and_rollback_switch_versions_and_reruns_leave_files_unchanged(
    spark, store, tmp_path
):
    old_version = store.current
    new_version = store.roll_out(WIDENED_SPECS)
    assert read_scores(store) == [100, 97.5]
    assert store.settings() == {old_version: DEFAULT_SPECS, new_version: WIDENED_SPECS}

    mtimes_before = get_data_file_mtimes(tmp_path)
    store.roll_out(WIDENED_SPECS)
    store.load(make_df(spark, [reading(1, rpm=105.0)]))
    store.make_current(store.previous)
    assert read_scores(store) == [95, 86]
    store.roll_out(WIDENED_SPECS)
    assert (
        read_scores(store) == [100, 97.5]
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )


def test_each_version_is_written_with_one_shuffle(spark, tmp_path, shuffles_per_write):
    versions = ScoreVersions(spark, str(tmp_path))
    old_version = versions.add_version(DEFAULT_SPECS)
    versions.load(make_df(spark, [reading(1), reading(1), reading(MINUTES_PER_DAY)]))
    new_version = versions.roll_out(WIDENED_SPECS)
    assert versions.read(old_version).count() == versions.read(new_version).count() == 2
    assert shuffles_per_write == [1, 1]


def test_interrupted_rollout_is_invisible_to_readers_and_can_be_retried(
    spark, store, monkeypatch
):
    def interrupt_update(**changes) -> None:
        raise InterruptedError

    rpm_only_specs = {
        sensor: replace(spec, weight=float(sensor == "rpm"))
        for sensor, spec in WIDENED_SPECS.items()
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store._record, "update", interrupt_update)
        store.roll_out(rpm_only_specs)
    assert read_scores(store) == [95, 86] and len(store.settings()) == 1

    store.load(make_df(spark, [reading(2)]))
    store.roll_out(rpm_only_specs)
    store.load(make_df(spark, [reading(3)]))
    assert (
        read_scores(store) == [100, 100, 100, 75]
        and store.read(store.previous).count() == 4
    )


def test_rollout_and_rollback_commands_require_only_the_store(
    spark, store, empty_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no other current version"):
        roll_back_settings(spark, str(tmp_path))
    store.roll_out(WIDENED_SPECS)
    changes_df = roll_out_settings(spark, str(tmp_path), specs_from=empty_dir)
    assert sorted(changes_df.collect()) == [
        ("A", "OPTIMAL", "GOOD", 1, 97.5, 86),
        ("A", "OPTIMAL", "OPTIMAL", 1, 100, 95),
    ]
    assert {
        row.new_status for row in roll_back_settings(spark, str(tmp_path)).collect()
    } == {"OPTIMAL"}
    with pytest.raises(FileNotFoundError, match="no version"):
        roll_back_settings(spark, str(tmp_path), version="unknown")
    with pytest.raises(FileNotFoundError, match="no scored readings"):
        roll_out_settings(spark, str(tmp_path / "elsewhere"), specs_from=empty_dir)
