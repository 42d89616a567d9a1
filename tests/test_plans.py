"""Tests for physical plans: column pruning, predicate pushdown, shuffle counts and JVM-only execution."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from crankwatch.plans.catalog import QUERIES
from crankwatch.sources.tables import read_readings
from crankwatch.staging import StagingArea
from tests.compare import get_physical_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("health_scores", 0),
        ("detect_anomalies", 0),
        ("range_violations", 0),
        ("enrich_uploaded_files", 0),
        ("csv_quality_report", 0),
        ("status_distribution", 1),
        ("anomaly_report", 1),
        ("recent_alerts", 1),
        ("health_timeline_points", 1),
        ("rolling_sensor_stats", 1),
        ("stuck_sensors", 2),
        ("reading_gaps", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    name, shuffles, spark, sample_dir, alongside
):
    def check_plan(name: str, shuffles: int) -> None:
        operators = extract_operators(
            get_physical_plan(QUERIES[name](spark, sample_dir))
        )
        assert operators.count("Exchange") == shuffles
        assert not [
            op
            for op in operators
            if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", op)
        ]

    alongside(check_plan)


def test_time_range_filter_is_pushed_down(spark, sample_dir):
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_physical_plan(QUERIES["time_slice"](spark, sample_dir)),
    )[0]
    assert (
        "GreaterThanOrEqual(ts" in pushed_filters
        and "LessThanOrEqual(ts" in pushed_filters
    )


def test_dataset_summary_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["dataset_summary"](spark, sample_dir))
    assert (
        "ReadSchema: struct<engine_id:string,ts:timestamp,fault_injected:boolean>"
        in plan
    )


def test_recent_alerts_are_scored_once_and_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["recent_alerts"](spark, sample_dir))
    operators = extract_operators(plan)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert plan.count("330.0") == 1


def test_staged_table_supports_pruning_and_pushdown_and_is_deleted_on_exit(
    spark, sample_dir
):
    with StagingArea(spark) as staging:
        staged_df = staging.stage(read_readings(spark, sample_dir))
        plan = get_physical_plan(staged_df.where("ts IS NULL").select("engine_id"))
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert (
        "ReadSchema: struct<engine_id:string,ts:timestamp>" in plan
        and "PushedFilters: [IsNull(ts)]" in plan
    )
    assert not any(file.exists() for file in files)
