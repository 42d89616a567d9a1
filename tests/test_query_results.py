"""Test named queries against independent reference implementations."""

import pytest

from crankwatch.plans.catalog import QUERIES, load_expected_sql
from tests.brute_force import CHECKS
from tests.compare import assert_same_rows, run_sql, to_pandas

REFERENCE_SQL = load_expected_sql()

SPLITTING_QUERIES = [
    "sustained_shift_signals",
    "rolling_sensor_stats",
    "adaptive_baseline_anomalies",
    "anomaly_episodes",
    "time_in_status",
    "status_transitions",
    "smoothed_health",
    "reading_gaps",
    "stuck_sensors",
    "late_arrival_audit",
    "fault_alarm_coverage",
    "describe_by_label",
    "detector_holdout_check",
    "fill_sensor_dropouts",
    "stream_failed_uploads",
]


def assert_matches_reference(result_df, name: str, data_dir: str) -> None:
    if name in REFERENCE_SQL:
        assert_same_rows(result_df, run_sql(data_dir, REFERENCE_SQL[name]))
    else:
        CHECKS[name](to_pandas(result_df), data_dir)


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_query_matches_reference_when_groups_are_split_across_tasks(
    name, cramped_spark, awkward_dir, alongside
):
    alongside(
        lambda name: assert_matches_reference(
            QUERIES[name](cramped_spark, awkward_dir), name, awkward_dir
        )
    )
