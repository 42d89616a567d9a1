"""Tests for the health score: hand-calculated examples and invariants."""

import math
from dataclasses import replace

import pytest

from crankwatch.analysis.health_summaries import status_distribution
from crankwatch.analysis.scoring import with_health, with_score_breakdown
from crankwatch.functions.health import (
    health_status,
    kpi_status,
    report_tier,
    status_name,
    status_rank,
)
from crankwatch.operators.frames import create_local_df
from crankwatch.settings import DEFAULT_SPECS, SENSORS
from crankwatch.sources.tables import clean_sensors, read_specs
from tests.fleet import FAULT_VALUES, make_df, reading


def collect_score_breakdown(
    spark, *row_overrides: dict, specs=DEFAULT_SPECS, without=()
):
    df = make_df(
        spark, [reading(i, **overrides) for i, overrides in enumerate(row_overrides)]
    ).drop(*without)
    return sorted(with_score_breakdown(clean_sensors(df), specs).collect())


def test_default_specs_match_sample_data(spark, sample_dir):
    assert read_specs(spark, sample_dir) == DEFAULT_SPECS


def test_sensor_score_is_100_in_range_and_0_one_range_width_outside(spark):
    expected = {
        290.0: 0,
        310.0: 50,
        330.0: 100,
        350.0: 100,
        370.0: 100,
        390.0: 50,
        400.0: 25,
        450.0: 0,
        900.0: 0,
    }
    rows = collect_score_breakdown(
        spark, *({"temperature_exhaust": value} for value in expected)
    )
    assert [row.temperature_exhaust_score for row in rows] == list(expected.values())


def test_scores_healthy_single_fault_and_triple_fault_rows(spark):
    rows = collect_score_breakdown(
        spark,
        {},
        *({sensor: value} for sensor, value in FAULT_VALUES.items()),
        FAULT_VALUES,
    )
    assert [(row.penalty, row.health_score, row.health_status) for row in rows] == [
        (0, 100, "OPTIMAL"),
        (10, 65, "CAUTION"),
        (10, 65, "CAUTION"),
        (8, 72, "CAUTION"),
        (28, 2, "CRITICAL"),
    ]


def test_penalty_applies_only_when_sensor_score_is_below_20(spark):
    rows = collect_score_breakdown(
        spark, {"temperature_exhaust": 402.0}, {"temperature_exhaust": 402.02}
    )
    assert [(row.temperature_exhaust_score, row.penalty) for row in rows] == [
        (20, 0),
        (19.95, 10),
    ]


def test_penalises_missing_values_but_not_missing_columns(spark):
    assert [
        row.health_score
        for row in collect_score_breakdown(spark, {"rpm": None}, {"rpm": math.nan})
    ] == [86, 86]
    rows_without_rpm = collect_score_breakdown(
        spark, {}, {"temperature_exhaust": 390.0}, without=["rpm"]
    )
    assert [row.health_score for row in rows_without_rpm] == [100, 86.11]
    assert collect_score_breakdown(spark, {}, without=SENSORS)[0].health_score == 0


def test_score_never_increases_with_distance_from_optimal_range(spark):
    for direction in (1, -1):
        rows = collect_score_breakdown(
            spark,
            *({"pressure_lube": 4.3 + direction * step / 200} for step in range(400)),
        )
        scores = [row.health_score for row in rows]
        assert scores == sorted(scores, reverse=True)
        assert (scores[0], scores[-1]) == (100, 65)


def test_custom_specs_change_score(spark):
    specs = {
        **DEFAULT_SPECS,
        "rpm": replace(DEFAULT_SPECS["rpm"], optimal_low=100.0, optimal_high=110.0),
    }
    assert collect_score_breakdown(spark, {}, specs=specs)[0].health_score == 95


def test_spec_rejects_zero_width_optimal_range():
    with pytest.raises(ValueError, match="width"):
        replace(DEFAULT_SPECS["rpm"], optimal_low=100.0)


def test_with_health_adds_two_columns_and_can_be_reapplied(spark):
    readings = make_df(spark, [reading(1)])
    assert with_health(with_health(readings)).columns == [
        *readings.columns,
        "health_score",
        "health_status",
    ]


def test_boundary_scores_get_lower_status_for_readings_and_higher_for_averages(spark):
    expected = [
        (0.0, "CRITICAL", "CRITICAL", "CRITICAL"),
        (40.0, "CRITICAL", "ALERT", "CRITICAL"),
        (40.01, "ALERT", "ALERT", "CRITICAL"),
        (60 - 1e-12, "ALERT", "CAUTION", "CAUTION"),
        (60.0, "ALERT", "CAUTION", "CAUTION"),
        (75.0, "CAUTION", "GOOD", "GOOD"),
        (90.0, "GOOD", "OPTIMAL", "OPTIMAL"),
        (90.01, "OPTIMAL", "OPTIMAL", "OPTIMAL"),
    ]
    scores_df = create_local_df(spark, expected, "x double")
    assert (
        scores_df.selectExpr(
            "x", health_status("x"), kpi_status("x"), report_tier("x")
        ).collect()
        == expected
    )
    assert scores_df.filter(
        f"{health_status('x')} != {status_name(status_rank('x'))}"
    ).isEmpty()


def test_status_distribution_rejects_unscored_readings(spark):
    with pytest.raises(ValueError, match="with_health"):
        status_distribution(make_df(spark, [reading(1)]))
