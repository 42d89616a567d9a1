"""Tests for the ML models: holdout performance, data leakage, persistence and detection of injected patterns."""

import math
import random

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from crankwatch.functions.clock import timestamp_literal
from crankwatch.jobs import training
from crankwatch.models import faults, sequences
from crankwatch.models.outliers import OutlierModel
from crankwatch.models.regimes import cluster_operating_regimes
from crankwatch.models.remaining_life import (
    estimate_remaining_useful_life,
    estimate_wear_rates,
)
from crankwatch.sources.tables import clean_sensors, read_readings
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas, view
from tests.fleet import FAULT_VALUES, START, at, make_df, make_noisy_values, reading


@pytest.fixture(scope="module")
def readings(spark, larger_sample_dir):
    return read_readings(spark, larger_sample_dir)


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0), ([False, None], 0), ([True, True], 1)]
)
def test_classifier_predicts_base_rate_when_a_class_is_missing(spark, labels, share):
    model = faults.train_classifier(
        make_df(
            spark, [reading(i, fault_injected=label) for i, label in enumerate(labels)]
        )
    )
    assert (
        faults.classify(make_df(spark, [reading(9, rpm=None)]), model)
        .first()
        .fault_probability
        == share
    )


def test_outlier_model_detects_unlabelled_faults_and_can_be_reloaded(
    spark, readings, larger_sample_dir, tmp_path
):
    ranked_df = training.rank_outliers(readings.drop("fault_injected"), str(tmp_path))
    brute_force.unlabelled_outlier_scores(to_pandas(ranked_df), larger_sample_dir)
    rescored_df = OutlierModel.from_table(
        spark.read.parquet(f"{tmp_path}/model")
    ).score(readings.distinct())
    assert_same_rows(
        rescored_df.select("reading_id", "outlier_score"),
        ranked_df.select("reading_id", "outlier_score"),
    )


def test_clusters_regimes_within_single_rpm_band(spark):
    rows = [reading(i, temperature_exhaust=330.0 + 20 * (i % 3)) for i in range(12)]
    regimes = cluster_operating_regimes(make_df(spark, rows)).collect()
    assert sorted((row.temperature_exhaust, row.readings) for row in regimes) == [
        (330, 4),
        (350, 4),
        (370, 4),
    ]
    assert cluster_operating_regimes(
        make_df(spark, rows).where("temperature_exhaust < 360")
    ).isEmpty()


def make_steady_readings(
    rng: random.Random, engine_id: str, minutes, first_id: int = 0
) -> list[dict]:
    return [
        reading(
            first_id + i,
            minute,
            engine_id=engine_id,
            **make_noisy_values(rng, math.sin(minute / 37)),
        )
        for i, minute in enumerate(minutes)
    ]


def test_flags_oscillating_and_stuck_sensor_hours_without_critical_values(
    spark, tmp_path
):
    rows = make_steady_readings(random.Random(1), "A", range(300 * 60))
    for minute in range(60):
        rows[100 * 60 + minute]["pressure_lube"] = (
            4.22 + 0.55 * (-1) ** (minute // 5) + minute % 5 / 20
        )
        rows[200 * 60 + minute]["temperature_cooling"] = 77.5
    readings = make_df(spark, rows)
    hours = to_pandas(training.detect_anomalous_hours(readings, str(tmp_path)))

    flagged_hours = set(
        (hours[hours.is_unusual].hour_start - START.replace(tzinfo=None))
        // pd.Timedelta(hours=1)
    )
    assert {100, 200} <= flagged_hours
    assert len(flagged_hours) <= 4
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    assert_same_rows(
        sequences.score_patterns(
            sequences.build_hourly_patterns(readings), loaded_model
        ),
        hours,
    )


def test_flags_stuck_sensor_hours_in_sample_data_with_few_false_positives(
    readings, larger_sample_dir, tmp_path
):
    stuck_labels = view(
        larger_sample_dir,
        "SELECT engine_id, hour_start, bool_or(is_flat) AS is_frozen FROM (SELECT engine_id, sensor, "
        "date_trunc('hour', ts) AS hour_start, count(DISTINCT value) = 1 AS is_flat FROM cells GROUP BY ALL) "
        "GROUP BY ALL",
    )
    hours = (
        to_pandas(training.detect_anomalous_hours(readings, str(tmp_path)))
        .merge(stuck_labels)
        .query("peak_zscore < 3")
    )
    flag_rate = (
        hours.astype({"is_unusual": float}).groupby("is_frozen").is_unusual.mean()
    )
    assert flag_rate[True] >= 0.9
    assert flag_rate[False] <= 0.05


def test_flag_rate_is_higher_for_hours_labelled_abnormal_by_crew(
    spark, samples, tmp_path
):
    tables = ("trial_readings", "hour_reviews")
    trials_df, reviews_df = (
        spark.read.parquet(f"{samples}/sf0.1/{table}.parquet") for table in tables
    )
    unlabelled_df = clean_sensors(trials_df).selectExpr(
        "*", "boolean(NULL) AS fault_injected"
    )
    hours = to_pandas(
        training.detect_anomalous_hours(unlabelled_df, str(tmp_path))
    ).merge(to_pandas(reviews_df.dropna()))
    hours = hours.query("peak_zscore < 3 and coverage > 0.5").astype(
        {"is_unusual": float}
    )
    flag_rate = hours.groupby(hours.verdict != "normal").is_unusual.mean()
    assert flag_rate[True] >= 0.4
    assert flag_rate[False] <= 0.04


def test_remaining_useful_life_matches_injected_wear(spark):
    """Simulate 100 operating hours per engine, at ten hours a day, and predict when wear reaches its limit."""
    rng = random.Random(2)
    wear_profiles = {
        "fast": ("vibration_rms", 3.5 - 2.39, 160),
        "slow": ("vibration_rms", 3.5 - 2.39, 400),
    }
    wear_profiles |= {
        "leaking": ("pressure_lube", 3.5 - 4.22, 250),
        "worn out": ("temperature_exhaust", 380 - 350, 80),
    }
    wear_profiles |= {f"sound {i}": ("rpm", 0, 1) for i in range(4)}
    minutes = [day * 1440 + minute for day in range(10) for minute in range(600)]
    rows = []
    for engine_id, (sensor, drift_to_limit, life_hours) in wear_profiles.items():
        history = make_steady_readings(rng, engine_id, minutes, first_id=len(rows))
        rows += [
            {**row, sensor: row[sensor] + drift_to_limit * age / 60 / life_hours}
            for age, row in enumerate(history)
        ]
    rows.append(reading(-1, engine_id="new", ts=at(0)))
    estimates = to_pandas(
        estimate_remaining_useful_life(make_df(spark, rows))
    ).set_index("engine_id")

    for engine_id in ("fast", "slow", "leaking", "worn out"):
        sensor, _, life_hours = wear_profiles[engine_id]
        assert estimates.limiting_factor[engine_id] == sensor
        assert estimates.remaining_hours[engine_id] == pytest.approx(
            max(0, life_hours - 100), rel=0.2
        )
    healthy_engines = estimates.filter(like="sound", axis=0)
    assert (healthy_engines.trend == "not_significant").all() and (
        healthy_engines.remaining_hours_low > 1000
    ).all()
    assert list(estimates.trend[["fast", "worn out", "new"]]) == [
        "wearing",
        "worn_out",
        "too_little_history",
    ]


def test_wear_forecast_beats_no_drift_baselines_on_holdout_period(spark, samples):
    fleet_df = read_readings(spark, str(samples / "sf0.1"))
    is_train = f"ts < {timestamp_literal(at(24 * 60))}"
    train, holdout = (
        to_pandas(estimate_wear_rates(fleet_df.where(predicate)))
        for predicate in (is_train, f"NOT {is_train}")
    )
    indicators = train.merge(holdout, on=["engine_id", "sign"], suffixes=("", "_later"))
    indicators = indicators[indicators.is_significant & indicators.rate_later.notna()]
    forecast = (
        indicators.current_level + indicators.wear_rate * indicators.mean_clock_later
    )
    errors = (forecast - indicators.mean_level_later).abs()
    assert len(indicators) >= 20
    for baseline in (indicators.mean_level, indicators.current_level):
        assert (errors < (baseline - indicators.mean_level_later).abs()).mean() > 0.65


@pytest.mark.parametrize(("hours", "reason"), [(2, "no_model"), (8, None)])
def test_scores_partial_hours_and_reports_reason_for_unscored_hours(
    spark, tmp_path, hours, reason
):
    rows = make_steady_readings(
        random.Random(1), "A", [*range((hours - 1) * 60 + 20), 6000]
    )
    results = sorted(
        training.detect_anomalous_hours(make_df(spark, rows), str(tmp_path)).collect()
    )
    assert [hour.not_judged for hour in results] == [reason] * hours + [
        "too_few_values"
    ]
    assert [hour.is_unusual is None for hour in results] == [bool(reason)] * hours + [
        True
    ]
