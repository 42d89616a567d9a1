"""Test edge cases of baselines and z-scores."""

from datetime import timedelta

import pytest

from crankwatch.analysis.anomalies import anomaly_events
from crankwatch.analysis.baselines import Baselines, InitialWindowBaselines
from crankwatch.analysis.evaluation import summarize_holdout
from crankwatch.analysis.time_series import compute_rolling_stats
from crankwatch.functions.zscores import is_static_critical
from crankwatch.jobs.detection import (
    evaluate_on_holdout,
    load_baselines,
    write_anomaly_events,
    store_baselines,
)
from crankwatch.settings import DEFAULT_SPECS, Thresholds
from tests.fleet import make_df, reading


def make_rpm_df(spark, values, **overrides):
    return make_df(
        spark, [reading(i, rpm=value, **overrides) for i, value in enumerate(values)]
    )


@pytest.fixture(scope="module")
def unit_baselines(spark):
    """Fit an rpm baseline with mean 0 and standard deviation 1, so each value equals its z-score."""
    return Baselines.fit(make_rpm_df(spark, [-1.0, 0.0, 1.0]))


def test_thresholds_are_inclusive_and_use_unrounded_zscore(spark, unit_baselines):
    events_df = anomaly_events(
        unit_baselines.with_zscores(
            make_rpm_df(spark, [1.9999, -2.0, 2.9996, 3.0, None])
        )
    )
    assert [(row.zscore, row.severity) for row in sorted(events_df.collect())] == [
        (-2.0, "warning"),
        (3.0, "warning"),
        (3.0, "critical"),
    ]


def test_static_baselines_use_rounded_zscore(spark):
    spec = DEFAULT_SPECS["rpm"]
    readings_df = make_rpm_df(
        spark, [spec.static_mean + z * spec.static_std for z in (2.9994, 2.9996)]
    )
    assert [
        row.reading_id for row in readings_df.filter(is_static_critical(spec)).collect()
    ] == [1]


def test_zscores_with_zero_variance_undefined_and_missing_baselines(spark):
    train_df = make_df(spark, [reading(1), reading(2, pressure_lube=None)]).drop(
        "vibration_rms"
    )
    eval_df = make_df(
        spark,
        [reading(3, rpm=None, vibration_rms=50.0), reading(4, engine_id="unknown")],
    )
    fitted = Baselines.fit(train_df)
    for baselines in (fitted, Baselines.from_table(fitted.table())):
        known, unknown = sorted(baselines.with_zscores(eval_df).collect())
        assert (known.rpm_z, known.pressure_lube_z, known.vibration_rms_z) == (
            0,
            None,
            0,
        )
        assert unknown.rpm_z is None


def test_detection_raises_without_fitted_baselines(spark, tmp_path):
    with pytest.raises(ValueError, match="no baselines were fitted"):
        load_baselines(spark, str(tmp_path)).with_zscores(make_rpm_df(spark, [95.0]))


def test_warning_threshold_cannot_exceed_critical():
    with pytest.raises(ValueError, match="warning <= critical"):
        Thresholds(warning=3, critical=2)


def test_initial_window_is_quarter_of_history_capped_at_360_readings(spark):
    history_sizes = {"tiny": 3, "short": 43, "just under": 1439, "long": 1500}
    rows = [
        reading(size * 10_000 + i, i, engine_id=engine_id)
        for engine_id, size in history_sizes.items()
        for i in range(size)
    ]
    baselines_df = (
        InitialWindowBaselines(make_df(spark, rows)).table().filter("sensor = 'rpm'")
    )
    window_sizes = {row.engine_id: row.slice_rows for row in baselines_df.collect()}
    assert window_sizes == {"tiny": 0, "short": 10, "just under": 359, "long": 360}


def test_initial_window_boundary_can_split_duplicate_readings(spark):
    rows = [reading(1), *[reading(2, fault_injected=True)] * 5, reading(3)]
    summary = summarize_holdout(
        InitialWindowBaselines(make_df(spark, rows), limit=3, divisor=1).held_out()
    ).first()
    assert (summary.eval_readings, summary.eval_faults) == (4, 3)


def test_holdout_readings_are_excluded_from_baseline(spark, tmp_path):
    summary = evaluate_on_holdout(
        make_rpm_df(spark, [-1.0, 0.0, 1.0, *[50.0] * 9]),
        str(tmp_path),
        training_rows=3,
    ).first()
    report = (
        spark.read.parquet(f"{tmp_path}/holdout_report")
        .filter("sensor = 'rpm'")
        .first()
    )
    assert (summary.false_alarms, report.critical_count, report.max_zscore) == (
        9,
        9,
        50,
    )


def test_store_baselines_upserts_by_engine(spark, tmp_path):
    fleet_df = make_df(
        spark, [reading(i, engine_id=f"E{i}", rpm=90.0) for i in range(20)]
    )
    store_baselines(Baselines.fit(fleet_df), str(tmp_path))
    store_baselines(
        Baselines.fit(make_rpm_df(spark, [99.0], engine_id="E3")), str(tmp_path)
    )
    stored_rows = (
        load_baselines(spark, str(tmp_path)).table().filter("sensor = 'rpm'").collect()
    )
    assert {row.engine_id: row.baseline_mean for row in stored_rows} == {
        **{f"E{n}": 90 for n in range(20)},
        "E3": 99,
    }


def test_events_are_partitioned_by_severity_using_custom_thresholds(
    spark, unit_baselines, tmp_path
):
    write_anomaly_events(
        make_rpm_df(spark, [0.5, 1.0, 4.0, 5.0]),
        unit_baselines,
        str(tmp_path),
        Thresholds(1, 5),
    )
    for severity, expected in {"warning": [1, 4], "critical": [5]}.items():
        events_df = spark.read.parquet(f"{tmp_path}/anomaly_events/severity={severity}")
        assert sorted(row.zscore for row in events_df.collect()) == expected


def test_rolling_window_excludes_start_and_uses_given_duration(spark):
    readings_df = make_df(
        spark, [reading(minute, rpm=float(minute)) for minute in (0, 30, 60, 90)]
    ).drop("pressure_fuel")
    for window, expected_means in {
        timedelta(hours=1): [0, 15, 45, 75],
        timedelta(minutes=61): [0, 15, 30, 60],
    }.items():
        rows = sorted(compute_rolling_stats(readings_df, window).collect())
        assert [row.rpm_mean for row in rows] == expected_means
        assert [row.pressure_lube_std for row in rows] == [None, 0, 0, 0]
