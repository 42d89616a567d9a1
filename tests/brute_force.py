"""Single-machine reference checks for queries with no SQL equivalent. Each takes the result and the data directory."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest

from crankwatch.settings import SENSORS
from tests.compare import assert_same_rows, view

SPLIT_TIME = pd.Timestamp("2026-03-08")
SENSOR_COLUMNS = list(SENSORS)

CHECKS: dict[str, Callable[[pd.DataFrame, str], None]] = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def read_distinct_readings(data_dir: str) -> pd.DataFrame:
    readings = view(
        data_dir,
        "SELECT *, fault_injected::DOUBLE AS label FROM readings WHERE first_copy",
    )
    return readings.sort_values(["ts", "reading_id"])


def settings(data_dir: str) -> pd.DataFrame:
    return view(data_dir, "FROM sensor_specs").set_index("sensor").loc[SENSOR_COLUMNS]


def max_static_zscore(readings: pd.DataFrame, data_dir: str) -> pd.Series:
    specs = settings(data_dir)
    return (
        ((readings[SENSOR_COLUMNS] - specs.static_mean) / specs.static_std)
        .abs()
        .max(axis=1)
        .fillna(0)
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def f1(predictions: pd.Series, labels: pd.Series) -> float:
    return 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum())


def cusum(
    zscores, slack: float = 1.0, threshold: float = 10.0
) -> list[tuple[int, str, float]]:
    upper_sum = lower_sum = 0.0
    signals = []
    for index, z in enumerate(zscores):
        if math.isnan(z):
            continue
        upper_sum = max(0.0, upper_sum + z - slack)
        lower_sum = max(0.0, lower_sum - z - slack)
        if max(upper_sum, lower_sum) > threshold:
            signals.append(
                (
                    index,
                    "up" if upper_sum > threshold else "down",
                    max(upper_sum, lower_sum),
                )
            )
            upper_sum = lower_sum = 0.0
    return signals


@check
def smoothed_health(result, data_dir):
    readings = view(
        data_dir,
        "FROM scored WHERE first_copy AND ts IS NOT NULL ORDER BY ts, reading_id",
    )
    scores = readings.groupby("engine_id").health_score
    scaled_ewma = 1e6 * scores.transform(
        lambda series: series.ewm(alpha=0.1, adjust=False).mean()
    )
    readings["smoothed_score"] = scaled_ewma.round(4).round() / 1e6
    assert_same_rows(result, readings[result.columns])


@check
def sustained_shift_signals(result, data_dir):
    zscores = view(
        data_dir, "FROM zscores WHERE basis = 'distinct' ORDER BY ts, reading_id"
    )
    signals = [
        (series.index[index], direction, shift_sum)
        for _, series in zscores.groupby(["engine_id", "sensor"]).z
        for index, direction, shift_sum in cusum(series)
    ]
    signals_df = pd.DataFrame(
        signals, columns=["cell", "direction", "shift_sum"]
    ).set_index("cell")
    assert_same_rows(result, zscores.join(signals_df, how="inner")[result.columns])


@check
def enrich_uploaded_files(result, data_dir):
    zscore_exprs = ", ".join(
        f"max(static_z) FILTER (sensor = '{sensor}') AS {sensor}_zscore"
        for sensor in SENSORS
    )
    expected = view(
        data_dir,
        f"SELECT upload_id, timestamp_text, health_score, health_status, {zscore_exprs} FROM scored_lines "
        "JOIN upload_lines USING (upload_id, line_no) JOIN upload_cells USING (upload_id, line_no) "
        "GROUP BY upload_id, line_no, timestamp_text, health_score, health_status",
    )
    assert result.processed_at.notna().all()
    assert_same_rows(result.drop(columns="processed_at"), expected)


@check
def approx_sensor_quantiles(result, data_dir):
    grouped_values = (
        view(data_dir, "FROM cells WHERE value IS NOT NULL")
        .groupby(["engine_id", "sensor"])
        .value
    )
    assert len(result) == 5 * grouped_values.ngroups
    for key, estimates in result.sort_values("quantile").groupby(
        ["engine_id", "sensor"]
    ):
        values = grouped_values.get_group(key).to_numpy()
        assert list(estimates["quantile"]) == [0.01, 0.25, 0.5, 0.75, 0.99]
        assert estimates.estimate.is_monotonic_increasing
        for row in estimates.itertuples():
            assert row.value_count == len(values)
            assert (
                (values < row.estimate).mean() - 0.005
                <= row.quantile
                <= (values <= row.estimate).mean() + 0.005
            )


@check
def approx_fleet_coverage(result, data_dir):
    exact = view(
        data_dir,
        "SELECT period_label, count(*) AS readings, count(DISTINCT engine_id) AS engines, "
        "count(DISTINCT (engine_id, date_trunc('minute', ts))) AS engine_minutes "
        "FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period_label "
        "FROM readings WHERE ts IS NOT NULL) GROUP BY 1",
    ).set_index("period_label")
    estimated = result.set_index("period_label")
    assert estimated.readings.to_dict() == exact.readings.to_dict()
    assert (
        (estimated.loc[exact.index] - exact).abs() <= (0.05 * exact).clip(lower=2)
    ).all(axis=None)


@check
def clipped_baselines(result, data_dir):
    expected = []
    sensor_values = view(data_dir, "FROM cells WHERE first_copy AND value IS NOT NULL")
    for key, values in sensor_values.groupby(["engine_id", "sensor"]).value:
        inliers, iterations = values.to_numpy(), 0
        while iterations < 20 and inliers.min() < inliers.max():
            is_inlier = np.abs(inliers - inliers.mean()) < 3 * inliers.std(ddof=1)
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        if len(values) > 1:
            expected.append(
                (
                    *key,
                    len(values),
                    len(inliers),
                    iterations,
                    inliers.mean(),
                    inliers.std(ddof=1),
                )
            )
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


@check
def robust_wear_trends(result, data_dir):
    trends = result.set_index(["engine_id", "sensor"])
    sensor_values = view(
        data_dir, "FROM cells WHERE first_copy AND value IS NOT NULL AND ts IS NOT NULL"
    )
    expected_count = 0
    for key, series in sensor_values.groupby(["engine_id", "sensor"]):
        days = ((series.ts - series.ts.max()) / pd.Timedelta(days=1)).to_numpy()
        if len(series) >= 30 and days.min() <= -1:
            expected_count += 1
            _assert_minimizes_huber_loss(
                trends.loc[key],
                days,
                series.value.to_numpy(),
                series.static_std.iloc[0],
            )
    assert len(trends) == expected_count


def _assert_minimizes_huber_loss(trend, days, values, scale):
    def huber_loss(coefs):
        abs_residuals = np.abs(values - np.polyval(coefs, days))
        return np.where(
            abs_residuals <= scale,
            abs_residuals**2 / 2,
            scale * (abs_residuals - scale / 2),
        ).mean()

    best_coefs = np.polyfit(days, values, 1)
    for _ in range(60):
        best_coefs = np.polyfit(
            days,
            values,
            1,
            w=np.maximum(np.abs(values - np.polyval(best_coefs, days)), scale) ** -0.5,
        )
    assert trend.value_count == len(values)
    assert trend.mean_loss == pytest.approx(
        huber_loss([trend.slope_per_day, trend.current_level])
    )
    assert trend.mean_loss <= 1.001 * huber_loss(best_coefs) + 1e-12


@check
def multivariate_outliers(result, data_dir):
    readings = (
        read_distinct_readings(data_dir)
        .dropna(subset=SENSOR_COLUMNS)
        .assign(squared_distance=0.0)
    )
    scales = settings(data_dir).static_std
    for _, engine_readings in readings.groupby("engine_id"):
        points = (engine_readings[SENSOR_COLUMNS] / scales).to_numpy()
        normal_points = points[engine_readings.label == 0]
        if len(normal_points) >= 30:
            centred = points - normal_points.mean(axis=0)
            precision = np.linalg.inv(np.cov(normal_points.T) + 0.001 * np.eye(6))
            readings.loc[engine_readings.index, "squared_distance"] = (
                centred @ precision * centred
            ).sum(axis=1)
    assert_same_rows(
        result, readings.loc[readings.squared_distance > 22.458, result.columns]
    )


@check
def operating_regimes(result, data_dir):
    readings = (
        read_distinct_readings(data_dir)
        .query("label == 0")
        .dropna(subset=SENSOR_COLUMNS)
    )
    if len(readings.drop_duplicates(SENSOR_COLUMNS)) < 3:
        assert result.empty
        return
    scales = settings(data_dir).static_std
    regimes = result.sort_values("regime")
    points = readings[SENSOR_COLUMNS] / scales
    centroids = (regimes[SENSOR_COLUMNS] / scales).to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    clusters = points.groupby(squared_distances.argmin(axis=1))
    assert list(regimes.regime) == [1, 2, 3]
    assert regimes.rpm.is_monotonic_increasing
    assert list(regimes.readings) == list(clusters.size())
    assert np.linalg.norm(clusters.mean() - centroids, axis=1).max() <= 0.02
    rpm_bin_residuals = points - points.groupby(
        np.digitize(readings.rpm, [92.5, 97.5])
    ).transform("mean")
    assert (
        squared_distances.min(axis=1).sum()
        <= 1.01 * (rpm_bin_residuals**2).to_numpy().sum()
    )


@check
def learn_sensor_weights(result, data_dir):
    readings = read_distinct_readings(data_dir).dropna(
        subset=["label", *SENSOR_COLUMNS]
    )
    specs = settings(data_dir)
    if readings.label.nunique() < 2:
        assert result.empty
        return
    exceedance = np.maximum(
        specs.optimal_low - readings[SENSOR_COLUMNS],
        readings[SENSOR_COLUMNS] - specs.optimal_high,
    )
    features = (
        (exceedance / (specs.optimal_high - specs.optimal_low))
        .clip(0, 1)
        .assign(intercept=1.0)
    )
    x = features.to_numpy()
    ridge = np.diag([0.001] * 6 + [0])
    coefs = np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (p - readings.label) / len(x) + ridge @ coefs
        coefs -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)
    terms = result.set_index("term").loc[features.columns]
    assert len(result) == 7
    assert np.abs(terms.coefficient - coefs).max() <= 0.02
    assert list(terms.current_weight.fillna(-1)) == [*specs.weight, -1]
    assert set(terms.training_rows) == {len(readings)}


@check
def unlabelled_outlier_scores(result, data_dir):
    readings = read_distinct_readings(data_dir)
    assert_same_rows(
        result[["reading_id", "engine_id"]], readings[["reading_id", "engine_id"]]
    )
    ranked = readings.merge(result).sort_values(
        ["outlier_score", "reading_id"], ascending=[False, True]
    )
    assert np.isfinite(ranked.outlier_score).all()
    assert list(ranked.is_outlier) == [
        rank < math.ceil(3 * len(readings) / 100) for rank in range(len(readings))
    ]
    assert (
        ranked.groupby(SENSOR_COLUMNS, dropna=False).outlier_score.nunique() == 1
    ).all()
    ranked["peak"] = (
        (
            (ranked[SENSOR_COLUMNS] - readings[SENSOR_COLUMNS].mean())
            / readings[SENSOR_COLUMNS].std()
        )
        .abs()
        .max(axis=1)
    )
    labelled = ranked.dropna(subset=["label", *SENSOR_COLUMNS])
    if labelled.label.sum() >= 100:
        assert (
            roc_auc(labelled.outlier_score, labelled.label == 1)
            >= roc_auc(labelled.peak, labelled.label == 1) - 0.05
        )


@check
def fault_classifier(result, data_dir):
    readings = read_distinct_readings(data_dir)
    test = readings[readings.ts >= SPLIT_TIME]
    columns = ["reading_id", "engine_id", "ts", "fault_injected"]
    assert_same_rows(result[columns], test[columns])
    assert result.fault_probability.between(0, 1).all()
    assert (result.predicted_fault == (result.fault_probability >= 0.5)).all()
    labelled = test.dropna(subset="label").merge(result, on="reading_id")
    if min(labelled.label.sum(), readings[readings.ts < SPLIT_TIME].label.sum()) >= 100:
        is_fault = labelled.label == 1
        assert (
            f1(labelled.predicted_fault, is_fault)
            >= f1(max_static_zscore(labelled, data_dir) >= 3, is_fault) - 0.02
        )


@check
def fault_early_warning(result, data_dir):
    examples = view(
        data_dir,
        "SELECT *, coalesce(avg((fault_injected IS TRUE)::INT) OVER (PARTITION BY engine_id ORDER BY epoch_us(ts) "
        "RANGE BETWEEN 1 FOLLOWING AND 900000000 FOLLOWING) >= 0.25, false) AS fault_ahead "
        "FROM readings WHERE first_copy AND ts IS NOT NULL QUALIFY NOT fault_injected",
    )
    train = examples[examples.ts < SPLIT_TIME]
    test = examples[examples.ts >= SPLIT_TIME]
    assert_same_rows(
        result.drop(columns="risk"),
        test[["reading_id", "engine_id", "ts", "fault_ahead"]],
    )
    assert result.risk.between(0, 1).all()
    test = test.merge(result)
    positives = min(train.fault_ahead.sum(), test.fault_ahead.sum())
    if positives >= 200:
        assert (
            roc_auc(test.risk, test.fault_ahead)
            >= roc_auc(max_static_zscore(test, data_dir), test.fault_ahead) - 0.03
        )
    if positives >= 2000:
        base_rate = train.fault_ahead.mean()
        assert ((test.risk - test.fault_ahead) ** 2).mean() < (
            (base_rate - test.fault_ahead) ** 2
        ).mean()


@check
def sequence_pattern_anomalies(result, data_dir):
    hourly_counts = view(
        data_dir,
        "SELECT engine_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings, "
        "count(*) FILTER (fault_injected) AS faults FROM readings WHERE first_copy AND ts IS NOT NULL "
        "GROUP BY 1, 2",
    )
    assert_same_rows(result[hourly_counts.columns], hourly_counts)
    assert (result.is_unusual.isna() == result.not_judged.notna()).all()
    scored = result[result.not_judged.isna()]
    assert scored.pattern_score.notna().all()
    exceeds_threshold = (scored.pattern_score > scored.score_limit) | (
        scored.persistence > scored.persistence_limit
    )
    assert (scored.is_unusual == exceeds_threshold & (scored.peak_zscore < 3)).all()


@check
def remaining_useful_life(result, data_dir):
    engines = view(
        data_dir,
        "SELECT engine_id, count(DISTINCT date_trunc('minute', ts)) / 60 AS operating_hours "
        "FROM readings WHERE ts IS NOT NULL GROUP BY 1",
    )
    assert_same_rows(result[engines.columns], engines)
    estimated = result.dropna(subset="remaining_hours")
    assert (
        result.remaining_hours.notna() == result.trend.isin(["wearing", "worn_out"])
    ).all()
    assert estimated.limiting_factor.notna().all()
    assert estimated.remaining_hours_low.between(0, estimated.remaining_hours).all()
