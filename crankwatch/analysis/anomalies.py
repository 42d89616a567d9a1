"""Z-score anomaly flags, events and reports. ``zscored`` is the output of ``Baselines.with_zscores``."""

from datetime import timedelta

from pyspark.sql import DataFrame

from crankwatch.analysis.baselines import IS_NORMAL, InitialWindowBaselines
from crankwatch.functions.clock import MINUTE, elapsed_micros, to_micros
from crankwatch.functions.moments import Moments
from crankwatch.functions.numeric import double, round_half_even
from crankwatch.functions.zscores import (
    max_abs_zscore,
    reaches_threshold,
    severity,
    static_zscore,
)
from crankwatch.operators.cusum import detect_cusum_signals
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    top_n_per_group,
    get_sensor_columns,
    stack_expr,
    stack_sensors_expr,
)
from crankwatch.operators.slices import SLICE, with_slices
from crankwatch.operators.spells import (
    FIRST_READING,
    StreakAggregate,
    find_sensor_streaks,
)
from crankwatch.operators.trailing import with_trailing_moments
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    READING_ORDER,
    Specs,
    Thresholds,
)
from crankwatch.sources.tables import filter_timestamped

MAX_EPISODE_GAP = 5 * MINUTE
MIN_SUSTAINED_DURATION = 5 * MINUTE


def anomaly_columns(
    zscored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[str]:
    """Return expressions for ``<sensor>_zscore`` (three decimals) and ``<sensor>_anomaly`` (from the unrounded z)."""
    return expand_per_sensor(
        f"{round_half_even('<s>_z', 3)} AS <s>_zscore",
        f"{reaches_threshold('<s>_z', thresholds.warning)} AS <s>_anomaly",
        sensors=get_sensor_columns(zscored),
    )


def with_static_zscores(readings: DataFrame, specs: Specs = DEFAULT_SPECS) -> DataFrame:
    """Add ``<sensor>_zscore`` against the static baselines, which need no history."""
    return readings.selectExpr(
        "*",
        *(
            f"{static_zscore(specs[s])} AS {s}_zscore"
            for s in get_sensor_columns(readings)
        ),
    )


def count_sensors_reaching_threshold(zscored: DataFrame, threshold: float) -> str:
    """Return a SQL expression counting a reading's sensors with an absolute z-score of at least ``threshold``."""
    flags = [
        f"int({reaches_threshold(f'{sensor}_z', threshold)})"
        for sensor in get_sensor_columns(zscored)
    ]
    return f"({' + '.join(flags)})"


def anomaly_events(
    zscored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per reading and anomalous sensor, with the severity and the value rounded to two decimals."""
    return _build_anomaly_events(
        zscored, thresholds, round_half_even("sensor_value", 2)
    )


def _build_anomaly_events(
    zscored: DataFrame, thresholds: Thresholds, value_expr: str, **extra_columns: str
) -> DataFrame:
    sensors = get_sensor_columns(zscored)
    warning_threshold = double(thresholds.warning)
    unpivot_expr = stack_sensors_expr(
        {"sensor_value": "<s>", "z": "<s>_z", **extra_columns}, sensors
    )
    return (
        zscored.selectExpr("reading_id", "engine_id", "ts", unpivot_expr)
        .filter(f"abs(z) >= {warning_threshold}")
        .selectExpr(
            "reading_id",
            "sensor",
            "engine_id",
            "ts",
            f"{value_expr} AS sensor_value",
            f"{round_half_even('z', 3)} AS zscore",
            f"{severity('z', thresholds)} AS severity",
            *extra_columns,
        )
    )


def anomaly_report(
    zscored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, weight: str = "1L"
) -> DataFrame:
    """Return each engine's anomaly counts by severity and peak z-score, per anomalous sensor and for ``'ALL'``."""
    sensors = get_sensor_columns(zscored)
    totals = aggregate(
        zscored,
        ENGINE_KEYS,
        *expand_per_sensor(
            f"sum(if({reaches_threshold('<s>_z', thresholds.warning)}, {weight}, 0)) AS <s>_anomalies",
            f"sum(if({reaches_threshold('<s>_z', thresholds.critical)}, {weight}, 0)) AS <s>_critical",
            "max(abs(<s>_z)) AS <s>_peak",
            sensors=sensors,
        ),
    )
    sensor_rows = [
        [repr(s), f"{s}_anomalies", f"{s}_critical", f"{s}_peak"] for s in sensors
    ]
    _, anomaly_cols, critical_cols, peak_cols = zip(*sensor_rows)
    total_row = [
        "'ALL'",
        " + ".join(anomaly_cols),
        " + ".join(critical_cols),
        max_abs_zscore(peak_cols),
    ]
    return (
        totals.selectExpr(
            "engine_id",
            stack_expr(
                [*sensor_rows, total_row],
                ["sensor", "anomalies", "critical_count", "peak"],
            ),
        )
        .filter("anomalies > 0 OR sensor = 'ALL'")
        .selectExpr(
            "* EXCEPT (peak)",
            "anomalies - critical_count AS warning_count",
            f"if(anomalies > 0, {round_half_even('peak', 3)}, NULL) AS max_zscore",
        )
    )


def get_first_critical_events(
    zscored: DataFrame,
    specs: Specs = DEFAULT_SPECS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = 5,
) -> DataFrame:
    """Return each engine's first ``limit`` critical events, by sensor report order then time, and how many remain."""
    critical_events = anomaly_events(
        zscored, Thresholds(thresholds.critical, thresholds.critical)
    )
    order_cases = " ".join(
        f"WHEN '{spec.sensor}' THEN {spec.report_order}" for spec in specs.values()
    )
    first_events = top_n_per_group(
        critical_events,
        ENGINE_KEYS,
        [f"CASE sensor {order_cases} END", *READING_ORDER],
        limit,
    )
    remaining_expr = f"greatest(sum({count_sensors_reaching_threshold(zscored, thresholds.critical)}) - {limit}, 0) AS remaining"
    return first_events.join(
        aggregate(zscored, ENGINE_KEYS, remaining_expr), "engine_id"
    ).selectExpr(
        "engine_id",
        "place AS event_no",
        "sensor",
        "reading_id",
        "ts",
        "sensor_value",
        "zscore",
        "remaining",
    )


def detect_adaptive_anomalies(
    readings: DataFrame,
    window: timedelta = timedelta(hours=1),
    min_samples: int = 30,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Detect anomalies against a rolling baseline of the engine's fault-free values in the preceding ``window``.

    A value is scored only if its baseline has at least ``min_samples`` values and nonzero variance. Duplicate rows
    count once.
    """
    sensors = get_sensor_columns(readings)
    timestamped_df = filter_timestamped(readings).selectExpr(
        "engine_id", *READING_ORDER, "fault_injected", *sensors
    )
    moments_df = with_trailing_moments(
        timestamped_df.distinct(),
        ENGINE_KEYS,
        sensors,
        to_micros(window),
        where=IS_NORMAL,
        include_current=False,
        sized_on=timestamped_df,
    )
    baseline = Moments.named("<s>")
    zscore_expr = f"if({baseline.size} >= {min_samples}, try_divide(<s> - {baseline.mean}, {baseline.std}), NULL) AS <s>_z"
    zscored = moments_df.selectExpr(
        "*", *expand_per_sensor(zscore_expr, sensors=sensors)
    )
    return _build_anomaly_events(
        zscored, thresholds, "sensor_value", baseline_count=baseline.size
    )


def _build_zscore_series(readings: DataFrame) -> DataFrame:
    sliced_df = with_slices(
        filter_timestamped(readings).selectExpr(
            "engine_id", *READING_ORDER, *get_sensor_columns(readings)
        ),
        ENGINE_KEYS,
    )
    return InitialWindowBaselines(readings, count_copies=False).with_zscores(sliced_df)


def anomaly_episodes(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group each sensor's consecutive anomalies into transient or sustained episodes. Duplicate rows count once."""
    episodes = find_sensor_streaks(
        _build_zscore_series(readings),
        ENGINE_KEYS,
        get_sensor_columns(readings),
        f"if({reaches_threshold('<s>_z', thresholds.warning)}, true, NULL)",
        [
            FIRST_READING,
            StreakAggregate(
                "critical_readings",
                "sum",
                f"int({reaches_threshold('<s>_z', thresholds.critical)})",
            ),
            StreakAggregate("peak", "max", "abs(<s>_z)"),
        ],
        max_gap=MAX_EPISODE_GAP,
    )
    return episodes.selectExpr(
        "engine_id",
        "sensor",
        "first_reading_id",
        "start_ts",
        "end_ts",
        "length AS readings",
        "critical_readings",
        f"{round_half_even('peak', 3)} AS peak_zscore",
        f"if({elapsed_micros('start_ts', 'end_ts')} >= {MIN_SUSTAINED_DURATION}, 'sustained', 'transient') AS kind",
    )


def sustained_shift_signals(
    readings: DataFrame, slack: float = 1.0, threshold: float = 10.0
) -> DataFrame:
    """Return the readings where a sensor's cumulative deviation (CUSUM) beyond ``slack`` exceeds ``threshold``.

    Duplicate rows count once.
    """
    sensors = get_sensor_columns(readings)
    series = _build_zscore_series(readings).selectExpr(
        "engine_id",
        SLICE,
        *READING_ORDER,
        *expand_per_sensor("<s>_z AS <s>", sensors=sensors),
    )
    return detect_cusum_signals(
        series, ENGINE_KEYS, sensors, slack, threshold
    ).selectExpr("reading_id", "sensor", "engine_id", "ts", "direction", "shift_sum")
