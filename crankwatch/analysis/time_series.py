"""Rolling statistics, resampling and data quality checks for sensor time series."""

from datetime import timedelta

from pyspark.sql import DataFrame

from crankwatch.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    to_micros,
    period_index,
)
from crankwatch.functions.moments import Moments
from crankwatch.functions.numeric import round_half_even_with_tolerance
from crankwatch.operators.frames import aggregate, expand_per_sensor, get_sensor_columns
from crankwatch.operators.running import with_preceding_max
from crankwatch.operators.slices import with_slices, deduplicate_with_locality
from crankwatch.operators.spells import FIRST_READING, find_sensor_streaks, find_streaks
from crankwatch.operators.trailing import with_trailing_moments
from crankwatch.settings import ENGINE_KEYS, READING_ORDER, RUN_KEYS
from crankwatch.sources.tables import filter_timestamped

LOGGING_INTERVAL = MINUTE
LATE_ARRIVAL_THRESHOLD = 10 * MINUTE


def compute_rolling_stats(
    readings: DataFrame, window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute each sensor's rolling mean and std per engine at every reading, rounded to three decimals.

    The trailing window excludes readings exactly ``window`` older and includes all with the current timestamp.
    """
    sensors = get_sensor_columns(readings)
    id_columns = ["reading_id", "engine_id", "ts"]
    timestamped_df = filter_timestamped(readings).selectExpr(*id_columns, *sensors)
    moments = Moments.named("<s>")
    return with_trailing_moments(
        timestamped_df, ENGINE_KEYS, sensors, to_micros(window)
    ).selectExpr(
        *id_columns,
        *expand_per_sensor(
            f"{round_half_even_with_tolerance(moments.mean, 3)} AS <s>_mean",
            f"{round_half_even_with_tolerance(moments.std, 3)} AS <s>_std",
            sensors=sensors,
        ),
    )


def resample(readings: DataFrame, step: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Resample each run to sensor means at a fixed interval, including empty slots. Input rows are deduplicated."""
    sensors = get_sensor_columns(readings)
    step_micros = to_micros(step)
    binned_df = filter_timestamped(readings).selectExpr(
        *RUN_KEYS,
        *READING_ORDER,
        f"{period_index('ts', step_micros)} AS slot",
        *sensors,
    )
    mean_exprs = expand_per_sensor("avg(<s>) AS <s>_mean", sensors=sensors)
    slot_means_df = aggregate(
        deduplicate_with_locality(binned_df, RUN_KEYS),
        [*RUN_KEYS, "slot"],
        "count(*) AS readings",
        *mean_exprs,
    )

    # Explode into days and repartition before exploding into slots, as a bad clock can make a run span decades.
    slots_per_day = max(1, DAY // step_micros)
    grid_df = (
        aggregate(
            binned_df, RUN_KEYS, "min(slot) AS first_slot", "max(slot) AS last_slot"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_slot, last_slot, {slots_per_day})) AS day_slot",
        )
        .repartition(*RUN_KEYS, "day_slot")
        .selectExpr(
            *RUN_KEYS,
            f"explode(sequence(day_slot, least(day_slot + {slots_per_day - 1}, last_slot))) AS slot",
        )
    )
    return grid_df.join(slot_means_df, [*RUN_KEYS, "slot"], "left").selectExpr(
        *RUN_KEYS,
        f"timestamp_micros(slot * {step_micros}L) AS window_start",
        "coalesce(readings, 0) AS readings",
        *expand_per_sensor("<s>_mean", sensors=sensors),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps longer than one minute within each run, with the number of missed readings."""
    timestamps_df = with_slices(
        filter_timestamped(readings).selectExpr(*RUN_KEYS, "ts"), RUN_KEYS, ["ts"]
    )
    gap_micros = elapsed_micros("end_ts", "next_ts")
    return (
        find_streaks(
            timestamps_df, RUN_KEYS, "true", order=["ts"], max_gap=LOGGING_INTERVAL
        )
        .filter("next_ts IS NOT NULL")
        .selectExpr(
            *RUN_KEYS,
            "end_ts AS gap_start",
            "next_ts AS gap_end",
            f"{gap_micros} / {SECOND} AS gap_seconds",
            f"({gap_micros} - 1) DIV {LOGGING_INTERVAL} AS missed_readings",
        )
    )


def stuck_sensors(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find streaks of at least ``min_readings`` identical sensor values within a run. Input rows are deduplicated."""
    sensors = get_sensor_columns(readings)
    sliced_df = with_slices(
        filter_timestamped(readings).selectExpr(*RUN_KEYS, *READING_ORDER, *sensors),
        RUN_KEYS,
    )
    return find_sensor_streaks(
        sliced_df, RUN_KEYS, sensors, "<s>", [FIRST_READING], min_length=min_readings
    ).selectExpr(
        *RUN_KEYS,
        "sensor",
        "first_reading_id",
        "start_ts",
        "end_ts",
        "length AS readings",
        "state AS stuck_value",
    )


def late_arrival_audit(readings: DataFrame) -> DataFrame:
    """Count each engine's late, early and out-of-order readings, with the maximum arrival delay and event-time lag."""
    # Break received_at ties by ts, so readings received together are never out of order relative to each other.
    arrival_order = ["received_at", *READING_ORDER]
    sliced_df = with_slices(
        filter_timestamped(readings).selectExpr("engine_id", *arrival_order),
        ENGINE_KEYS,
        arrival_order,
    )
    arrival_delay = elapsed_micros("ts", "received_at")
    event_time_lag = elapsed_micros("ts", "earlier_max")
    return aggregate(
        with_preceding_max(sliced_df, ENGINE_KEYS, arrival_order, "ts"),
        ENGINE_KEYS,
        "count(*) AS readings",
        f"count_if({arrival_delay} > {LATE_ARRIVAL_THRESHOLD}) AS late_readings",
        f"count_if({arrival_delay} < 0) AS early_readings",
        f"max({arrival_delay}) / {SECOND} AS max_delay_seconds",
        f"count_if({event_time_lag} > 0) AS out_of_order_readings",
        f"greatest(max({event_time_lag}), 0) / {SECOND} AS max_behind_seconds",
    )
