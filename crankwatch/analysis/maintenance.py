"""Overhaul effectiveness, measured from logbook sensor values shortly before and after each overhaul."""

from pyspark.sql import DataFrame

from crankwatch.functions.clock import DAY
from crankwatch.functions.health import round_for_comparison
from crankwatch.functions.numeric import double, floor_div
from crankwatch.operators.frames import aggregate, expand_per_sensor, stack_expr
from crankwatch.operators.running import with_preceding_max, with_following_min
from crankwatch.operators.slices import with_slices
from crankwatch.session import materialize
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, SENSORS, SensorSpec, Specs

_OVERHAUL_STRUCT = "struct(overhauled_at, overhaul_id, hour_meter)"
_SIDES = ("before", "after")
_EFFECT_COLUMNS = (
    "before_values",
    "before_mean",
    "after_values",
    "after_mean",
    "recovery",
    "still_out_of_range",
)

# Interval markers have a null entry_id, so they sort before entries with the same timestamp.
_TIMELINE_ORDER = ("micros", "entry_id")
_MIN_TIMESTAMP_MICROS = -(2**62)
_SLICE_LENGTH = 90 * DAY


def compute_overhaul_effects(
    logbook: DataFrame,
    overhauls: DataFrame,
    specs: Specs = DEFAULT_SPECS,
    within_hours: int = 500,
) -> DataFrame:
    """Return one row per overhaul and sensor, with the value count and mean before and after the overhaul.

    An entry counts toward its previous and next overhaul if their hour meters are within ``within_hours`` of its own.
    ``recovery`` is how far the mean moved toward the static baseline, in standard deviations, and
    ``still_out_of_range`` flags a post-overhaul mean outside the optimal range. Entries and overhauls are both
    deduplicated; entries with a null timestamp or hour meter are dropped.
    """
    deduped_df = aggregate(
        overhauls,
        [*ENGINE_KEYS, "overhauled_at"],
        "min(struct(overhaul_id, hour_meter, reason)) AS first",
    )
    overhauls = materialize(deduped_df.select(*ENGINE_KEYS, "overhauled_at", "first.*"))

    unpivot_sides_expr = stack_expr(
        [["'before'", "life.ended_by"], ["'after'", "life.begun_by"]],
        ["side", "overhaul"],
    )
    nearby_entries_df = (
        _with_overhaul_intervals(logbook, overhauls)
        .selectExpr("hour_meter", *SENSORS, unpivot_sides_expr)
        .filter(
            f"try_subtract(hour_meter, overhaul.hour_meter) BETWEEN {-within_hours:d} AND {within_hours:d}"
        )
    )
    stats_df = aggregate(
        nearby_entries_df,
        ["overhaul.overhaul_id AS overhaul_id"],
        *expand_per_sensor(
            *(
                f"count(<s>) FILTER (WHERE side = '{side}') AS <s>_{side}_values"
                for side in _SIDES
            )
        ),
        *expand_per_sensor(
            *(
                f"avg(<s>) FILTER (WHERE side = '{side}') AS <s>_{side}"
                for side in _SIDES
            )
        ),
    )
    unpivot_sensors_expr = stack_expr(
        [_overhaul_effect_exprs(specs[sensor]) for sensor in SENSORS],
        ["sensor", *_EFFECT_COLUMNS],
    )
    effects_df = overhauls.join(stats_df, "overhaul_id", "left").selectExpr(
        "*", unpivot_sensors_expr
    )
    return effects_df.select(
        "overhaul_id",
        "sensor",
        "engine_id",
        "overhauled_at",
        "reason",
        *_EFFECT_COLUMNS,
    )


def _with_overhaul_intervals(logbook: DataFrame, overhauls: DataFrame) -> DataFrame:
    """Deduplicate logbook entries and add ``life``, a struct holding each entry's previous and next overhaul.

    This as-of join sorts one marker row per interval in with the engine's entries, which avoids joining
    each entry to all of its engine's overhauls.
    """
    order = ["overhauled_at"]
    with_next_df = with_following_min(
        with_slices(overhauls, ENGINE_KEYS, order, has_copies=False),
        ENGINE_KEYS,
        order,
        _OVERHAUL_STRUCT,
    )
    later_intervals_df = with_next_df.selectExpr(
        "engine_id",
        "unix_micros(overhauled_at) AS micros",
        f"{_OVERHAUL_STRUCT} AS begun_by",
        "later_min AS ended_by",
    )
    first_intervals_df = aggregate(
        overhauls,
        ENGINE_KEYS,
        f"{_MIN_TIMESTAMP_MICROS}L AS micros",
        f"min({_OVERHAUL_STRUCT}) AS ended_by",
    )
    intervals_df = later_intervals_df.unionByName(
        first_intervals_df, allowMissingColumns=True
    )
    markers_df = materialize(
        intervals_df.selectExpr(
            "engine_id", "micros", "struct(micros, begun_by, ended_by) AS mark"
        )
    )

    entries_df = logbook.filter(
        "logged_at IS NOT NULL AND hour_meter IS NOT NULL"
    ).selectExpr(
        "engine_id",
        "unix_micros(logged_at) AS micros",
        "entry_id",
        "hour_meter",
        *SENSORS,
    )
    timeline_df = entries_df.unionByName(markers_df, allowMissingColumns=True)
    sliced_df = with_slices(
        timeline_df,
        ENGINE_KEYS,
        _TIMELINE_ORDER,
        period=floor_div("micros", _SLICE_LENGTH),
    )
    forward_filled_df = with_preceding_max(
        sliced_df, ENGINE_KEYS, _TIMELINE_ORDER, "mark"
    )
    return forward_filled_df.filter("mark IS NULL").withColumnRenamed(
        "earlier_max", "life"
    )


def _overhaul_effect_exprs(spec: SensorSpec) -> list[str]:
    before, after = (f"{spec.sensor}_{side}" for side in _SIDES)
    baseline = double(spec.static_mean)
    return [
        repr(spec.sensor),
        f"coalesce({before}_values, 0)",
        before,
        f"coalesce({after}_values, 0)",
        after,
        round_for_comparison(
            f"(abs({before} - {baseline}) - abs({after} - {baseline})) / {double(spec.static_std)}"
        ),
        f"{round_for_comparison(after)} NOT BETWEEN {double(spec.optimal_low)} AND {double(spec.optimal_high)}",
    ]
