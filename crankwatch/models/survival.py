"""Kaplan-Meier survival analysis of engine time between overhauls, including right-censored lifetimes."""

from pyspark.sql import DataFrame

from crankwatch.operators.frames import aggregate
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.running import with_preceding_max, with_position
from crankwatch.operators.slices import SLICE, with_slices
from crankwatch.session import materialize
from crankwatch.settings import ENGINE_KEYS

FAILURE_REASONS = ("wear", "breakdown")

_OVERHAUL_ORDER = ("overhauled_at", "overhaul_id")
_OVERHAUL_STRUCT = "struct(overhauled_at, overhaul_id, hour_meter)"
_HOURS_PER_SLICE = 4096


def compute_engine_lifetimes(logbook: DataFrame, overhauls: DataFrame) -> DataFrame:
    """Return ``engine_id``, ``life_hours`` and the ``in_failure`` flag for each lifetime of positive duration.

    Each overhaul ends a lifetime. An engine with logbook entries at or after its last overhaul also has an
    ongoing (censored) lifetime.
    """
    sliced_df = with_slices(overhauls, ENGINE_KEYS, _OVERHAUL_ORDER, has_copies=False)
    completed_df = with_preceding_max(
        sliced_df, ENGINE_KEYS, _OVERHAUL_ORDER, _OVERHAUL_STRUCT
    ).selectExpr(
        "engine_id",
        "hour_meter - coalesce(earlier_max.hour_meter, 0) AS life_hours",
        f"coalesce(reason IN {FAILURE_REASONS}, false) AS in_failure",
    )
    last_overhaul_df = aggregate(
        overhauls, ENGINE_KEYS, f"max({_OVERHAUL_STRUCT}) AS last"
    ).selectExpr(
        "engine_id", "last.overhauled_at AS since", "last.hour_meter AS meter_since"
    )
    entries_df = Lookup(last_overhaul_df, ENGINE_KEYS).join(
        logbook.filter("logged_at IS NOT NULL AND hour_meter IS NOT NULL"), "left"
    )
    since_overhaul_df = entries_df.filter("since IS NULL OR logged_at >= since")
    ongoing_df = aggregate(
        since_overhaul_df,
        ENGINE_KEYS,
        "max(hour_meter - coalesce(meter_since, 0))",
        "false",
    )
    return completed_df.union(ongoing_df).filter("life_hours > 0")


def estimate_survival_curve(lifetimes_df: DataFrame) -> DataFrame:
    """Compute the ``at_risk``, ``failures`` and ``censored`` counts and the ``survival`` probability per duration."""
    order_by = ["life_hours"]
    event_counts_df = aggregate(
        lifetimes_df,
        order_by,
        "count_if(in_failure) AS failures",
        "count_if(NOT in_failure) AS censored",
    )
    sliced_df = materialize(
        event_counts_df.selectExpr("*", f"life_hours DIV {_HOURS_PER_SLICE} AS {SLICE}")
    )
    # Decimal sums are exact in any order, so rounding errors cannot make the curve increase.
    at_risk_df = with_position(
        sliced_df, [], order_by, "failures + censored"
    ).selectExpr(
        *sliced_df.columns,
        "total - position AS at_risk",
        "CAST(log1p(-failures / (total - position)) AS decimal(24, 20)) AS log_share",
    )
    return with_position(at_risk_df, [], order_by, "log_share").selectExpr(
        "life_hours",
        "at_risk",
        "failures",
        "censored",
        "if(failures = at_risk, 0D, exp(position + log_share)) AS survival",
    )
