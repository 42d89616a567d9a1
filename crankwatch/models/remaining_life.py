"""Remaining useful life: operating hours until overhaul, extrapolated from each wear indicator's trend.

The indicators are the load-adjusted sensor values, whose limit is the boundary of the normal range, and the
fault rate. Trends are fitted against operating time because a stopped engine does not wear.
"""

from pyspark.sql import DataFrame

from crankwatch.functions.clock import HOUR, MINUTE, period_index
from crankwatch.functions.moments import zero_if_constant
from crankwatch.functions.numeric import double
from crankwatch.functions.zscores import unrounded_static_zscore
from crankwatch.models.regression import LOAD_SENSOR
from crankwatch.operators.frames import aggregate, expand_per_sensor, over, stack_expr
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.session import materialize
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, SENSORS, Specs
from crankwatch.sources.tables import filter_timestamped

# Wear raises temperature and vibration and lowers pressure.
WEAR_DIRECTIONS = {
    "temperature_exhaust": 1,
    "temperature_cooling": 1,
    "vibration_rms": 1,
    "pressure_lube": -1,
    "pressure_fuel": -1,
}

_GLITCH_Z = 6.0
_MIN_HOURS = 6
_BOUND_STANDARD_ERRORS = 2
_IQR_IN_STDDEVS = 1.349

# Student's t critical value for p of about 0.001, kept strict because six indicators are tested per engine.
_CRITICAL_T_EXPR = "sqrt(greatest(size - 3, 1) * expm1(9.5 / greatest(size - 3.5, 1)))"


def estimate_remaining_useful_life(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS, max_fault_rate: float = 0.25
) -> DataFrame:
    """Estimate, per engine, the first indicator to reach its limit, the hours remaining and a lower bound.

    ``remaining_hours`` is set only by an indicator that is past its limit or has a statistically significant trend
    in the engine's own history. Otherwise it is null, and ``trend`` is ``not_significant`` or ``too_little_history``
    instead of ``wearing`` or ``worn_out``. ``remaining_hours_low`` considers every indicator with enough history.
    """

    def remaining_hours_expr(slope: str) -> str:
        margin = "direction * (worn_level - current_level)"
        return f"CASE WHEN rate IS NULL THEN NULL WHEN {margin} <= 0 THEN 0D WHEN {slope} > 0 THEN {margin} / ({slope}) END"

    projected_df = estimate_wear_rates(readings, specs, max_fault_rate).selectExpr(
        "*",
        f"{remaining_hours_expr('if(is_significant, direction * wear_rate, 0D)')} AS hours",
        f"{remaining_hours_expr(f'direction * wear_rate + {_BOUND_STANDARD_ERRORS} * rate_error')} AS earliest",
    )
    return aggregate(
        projected_df,
        ENGINE_KEYS,
        "max(operating_hours) AS operating_hours",
        "max(mean_level) FILTER (WHERE sign = 'fault_rate') AS fault_rate",
        "CASE WHEN count(rate) = 0 THEN 'too_little_history' WHEN min(hours) = 0 THEN 'worn_out' "
        "WHEN min(hours) > 0 THEN 'wearing' ELSE 'not_significant' END AS trend",
        "min(struct(hours, sign, current_level, wear_rate)) FILTER (WHERE hours IS NOT NULL) AS soonest",
        "min(earliest) AS remaining_hours_low",
    ).selectExpr(
        "* EXCEPT (soonest, remaining_hours_low)",
        "soonest.sign AS limiting_factor",
        "soonest.current_level",
        "soonest.wear_rate AS change_per_hour",
        "soonest.hours AS remaining_hours",
        "remaining_hours_low",
    )


def estimate_wear_rates(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS, max_fault_rate: float = 0.25
) -> DataFrame:
    """Estimate ``current_level`` at ``mean_load``, ``wear_rate`` and ``is_significant`` per engine and indicator.

    Each engine's rate is shrunk toward the fleet rate by inverse-variance weighting. Shrinkage is capped at one
    standard error, so that a healthy fleet cannot mask an engine with clear wear.
    """
    trends_df = materialize(
        _fit_indicator_trends(
            _aggregate_operating_hours(readings, specs), specs, max_fault_rate
        )
    )
    return _with_blended_rate(trends_df).selectExpr(
        "*",
        f"coalesce(direction * rate > {_CRITICAL_T_EXPR} * sqrt(rate_variance), false) AS is_significant",
        "mean_level + if(is_significant, wear_rate, 0D) * (operating_hours - mean_clock) AS current_level",
    )


def _aggregate_operating_hours(readings: DataFrame, specs: Specs) -> DataFrame:
    """Compute sensor means, fault rate and cumulative operating time per engine and clock hour."""
    valid_sensor_exprs = [
        f"if(fault_injected IS NOT TRUE AND abs({unrounded_static_zscore(specs[s])}) < {double(_GLITCH_Z)}, {s}, NULL) AS {s}"
        for s in SENSORS
    ]
    return aggregate(
        deduplicate_with_locality(
            filter_timestamped(readings).selectExpr(
                "reading_id", "engine_id", "ts", "fault_injected", *valid_sensor_exprs
            )
        ),
        ["engine_id", f"{period_index('ts', HOUR)} AS hour"],
        f"bit_count(bit_or(shiftleft(1L, int(pmod(unix_micros(ts), {HOUR}L) DIV {MINUTE})))) AS minutes",
        "avg(int(fault_injected)) AS fault_rate",
        *expand_per_sensor("avg(<s>) AS <s>"),
    ).selectExpr(
        "*", f"sum(minutes) {over(ENGINE_KEYS, ['hour'])} / 60 AS hours_so_far"
    )


def _fit_indicator_trends(
    hourly_df: DataFrame, specs: Specs, max_fault_rate: float
) -> DataFrame:
    """Fit the rate per operating hour and its variance for each engine and indicator, controlling for load."""
    indicators = [
        [
            repr(s),
            s,
            str(direction),
            double(specs[s].normal_high if direction > 0 else specs[s].normal_low),
        ]
        for s, direction in WEAR_DIRECTIONS.items()
    ]
    indicators.append(["'fault_rate'", "fault_rate", "1", double(max_fault_rate)])
    series_df = hourly_df.selectExpr(
        "engine_id",
        "hours_so_far",
        "minutes",
        f"coalesce({LOAD_SENSOR}, {double(specs[LOAD_SENSOR].static_mean)}) AS speed",
        stack_expr(indicators, ["sign", "level", "direction", "worn_level"]),
    ).selectExpr(
        "*",
        "if(level IS NULL, NULL, hours_so_far - minutes / 120) AS clock",
        "if(level IS NULL, NULL, speed) AS load",
    )

    def partial_covariance_expr(a: str, b: str) -> str:
        load_variance = zero_if_constant("var_pop(load)", "round(load, 6)")
        explained_covariance = (
            f"try_divide(covar_pop({a}, load) * covar_pop({b}, load), {load_variance})"
        )
        return f"covar_pop({a}, {b}) - coalesce({explained_covariance}, 0D)"

    rate_variance = "try_divide(abs(syy * sxx - sxy * sxy), sxx * sxx * (size - 3))"
    return aggregate(
        series_df,
        ["engine_id", "sign", "direction", "worn_level"],
        "max(hours_so_far) AS operating_hours",
        "count(level) AS size",
        "avg(level) AS mean_level",
        "avg(clock) AS mean_clock",
        "avg(load) AS mean_load",
        f"{partial_covariance_expr('clock', 'clock')} AS sxx",
        f"{partial_covariance_expr('clock', 'level')} AS sxy",
        f"{partial_covariance_expr('level', 'level')} AS syy",
    ).selectExpr(
        "*",
        f"if(size >= {_MIN_HOURS}, try_divide(sxy, sxx), NULL) AS rate",
        f"if(size >= {_MIN_HOURS}, {rate_variance}, NULL) AS rate_variance",
    )


def _with_blended_rate(trends_df: DataFrame) -> DataFrame:
    """Add ``wear_rate`` and its standard error ``rate_error``."""
    # Use quartiles rather than moments: the rates of engines with short histories are mostly noise.
    quartiles = "percentile_approx(rate, array(0.25, 0.5, 0.75))"
    fleet_stats_df = aggregate(
        trends_df,
        ["sign"],
        f"{quartiles}[1] AS fleet_rate",
        f"pow(({quartiles}[2] - {quartiles}[0]) / {double(_IQR_IN_STDDEVS)}, 2) AS fleet_variance",
    )
    engine_weight = "coalesce(try_divide(fleet_variance, fleet_variance + rate_variance), double(rate IS NOT NULL))"
    blended_rate = f"fleet_rate + {engine_weight} * coalesce(rate - fleet_rate, 0D)"
    return trends_df.join(fleet_stats_df.hint("broadcast"), "sign").selectExpr(
        "*",
        f"least(greatest({blended_rate}, rate - sqrt(rate_variance)), rate + sqrt(rate_variance)) AS wear_rate",
        f"sqrt((1 - {engine_weight}) * fleet_variance) AS rate_error",
    )
