"""Compute the 0-100 health score for each reading."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from crankwatch.functions.health import (
    PENALTY_THRESHOLD,
    PENALTY_POINTS,
    health_status,
    sensor_score,
)
from crankwatch.functions.numeric import double, round_half_even
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    get_sensor_columns,
    stack_expr,
    with_columns,
)
from crankwatch.operators.lookup import Lookup
from crankwatch.settings import DEFAULT_SPECS, ENGINE_KEYS, RUN_KEYS, Specs


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0D'})"


def with_sensor_scores(readings: DataFrame, specs: Specs = DEFAULT_SPECS) -> DataFrame:
    """Add ``<sensor>_score`` for every sensor column."""
    score_exprs = {
        f"{sensor}_score": sensor_score(sensor, specs[sensor])
        for sensor in get_sensor_columns(readings)
    }
    return with_columns(readings, score_exprs)


def with_score_breakdown(
    readings: DataFrame,
    specs: Specs = DEFAULT_SPECS,
    is_fitted: Callable[[str], str] | None = None,
) -> DataFrame:
    """Add the sensor scores, ``penalty``, ``health_score`` and ``health_status``.

    The score is the weighted mean of the sensor scores, minus a penalty for each one below ``PENALTY_THRESHOLD``,
    so that one severe fault is not averaged away. A null value scores 0 and is penalised. Sensors that are not
    installed are excluded and the remaining weights are renormalised. A sensor is considered not installed if
    its column is missing or the expression ``is_fitted(sensor)`` is false.
    """
    sensors = sorted(
        get_sensor_columns(readings), key=lambda sensor: specs[sensor].score_order
    )
    weights = {sensor: double(specs[sensor].weight) for sensor in sensors}
    if is_fitted:
        weights = {
            sensor: f"if({is_fitted(sensor)}, {weight}, 0D)"
            for sensor, weight in weights.items()
        }

    base_score = _sum_expr(
        f"{sensor}_score * {weight}" for sensor, weight in weights.items()
    )
    if is_fitted or len(sensors) < len(specs):
        base_score = f"try_divide({base_score}, {_sum_expr(weights.values())})"
    penalty = _sum_expr(
        f"if({sensor}_score < {PENALTY_THRESHOLD}, {PENALTY_POINTS} * {weight}, 0D)"
        for sensor, weight in weights.items()
    )
    scored_df = with_columns(
        with_sensor_scores(readings, specs),
        {
            "penalty": penalty,
            "health_score": round_half_even(
                f"greatest(0D, {base_score} - {penalty})", 2
            ),
        },
    )
    return with_columns(scored_df, {"health_status": health_status("health_score")})


def with_health(
    readings: DataFrame,
    specs: Specs = DEFAULT_SPECS,
    is_fitted: Callable[[str], str] | None = None,
) -> DataFrame:
    """Add ``health_score`` and ``health_status``; see ``with_score_breakdown``."""
    return with_score_breakdown(readings, specs, is_fitted).drop(
        "penalty", *expand_per_sensor("<s>_score")
    )


def with_health_of_fitted_sensors(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Score readings using only sensors with a non-null value in the run, and add their count as ``fitted_sensors``."""
    sensors = get_sensor_columns(readings)
    fitted_flags_df = aggregate(
        readings,
        RUN_KEYS,
        *expand_per_sensor("count(<s>) > 0 AS <s>_fitted", sensors=sensors),
    )
    scored_df = with_health(
        Lookup(fitted_flags_df, RUN_KEYS).join(readings),
        specs,
        lambda sensor: f"{sensor}_fitted",
    )
    fitted_count = " + ".join(expand_per_sensor("int(<s>_fitted)", sensors=sensors))
    return scored_df.selectExpr(
        *readings.columns,
        f"{fitted_count} AS fitted_sensors",
        "health_score",
        "health_status",
    )


def compute_score_loss_by_sensor(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Compute how often each sensor lowered each engine's score and the total points lost."""
    sensors = get_sensor_columns(readings)
    totals_df = aggregate(
        with_sensor_scores(readings, specs),
        ENGINE_KEYS,
        *expand_per_sensor(
            "count_if(<s>_score < 100) AS <s>_reduced",
            f"count_if(<s>_score < {PENALTY_THRESHOLD}) AS <s>_penalised",
            "count_if(<s> IS NULL) AS <s>_nulls",
            "sum(100 - <s>_score) AS <s>_shortfall",
            sensors=sensors,
        ),
    )
    loss_exprs = {
        sensor: f"{double(specs[sensor].weight)} * ({sensor}_shortfall + {PENALTY_POINTS} * {sensor}_penalised)"
        for sensor in sensors
    }
    unpivot_expr = stack_expr(
        [
            [repr(s), f"{s}_reduced", f"{s}_penalised", f"{s}_nulls", loss_exprs[s]]
            for s in sensors
        ],
        [
            "sensor",
            "reduced_readings",
            "penalised_readings",
            "null_readings",
            "points_lost",
        ],
    )
    return totals_df.selectExpr(
        "engine_id", unpivot_expr, f"{_sum_expr(loss_exprs.values())} AS all_lost"
    ).selectExpr(
        "* EXCEPT (all_lost)", "try_divide(points_lost, all_lost) AS loss_share"
    )
