"""SQL expression builders for sensor scores, exact mean health scores and status labels."""

from collections.abc import Mapping

from crankwatch.functions.numeric import double, exact_ratio, round_half_even
from crankwatch.settings import SensorSpec

# Statuses from best to worst, and the lower score bound of each except CRITICAL.
STATUSES = ("OPTIMAL", "GOOD", "CAUTION", "ALERT", "CRITICAL")
STATUS_THRESHOLDS = {"OPTIMAL": 90, "GOOD": 75, "CAUTION": 60, "ALERT": 40}

STATUS_COUNT_COLUMNS = {status: f"{status.lower()}_count" for status in STATUSES}
STATUS_COUNT_FIELDS = ", ".join(
    f"{column} bigint" for column in STATUS_COUNT_COLUMNS.values()
)

# A sensor scoring below PENALTY_THRESHOLD incurs an extra penalty of PENALTY_POINTS times its weight.
PENALTY_THRESHOLD = 20
PENALTY_POINTS = 40

IS_ALERT = f"health_score <= {STATUS_THRESHOLDS['GOOD']}"

# Scores have two decimals, so summing integer hundredths is exact regardless of summation order.
SCORE_HUNDREDTHS = "bigint(rint(health_score * 100))"


def sensor_score(value: str, spec: SensorSpec) -> str:
    """Score a sensor value: 100 within the optimal range, minus 50 per half-width outside it, and 0 for null."""
    distance = f"greatest({double(spec.optimal_low)} - {value}, {value} - {double(spec.optimal_high)})"
    half_width = double((spec.optimal_high - spec.optimal_low) / 2)
    return f"least(100D, greatest(0D, {round_half_even(f'100D - {distance} / {half_width} * 50D', 2)}))"


def _status_case_expr(
    score: str, comparison: str, thresholds: Mapping[str, int]
) -> str:
    when_clauses = " ".join(
        f"WHEN {score} {comparison} {threshold} THEN '{status}'"
        for status, threshold in thresholds.items()
    )
    return f"CASE {when_clauses} WHEN {score} IS NOT NULL THEN '{STATUSES[-1]}' END"


def health_status(score: str) -> str:
    """Map a reading's score to a status. A score exactly on a threshold gets the worse status."""
    return _status_case_expr(score, ">", STATUS_THRESHOLDS)


def kpi_status(mean: str) -> str:
    """Map a mean score to a status. A mean exactly on a threshold gets the better status."""
    return _status_case_expr(round_for_comparison(mean), ">=", STATUS_THRESHOLDS)


def report_tier(mean: str) -> str:
    """Map a mean score to a daily report tier: like ``kpi_status``, but anything below CAUTION is CRITICAL."""
    thresholds = {
        status: threshold
        for status, threshold in STATUS_THRESHOLDS.items()
        if status != "ALERT"
    }
    return _status_case_expr(round_for_comparison(mean), ">=", thresholds)


def status_rank(score: str) -> str:
    """Map a reading's score to a status rank, from 1 (OPTIMAL) to 5 (CRITICAL)."""
    return (
        "(1 + "
        + " + ".join(
            f"int({score} <= {threshold})" for threshold in STATUS_THRESHOLDS.values()
        )
        + ")"
    )


def status_name(rank: str) -> str:
    """Map a ``status_rank`` value to its status name."""
    return f"elt({rank}, {', '.join(map(repr, STATUSES))})"


def status_counts() -> list[str]:
    """Return aggregates that count readings by status, from ``optimal_count`` to ``critical_count``."""
    return [
        f"count_if(health_status = '{status}') AS {column}"
        for status, column in STATUS_COUNT_COLUMNS.items()
    ]


def round_for_comparison(mean: str) -> str:
    """Round a mean to nine decimals for comparison with a threshold or another mean."""
    return round_half_even(mean, 9)


def mean_score(
    sum_hundredths: str = f"sum({SCORE_HUNDREDTHS})",
    reading_count: str = "count(health_score)",
) -> str:
    """Return the unrounded mean health score, by default as an aggregate over ``health_score``."""
    return f"try_divide({sum_hundredths}, 100 * {reading_count})"


def rounded_mean_score() -> str:
    """Return an aggregate for the exact mean of ``health_score``, rounded half to even to two decimals."""
    return (
        f"({exact_ratio(f'sum({SCORE_HUNDREDTHS})', 'count(health_score)', 0)} / 100D)"
    )
