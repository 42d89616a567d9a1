"""SQL expression builders for z-scores and anomaly severity."""

from collections.abc import Iterable

from crankwatch.functions.numeric import double, round_half_even
from crankwatch.settings import DEFAULT_THRESHOLDS, SensorSpec, Thresholds


def zscore(value: str, mean: str, std: str) -> str:
    """Return the z-score of ``value``: 0 when ``std`` is 0, null when undefined."""
    return f"if({std} = 0, 0D, try_divide({value} - {mean}, {std}))"


def unrounded_static_zscore(spec: SensorSpec) -> str:
    """Return a sensor's unrounded z-score against its static baseline."""
    return f"(({spec.sensor} - {double(spec.static_mean)}) / {double(spec.static_std)})"


def static_zscore(spec: SensorSpec) -> str:
    """Return a sensor's z-score against its static baseline, rounded to three decimals."""
    return round_half_even(unrounded_static_zscore(spec), 3)


def reaches_threshold(z: str, threshold: float) -> str:
    """Check whether ``abs(z)`` is at least ``threshold``; false for null."""
    return f"coalesce(abs({z}) >= {double(threshold)}, false)"


def is_static_critical(spec: SensorSpec) -> str:
    """Check whether a sensor is critical against its static baseline. Uses the rounded z-score, so 2.9996 qualifies."""
    return reaches_threshold(static_zscore(spec), DEFAULT_THRESHOLDS.critical)


def max_abs_zscore(zscores: Iterable[str]) -> str:
    """Return the maximum absolute value of ``zscores``, or 0 if all are null."""
    return f"greatest(0D, {', '.join(f'abs({z})' for z in zscores)})"


def severity(z: str, thresholds: Thresholds) -> str:
    """Classify a z-score as ``'critical'``, ``'warning'`` or null."""
    return (
        f"CASE WHEN abs({z}) >= {double(thresholds.critical)} THEN 'critical' "
        f"WHEN abs({z}) >= {double(thresholds.warning)} THEN 'warning' END"
    )
