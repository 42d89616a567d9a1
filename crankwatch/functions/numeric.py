"""SQL expression builders for numeric literals, rounding and division."""

import sys


def double(number: float | None) -> str:
    """Return a SQL double literal for ``number`` at full precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above every number."""
    return f"if(abs({value}) <= {double(sys.float_info.max)}, {value}, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {double(low)}), {double(high)}))"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor}L)) DIV {divisor}L)"


def round_half_even(value: str, digits: int) -> str:
    """Round a double half to even by scaling, rounding and scaling back, matching NumPy."""
    return f"(rint(({value}) * 1E{digits}D) / 1E{digits}D)"


def round_half_even_with_tolerance(
    value: str, digits: int, within: float = 1e-9
) -> str:
    """Round like ``round_half_even``, treating values at most ``within`` from a midpoint as ties.

    Floating-point error in a sum depends on summation order; the tolerance keeps it from affecting the result.
    """
    scale = round(1 / (2 * within))
    return f"(rint(rint(({value}) * {scale}D) / {scale // 10**digits}D) / 1E{digits}D)"


def exact_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Divide two non-negative integers, rounding half to even without floating-point error.

    The result is null when the denominator is 0.
    """
    dividend = f"(({numerator}) * {10**digits}L)"
    divisor = f"nullif({denominator}, 0)"
    parity = f"({dividend} DIV {divisor}) % 2"
    return f"(((2 * {dividend} + {divisor} - 1 + {parity}) DIV (2 * {divisor})) / 1E{digits}D)"
