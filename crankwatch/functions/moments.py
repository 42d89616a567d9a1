"""Count, mean and variance aggregates that can be merged without rescanning the data."""

from typing import NamedTuple, Self


def zero_if_constant(dispersion: str, value: str) -> str:
    """Force the ``dispersion`` aggregate to exactly 0 when ``value`` is constant, preserving nulls.

    Spark's variance of a constant column is about 1e-28, not 0, after merging partial aggregates across tasks.
    """
    return f"({dispersion} * if(min({value}) = max({value}), 0D, 1D))"


def sample_std(value: str) -> str:
    """Return the sample standard deviation aggregate: null for fewer than two values, exactly 0 if constant."""
    return zero_if_constant(f"stddev_samp({value})", value)


class Moments(NamedTuple):
    """SQL expressions for the count, mean and population variance of a set of values.

    Mean and variance are null for empty input. For constant input, the mean is exactly that value and the
    variance is exactly 0, even after merging. This distinguishes a stuck sensor from one with low variance.
    """

    size: str
    mean: str
    variance: str

    @classmethod
    def of(cls, value: str) -> Self:
        """Build the aggregate expressions over ``value``."""
        variance = zero_if_constant(f"var_pop({value})", value)
        return cls.from_parts(
            f"count({value})", f"avg({value})", variance, f"max({value})"
        )

    @classmethod
    def from_parts(cls, size: str, mean: str, variance: str, any_value: str) -> Self:
        """Build moments from a variance that is exactly 0 for constant input and a mean that may have rounding error."""
        return cls(size, f"if({variance} = 0, {any_value}, {mean})", variance)

    @classmethod
    def named(cls, prefix: str) -> Self:
        """Reference the columns produced by ``aliased(prefix)``."""
        return cls(f"{prefix}_count", f"{prefix}_mean", f"{prefix}_variance")

    def aliased(self, prefix: str) -> list[str]:
        """Alias the expressions as ``<prefix>_count``, ``<prefix>_mean`` and ``<prefix>_variance``."""
        return [f"{expr} AS {name}" for expr, name in zip(self, self.named(prefix))]

    def merge(self, other: Self) -> Self:
        """Return the combined moments of both sets of values."""
        size = f"(coalesce({self.size}, 0L) + coalesce({other.size}, 0L))"
        weight = f"try_divide({other.size}, {size})"
        delta = f"({other.mean} - {self.mean})"
        mean = f"{self.mean} + {delta} * {weight}"
        variance = f"{other.variance} * {weight} + ({self.variance} + {delta} * {delta} * {weight}) * (1 - {weight})"
        return type(self)(
            size,
            f"coalesce({mean}, {self.mean}, {other.mean})",
            f"coalesce({variance}, {self.variance}, {other.variance})",
        )

    @property
    def std(self) -> str:
        """The sample standard deviation, or null for fewer than two values."""
        return f"sqrt(try_divide({self.variance} * {self.size}, {self.size} - 1))"
