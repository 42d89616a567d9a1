"""Pairwise Pearson correlations, each computed over the rows where both columns are non-null."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from crankwatch.operators.frames import aggregate, over, stack_expr


def compute_pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``pair_count`` and ``pearson`` per group and column pair ``a``, ``b``.

    ``pearson`` is null if either column is constant. Rows are first aggregated by null pattern. Within a pattern
    all pairs share the same rows, so each column's mean and variance are computed once rather than once per pair.
    The statistics are then pooled across patterns for each pair.
    """
    pairs = list(combinations(columns, 2))
    non_null_bitmask = " + ".join(
        f"if({column} IS NULL, 0, {2**bit})" for bit, column in enumerate(columns)
    )
    statistics = ("sum", "var_pop", "min", "max")
    pattern_stats_df = aggregate(
        df,
        [*keys, f"{non_null_bitmask} AS pattern"],
        "count(*) AS size",
        *(
            f"{stat}({column}) AS {column}_{stat}"
            for column in columns
            for stat in statistics
        ),
        *(f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in pairs),
    )

    def get_stat_columns(*names: str) -> list[str]:
        return [f"{name}_{stat}" for name in names for stat in statistics]

    unpivot_expr = stack_expr(
        [[repr(a), repr(b), f"{a}_{b}", *get_stat_columns(a, b)] for a, b in pairs],
        ["a", "b", "covariance", *get_stat_columns("a", "b")],
    )
    pair_keys = [*keys, "a", "b"]
    pair_stats_df = pattern_stats_df.selectExpr(*keys, "size", unpivot_expr).selectExpr(
        *pair_keys,
        "covariance",
        *(
            f"if(covariance IS NULL, NULL, {name}) AS {name}"
            for name in ["size", *get_stat_columns("a", "b")]
        ),
    )
    centered_df = pair_stats_df.selectExpr(
        "*",
        *(
            f"{x}_sum / size - sum({x}_sum) {over(pair_keys)} / sum(size) {over(pair_keys)} AS {x}_shift"
            for x in "ab"
        ),
    )
    sum_squares_product = " * ".join(
        f"sum(size * ({x}_var_pop + {x}_shift * {x}_shift))" for x in "ab"
    )
    pearson = f"try_divide(sum(size * (covariance + a_shift * b_shift)), sqrt({sum_squares_product}))"
    return aggregate(
        centered_df,
        pair_keys,
        "coalesce(sum(size), 0) AS pair_count",
        f"if(min(a_min) < max(a_max) AND min(b_min) < max(b_max), {pearson}, NULL) AS pearson",
    )
