"""Split a group of sets that share many tokens but rarely reach the threshold, such as instances of one template.

Any large subset of such a group has the same token union, so a union-based bound cannot prune it. The group is
split into overlapping subgroups instead, such that every similar pair shares at least one subgroup.

Tokens that occur in nearly the same members, like the shingles around one field's value, form one *token class* (the
``trait`` column). Classes are ordered rarest first. A pair belongs to the subgroup of the first class that both sets
contain, within it to that of the second, and so on. A set joins a subgroup only if it can still reach the threshold
without the tokens of the classes that it skips. The assignment of tokens to classes affects only performance, since
a set that lacks a class lacks all its tokens.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from crankwatch.operators.frames import CUMULATIVE_FRAME, aggregate, over
from crankwatch.staging import StagingArea

# Tokens share a class when the members that contain them agree on this many MinHashes.
_NUM_MEMBER_HASHES = 4

# A subgroup is split only if its children's total cost is at most this fraction of its own.
_MAX_SPLIT_COST_RATIO = 0.75


def split_into_subgroups(
    members: DataFrame, threshold: Fraction, n_pages_expr: str, staging: StagingArea
) -> DataFrame:
    """Return one row per ``subgroup`` and ``node``, with the subgroup's ``n_pages``.

    ``members`` has ``group_id``, ``node``, ``size`` and ``tokens``. ``n_pages_expr`` is a SQL aggregate over ``size``
    that computes a page count. A subgroup's cost is its set count times its page count. It is split until it fits
    one page or splitting saves too little, so the result never costs more than the original groups.
    """
    agg_exprs = [
        "count(*) AS n_sets",
        f"{n_pages_expr} AS n_pages",
        "min(size) AS smallest",
    ]
    token_classes = staging.stage(_build_token_classes(members, staging))
    groups = members.selectExpr(
        "xxhash64(group_id) AS subgroup",
        "node",
        "size",
        "0L AS matched",
        "size AS ahead",
    )
    level = groups.join(
        staging.stage(aggregate(groups, ["subgroup"], *agg_exprs)), "subgroup"
    )

    leaves = []
    while not (oversized := level.filter("n_pages > 1")).isEmpty():
        children = _explode_by_next_token_class(oversized, token_classes, threshold)
        sizes = staging.stage(
            aggregate(
                children, ["parent", "parent_cost", "subgroup"], *agg_exprs
            ).filter("n_sets > 1")
        )
        costs = aggregate(
            sizes, ["parent", "parent_cost"], "sum(double(n_sets) * n_pages) AS cost"
        )
        unsplit = staging.stage(
            costs.filter(f"cost > {_MAX_SPLIT_COST_RATIO} * parent_cost").select(
                "parent"
            )
        )
        leaves += [
            level.filter("n_pages = 1"),
            oversized.join(unsplit.toDF("subgroup"), "subgroup", "left_semi"),
        ]

        accepted_splits = sizes.join(unsplit, "parent", "left_anti").drop(
            "parent", "parent_cost"
        )
        level = staging.stage(
            children.drop("parent", "parent_cost").join(accepted_splits, "subgroup")
        )
    return reduce(
        DataFrame.union,
        (df.select("subgroup", "node", "n_pages") for df in [*leaves, level]),
    )


def _build_token_classes(members: DataFrame, staging: StagingArea) -> DataFrame:
    """Count each set's tokens per token class (``n_tokens``) and from that class onwards (``remaining``).

    Every set ends with an empty sentinel class, which collects the pairs that share no further class.
    """
    node_tokens = members.selectExpr("group_id", "node", "explode(tokens) AS token")
    minhash_exprs = ", ".join(
        f"min(xxhash64(node, {seed}))" for seed in range(_NUM_MEMBER_HASHES)
    )
    class_expr = f"shiftleft(bigint(log2(count(*))), 56) | shiftrightunsigned(xxhash64({minhash_exprs}), 8)"
    tokens = aggregate(
        node_tokens, ["group_id", "token"], "count(*) AS n", f"{class_expr} AS trait"
    ).filter("n > 1")
    shared_tokens = node_tokens.join(staging.stage(tokens), ["group_id", "token"])
    class_counts = aggregate(
        shared_tokens, ["node", "trait"], "count(*) AS n_tokens"
    ).selectExpr(
        "*",
        f"sum(n_tokens) {over(['node'], ['trait DESC'], CUMULATIVE_FRAME)} AS remaining",
    )
    return class_counts.union(members.selectExpr("node", "-1L", "0L", "0L"))


def _explode_by_next_token_class(
    members: DataFrame, token_classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Emit each set once per token class that could be the next one it shares with a similar set in its subgroup.

    ``matched`` counts its tokens in the classes that define the subgroup, and ``ahead`` those in later classes.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap_expr = "(matched + remaining)"
    return (
        members.join(token_classes, "node")
        .filter(
            f"remaining <= ahead AND {denominator} * {max_overlap_expr} >= {numerator} * size"
        )
        .filter(
            f"{numerator + denominator} * {max_overlap_expr} >= {numerator} * (size + smallest)"
        )
        .selectExpr(
            "subgroup AS parent",
            "double(n_sets) * n_pages AS parent_cost",
            "xxhash64(subgroup, trait) AS subgroup",
            "node",
            "size",
            "matched + n_tokens AS matched",
            "remaining - n_tokens AS ahead",
        )
    )
