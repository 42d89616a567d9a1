"""An exact set similarity self-join using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Similar sets are partitioned into groups, which are stored in pages of bounded size.
2. The matrix holds each group's union of tokens, as one row per token and group.
3. Each set probes the matrix with its rarest tokens. Those missing from a group bound its overlap with every member.
4. Only if the bound reaches the threshold is the set routed to the group's pages as a query, for exact comparison.

Grouping affects only performance. The query side of a pair is its smaller set, or on a tie the set with the lower
group id. The bound cannot prune a set's own group, so a multi-page group is searched using ``subgroups`` instead.

Counts are staged before they are joined back to their rows. Spark splits the skewed partition of a frequent token or
a large group only if there is no aggregation directly below the join.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crankwatch.llm.subgroups import split_into_subgroups
from crankwatch.operators.frames import aggregate, with_columns
from crankwatch.staging import StagingArea

# A page holds about this many tokens, and every set counts as at least 1/256 of a page.
PAGE_TOKENS = 1 << 18
_WEIGHT_EXPR = f"greatest(size, {PAGE_TOKENS // 256})"
_N_PAGES_EXPR = f"ceil(sum({_WEIGHT_EXPR}) / {PAGE_TOKENS})"
_QUERY_PAGES_PER_TASK = 16

# A set is hot when half its tokens each occur in more sets than this.
_HOT_KEY_THRESHOLD = 48
_KEYS_PER_SET = 8

_SET_COLUMNS = ["node", "doc_id", "size", "tokens", "probes", "least_hits"]
_PAGE_KEY_COLUMNS = ["group_id", "page", "copy"]
_CONTENT_COLUMNS = ["doc_id", "size", "tokens"]


def find_spanning_edges(
    sets: DataFrame, threshold: Fraction, staging: StagingArea
) -> DataFrame:
    """Return ``doc_id`` pairs (``a``, ``b``) that reach ``threshold`` and span each component of the similarity graph.

    ``sets`` has a unique, non-negative ``node``, and ``doc_id``, ``n_shingles`` and ``shingles``.
    """
    members = group_sets(sets, threshold, staging)
    leader_edges = members.filter("leader_id IS NOT NULL").selectExpr(
        "doc_id AS a", "leader_id AS b"
    )
    return _compare_within_pages(
        build_page_comparisons(members, threshold, staging), threshold
    ).union(leader_edges)


def group_sets(sets: DataFrame, threshold: Fraction, staging: StagingArea) -> DataFrame:
    """Assign a ``group_id``, a ``page`` and a nullable ``leader_id`` to each set that may have a match.

    ``is_overfull`` marks the members of a group that has several pages and no leader.
    """
    ranked = staging.stage(_rank_tokens(sets, threshold, staging))
    members = staging.stage(_assign_groups(ranked, threshold)).selectExpr(
        "*", "false AS is_overfull"
    )
    unpaged = members.filter("page IS NULL")
    with_page_counts = unpaged.join(
        staging.stage(aggregate(unpaged, ["group_id"], f"{_N_PAGES_EXPR} AS n_pages")),
        "group_id",
    )
    paged = with_columns(
        with_page_counts,
        {"page": "pmod(xxhash64(node), n_pages)", "is_overfull": "n_pages > 1"},
    )
    return members.filter("page IS NOT NULL").unionByName(
        staging.stage(paged.drop("n_pages"))
    )


def build_page_comparisons(
    members: DataFrame, threshold: Fraction, staging: StagingArea
) -> DataFrame:
    """Route each set to the page replicas it belongs to or queries. ``seeks`` rows are compared with all page members."""
    candidates = staging.stage(
        _find_candidate_groups(
            members, _build_token_group_matrix(members, threshold), threshold
        )
    )
    comparisons = _route_to_group_pages(members, candidates, staging)
    oversized = members.filter("is_overfull")
    if oversized.isEmpty():
        return comparisons
    return comparisons.union(
        _route_to_subgroup_pages(
            oversized,
            split_into_subgroups(oversized, threshold, _N_PAGES_EXPR, staging),
        )
    )


def _rank_tokens(
    sets: DataFrame, threshold: Fraction, staging: StagingArea
) -> DataFrame:
    """Reduce each set to the tokens it shares with other sets, rarest first, and choose its probes and keys.

    A match of equal or larger size needs a minimum overlap, so it lacks at most ``slack`` of those tokens and contains
    at least ``least_hits`` of the ``probes``. The ``keys`` are the lowest hashes among the tokens of near-median
    frequency: a MinHash that is robust to both a set's own edits and boilerplate.
    """
    numerator, denominator = threshold.as_integer_ratio()
    node_tokens = sets.selectExpr("node", "explode(shingles) AS token")
    frequencies = staging.stage(
        aggregate(node_tokens, ["token"], "count(*) AS n").filter("n > 1")
    )
    shared_tokens = node_tokens.join(frequencies, "token").repartition("node")
    return (
        aggregate(
            shared_tokens,
            ["node"],
            "sort_array(collect_list(struct(n, token))) AS ranked",
        )
        .join(sets.selectExpr("node", "doc_id", "n_shingles AS size"), "node")
        .filter(f"{denominator}L * size(ranked) >= {numerator} * size")
        .selectExpr(
            "*",
            f"int(size(ranked) - ({2 * numerator} * size + {numerator + denominator - 1}) div {numerator + denominator}) AS slack",
            "ranked[size(ranked) div 2].n AS median",
        )
        .selectExpr(
            "*",
            "filter(ranked, (e, place) -> place <= 2 * slack AND e.n <= 2 * get(ranked, slack).n).token AS probes",
            "filter(ranked, e -> 2 * e.n >= median) AS common",
        )
        .selectExpr(
            "node",
            "doc_id",
            "size",
            "ranked.token AS tokens",
            "probes",
            "size(probes) - slack AS least_hits",
            "median",
            f"slice(sort_array(filter(common, e -> e.n <= 2 * median).token), 1, {_KEYS_PER_SET}) AS keys",
            "2 * size(common) - size + hash(doc_id) / 1e10 AS centrality",
        )
    )


def _assign_groups(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign every set a ``group_id``, and a ``page`` where that does not require counting its group.

    Sets with the same first key form a group, or several if they would overflow a page. Hot near-duplicate sets
    would still need all their pages compared pairwise. The most central one is therefore chosen as leader, and all
    sets similar to it form one multi-page group: they are already connected, so they need not query it.
    The remaining hot sets with that key form another group, whose pages are left null.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def build_n_pages_expr(size_col: str, median_col: str) -> str:
        return f"ceil({median_col} * {_WEIGHT_EXPR.replace('size', size_col)} / {PAGE_TOKENS})"

    salted_group_expr = f"xxhash64(keys[0], pmod(xxhash64(node), {build_n_pages_expr('size', 'median')})) | shiftleft(1L, 63)"
    cold_sets = ranked.filter(f"median <= {_HOT_KEY_THRESHOLD}")
    hot_sets = ranked.filter(f"median > {_HOT_KEY_THRESHOLD}")

    leader_candidates = hot_sets.selectExpr(
        "explode(keys) AS key", "node", "centrality"
    )
    leader_nodes = aggregate(
        leader_candidates, ["key"], "max_by(node, centrality) AS node"
    )
    leaders = leader_nodes.join(hot_sets, "node").selectExpr(
        "key", "struct(node, doc_id, size, median, tokens) AS leader"
    )
    overlap_expr = "size(array_intersect(tokens, leader.tokens))"
    hot_members = (
        hot_sets.selectExpr("*", "keys[0] AS key")
        .join(leaders, "key")
        .selectExpr(
            "*",
            f"{numerator + denominator}L * {overlap_expr} >= {numerator} * (size + leader.size) AS follows",
        )
        .selectExpr(
            *_SET_COLUMNS,
            "if(follows, leader.node, xxhash64(key) | shiftleft(1L, 63)) AS group_id",
            f"if(follows, pmod(xxhash64(node), {build_n_pages_expr('leader.size', 'leader.median')}), NULL) AS page",
            "if(follows, leader.doc_id, NULL) AS leader_id",
        )
    )
    return hot_members.union(
        cold_sets.selectExpr(*_SET_COLUMNS, salted_group_expr, "0L", "NULL")
    )


def _build_token_group_matrix(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per token and group, with bounds on the members that contain the token.

    ``reach`` is the size of the largest query that one of them could match, and ``untied_reach`` is the same bound
    for queries strictly smaller than the member that they match.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_query_size_expr = f"least(size, ({numerator + denominator}L * size(tokens) - {numerator} * size) div {numerator})"
    member_bounds = members.selectExpr(
        "group_id", "node", "size", f"{max_query_size_expr} AS reach", "tokens"
    )
    return aggregate(
        member_bounds.selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token"),
        ["token", "group_id"],
        "min(size) AS smallest",
        "max(reach) AS reach",
        "max(least(reach, size - 1)) AS untied_reach",
        "if(min(node) = max(node), min(node), -1) AS only_node",
    )


def _find_candidate_groups(
    members: DataFrame, matrix: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``node``, ``group_id``) pairs whose upper bound on the overlap reaches the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    own_group_exprs = (
        "group_id AS home",
        "leader_id IS NOT NULL OR is_overfull AS is_settled",
    )
    hits = (
        members.selectExpr(
            "node", "size", "least_hits", *own_group_exprs, "explode(probes) AS token"
        )
        .join(matrix, "token")
        .filter("NOT (group_id = home AND is_settled) AND only_node != node")
        .filter(
            f"size <= if(home <= group_id, reach, untied_reach) AND {numerator} * smallest <= {denominator} * size"
        )
    )
    hit_counts = aggregate(
        hits, ["node", "size", "least_hits", "group_id"], "count(*) AS n_hits"
    )
    return hit_counts.filter("n_hits >= least_hits").select("node", "size", "group_id")


def _route_to_group_pages(
    members: DataFrame, candidates: DataFrame, staging: StagingArea
) -> DataFrame:
    """Co-locate each page with its queries. A page with many queries is replicated, and each replica gets a subset."""
    replica_counts = aggregate(
        candidates,
        ["group_id"],
        f"ceil({_N_PAGES_EXPR} / {_QUERY_PAGES_PER_TASK}) AS n_copies",
    )
    pages = staging.stage(
        members.select("group_id", "page").distinct().join(replica_counts, "group_id")
    )
    replica_expr = "explode(sequence(0, n_copies - 1)) AS copy"
    page_members = members.join(pages, ["group_id", "page"]).selectExpr(
        "group_id",
        "page",
        replica_expr,
        "false AS is_visitor",
        "false AS seeks",
        *_CONTENT_COLUMNS,
    )
    queries = (
        candidates.drop("size")
        .join(pages, "group_id")
        .join(members.select("node", *_CONTENT_COLUMNS), "node")
        .selectExpr(
            "group_id",
            "page",
            "pmod(hash(node), n_copies)",
            "true",
            "true",
            *_CONTENT_COLUMNS,
        )
    )
    return page_members.union(queries)


def _route_to_subgroup_pages(members: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Route each set to query its own page and all later pages in each of its subgroups."""
    paged = subgroups.join(
        members.select("node", *_CONTENT_COLUMNS), "node"
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), n_pages) AS home",
        f"home div {_QUERY_PAGES_PER_TASK} AS share",
    )
    page_members = paged.selectExpr(
        "*", "explode(sequence(0, share)) AS copy"
    ).selectExpr("subgroup", "home", "copy", "false", "copy = share", *_CONTENT_COLUMNS)
    queries = paged.filter("home + 1 < n_pages").selectExpr(
        "subgroup",
        "explode(sequence(home + 1, n_pages - 1))",
        "share",
        "true",
        "true",
        *_CONTENT_COLUMNS,
    )
    return page_members.union(queries)


def _compare_within_pages(comparisons: DataFrame, threshold: Fraction) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(
            _iter_rows(batches), key=lambda row: row[: len(_PAGE_KEY_COLUMNS)]
        ):
            edges += _find_page_edges(
                (row[len(_PAGE_KEY_COLUMNS) :] for row in rows), threshold
            )
            if len(edges) >= 10_000:
                yield _edges_to_batch(edges)
                edges = []
        yield _edges_to_batch(edges)

    by_page = comparisons.repartition(*_PAGE_KEY_COLUMNS).sortWithinPartitions(
        *_PAGE_KEY_COLUMNS, "is_visitor"
    )
    return by_page.mapInArrow(compare_partition, "a long, b long")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *scalar_columns, tokens = batch.columns
        yield from zip(
            *(column.to_pylist() for column in scalar_columns),
            tokens.to_numpy(zero_copy_only=False),
        )


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_page_edges(
    rows: Iterable[tuple], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges from a page's queries to its members, skipping redundant ones. Member rows must come first."""
    for is_visitor, sets in groupby(rows, key=lambda row: row[0]):
        if not is_visitor:
            sets = list(sets)
            page = _PageIndex(
                sorted((row[2:] for row in sets), key=lambda row: row[0]), threshold
            )
        for _, is_query, doc_id, size, tokens in sets:
            if is_query:
                yield from (
                    (doc_id, match_id)
                    for match_id in page.connect(doc_id, size, tokens)
                )


class _PageIndex:
    """A page's members, stored as bitsets over its tokens, and their known connected components."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]], threshold: Fraction):
        doc_ids, sizes, tokens = zip(*members)
        self.part, self.whole = threshold.as_integer_ratio()
        self.doc_ids = np.array(doc_ids)
        self.sizes = np.array(sizes)
        self.labels = np.arange(len(members))
        self.union, token_indices = np.unique(
            np.concatenate(tokens), return_inverse=True
        )
        self.bits = np.array(
            [
                self._bit_set(indices)
                for indices in np.split(
                    token_indices, np.cumsum([*map(len, tokens)])[:-1]
                )
            ]
        )

    def connect(self, doc_id: int, size: int, tokens: np.ndarray) -> list[int]:
        """Merge the components that match the query and return one matching ``doc_id`` per newly joined component."""
        token_indices = np.searchsorted(self.union, tokens).clip(
            max=len(self.union) - 1
        )
        intersections = self.bits & self._bit_set(
            token_indices[self.union[token_indices] == tokens]
        )
        overlaps = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        matches = np.flatnonzero(
            (self.part + self.whole) * overlaps >= self.part * (size + self.sizes)
        )

        components, first_indices = np.unique(self.labels[matches], return_index=True)
        is_new = ~np.isin(components, self.labels[self.doc_ids == doc_id])
        self.labels[np.isin(self.labels, components)] = components[:1]
        return self.doc_ids[matches[first_indices[is_new]]].tolist()

    def _bit_set(self, token_indices: np.ndarray) -> np.ndarray:
        present = np.zeros(-(-len(self.union) // 64) * 64, bool)
        present[token_indices] = True
        return np.packbits(present).view(np.uint64)
