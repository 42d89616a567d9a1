"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame

from crankwatch.operators.frames import aggregate
from crankwatch.staging import StagingArea


def find_connected_components(edges_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable via edges (``a``, ``b``). Roots have no row.

    In each iteration, every node picks its smallest neighbour as its parent, and edges are rewired to the parents of
    their endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The number
    of iterations is logarithmic in the graph size. Edges are pre-aggregated before the shuffle to limit skew from
    high-degree nodes, and each iteration is staged to avoid recomputation after executor loss.
    """
    edges_df = edges_df.selectExpr("a", "b", "true AS has_moved")
    while True:
        directed_df = edges_df.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root", "has_moved"
        )
        edges_df = staging.stage(
            aggregate(directed_df, ["node", "root"], "bool_or(has_moved) AS has_moved")
        )
        if edges_df.filter("has_moved").isEmpty():
            return edges_df.drop("has_moved")
        parents_df = staging.stage(aggregate(edges_df, ["node"], "min(root) AS parent"))
        edges_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "next_root"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS a",
                "coalesce(next_root, root) AS b",
                "root != parent OR next_root IS NOT NULL AS has_moved",
            )
        )
