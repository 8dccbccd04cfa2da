"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of any length collapses in a polylogarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.operators.joins import enrich
from verandah.sources.scratch import materialize, materialize_as_table


def find_linked_groups(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Map each non-root node to its `root`, the smallest node in its connected component.

    Nodes are connected, directly or transitively, by sharing a `link_col` value. Each node gets an
    edge only to the smallest node with that value, which avoids a quadratic number of edges.
    """
    node_ranges = memberships.groupBy(link_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("highest")
    )
    min_nodes = node_ranges.filter("low < highest").drop("highest")
    edges = enrich(memberships, min_nodes, [link_col], "inner").selectExpr(
        f"`{node_col}` AS high", "low"
    )
    return connected_components(edges, node_col)


def connected_components(edges: DataFrame, node_col: str) -> DataFrame:
    """Map each non-root node to its component's `root`, given edges from `high` to `low`."""
    edges = materialize_as_table(
        edges.select("high", "low").filter("high > low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr(f"high AS `{node_col}`", "low AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min(edges["low"]).alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = enrich(edges, _lowest_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = enrich(edges, _lowest_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
