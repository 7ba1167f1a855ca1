"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pestle.llm.steps import join_lookup, store


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node. Roots get no row.

    No step increases the edge count, each step is materialised, and high-degree nodes are salted. The number of steps
    grows with the logarithm of the component size. Duplicate edges do not change the result, but salting cannot
    spread them, so deduplicate first if there may be many.
    """
    edges = store(
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while not _is_star_forest(edges):
        # Large-star: repoint each edge to the minimum neighbour of its lower endpoint. The previous endpoint salts
        # the resulting duplicate edges, which avoids a shuffle to deduplicate them.
        with_root_min = _with_min_neighbour(edges, "root")
        large_star = store(
            with_root_min.selectExpr(
                "node", "root AS former", "coalesce(smallest, root) AS root"
            )
        )
        # Small-star: connect each node's other lower neighbours to its minimum neighbour.
        with_node_min = _with_min_neighbour(large_star, "node")
        edges = store(
            with_node_min.selectExpr(
                "IF(root = smallest, node, root) AS node", "smallest AS root"
            ).distinct()
        )
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``smallest``, the minimum lower neighbour of each edge's ``endpoint_col``, or null if it has none."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "smallest")
    )
    return join_lookup(edges, min_neighbours, endpoint_col, spread_by=edges.columns)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_upper)"
    )
    violations = (
        endpoints.groupBy("member")
        .agg(expr("bool_or(is_upper) AND count(*) > 1 AS tangled"))
        .where("tangled")
    )
    return violations.count() == 0
