"""Roll up amounts in a hierarchy where each node has at most one parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pestle.operators.joins import Lookup, look_up, union_by_name
from pestle.operators.ordering import with_preceding_max
from pestle.runtime import materialize, materialize_with_metrics

_SUBTREE_COLUMNS = ("size", "depth", "total")


def roll_up_hierarchy(nodes: DataFrame) -> DataFrame:
    """Aggregate each node's subtree: the node and all of its descendants, each counted once.

    ``nodes`` has one row per ``node`` with its ``parent`` and ``amount``; a node with an unknown parent is a root.
    The result replaces ``parent`` with the subtree's ``size``, ``total`` and ``depth``, the maximum distance to a
    descendant.

    Uses pointer jumping instead of listing ancestor-descendant pairs. Each node keeps one running total and one
    ancestor pointer whose distance doubles every iteration, so the work is O(nodes * log(depth)).
    """
    initial_subtrees = nodes.selectExpr(
        "node", "parent", "CAST(amount AS decimal(38,4)) AS amount"
    ).selectExpr(
        "*",
        "1L AS size",
        "0 AS depth",
        "amount AS total",
        "parent AS ancestor",
        "struct(node AS member, 0 AS distance) AS landmark",
    )
    subtrees = materialize(initial_subtrees)
    jump_distance = 1
    prev_growing_count = None
    while True:
        subtrees, metrics = materialize_with_metrics(
            _expand_subtrees(subtrees, jump_distance),
            growing="count_if(has_grown)",
            new_landmarks="count_if(has_new_landmark)",
        )
        jump_distance *= 2
        # At least one finite-depth subtree stops growing per iteration. Once none stops, the rest are on cycles.
        if (
            metrics["growing"] in (0, prev_growing_count)
            and not metrics["new_landmarks"]
        ):
            break
        prev_growing_count = metrics["growing"]
    acyclic = subtrees.where("NOT has_grown").select(
        "node", "amount", *_SUBTREE_COLUMNS
    )
    return (
        acyclic.unionByName(_roll_up_cycles(subtrees, jump_distance))
        if metrics["growing"]
        else acyclic
    )


def _merged() -> list[Column]:
    """Return aggregates that merge subtrees into a node's own row, the only one with a parent and an amount."""
    sums = [F.sum(name).alias(name) for name in ("size", "total")]
    return sums + [F.max(name).alias(name) for name in ("depth", "parent", "amount")]


def _expand_subtrees(subtrees: DataFrame, jump_distance: int) -> DataFrame:
    """Extend each subtree from the descendants closer than ``jump_distance`` to those closer than twice that.

    ``landmark`` holds the smallest node id in the subtree and the distance to that node.
    """
    with_ancestor = subtrees.where("ancestor IS NOT NULL")
    contributions = with_ancestor.selectExpr(
        "ancestor AS node",
        "size",
        "total",
        f"depth + {jump_distance} AS depth",
        f"struct(landmark.member, landmark.distance + {jump_distance} AS distance) AS offered",
    )
    ancestor_lookup = Lookup(
        with_ancestor.select("node", "ancestor"), {"node": col("ancestor")}
    )
    return (
        union_by_name(
            [look_up(subtrees, [ancestor_lookup], spread_by=["node"]), contributions]
        )
        .groupBy("node")
        .agg(
            *_merged(),
            *[F.min(name).alias(name) for name in ("ancestor", "landmark", "offered")],
        )
        .where("landmark IS NOT NULL")
        .selectExpr(
            "* EXCEPT (landmark, offered)",
            "least(landmark, offered) AS landmark",
            "offered IS NOT NULL AS has_grown",
            "offered < landmark AS has_new_landmark",
        )
    )


def _roll_up_cycles(subtrees: DataFrame, jump_distance: int) -> DataFrame:
    """Roll up the nodes on cycles. Nodes on the same cycle share their descendants: all trees rooted on that cycle.

    They also share a landmark, which identifies the cycle. Their distances from it give their order around the cycle.
    """
    cycle_nodes = subtrees.where("has_grown").selectExpr(
        "node",
        "parent",
        "amount",
        "landmark",
        "1L AS size",
        "0 AS depth",
        "amount AS total",
    )
    branches = subtrees.where("NOT has_grown").selectExpr(
        "parent AS node", "size", "depth + 1 AS depth", "total"
    )
    trees = materialize(
        union_by_name([cycle_nodes, branches])
        .groupBy("node")
        .agg(*_merged(), F.max("landmark").alias("landmark"))
        .where("landmark IS NOT NULL")
        .selectExpr(
            "*",
            "landmark.member AS cycle",
            f"{jump_distance} - landmark.distance AS place",
        )
        .withColumn("farthest", col("depth") + col("place"))
    )
    cycle_totals = trees.groupBy("cycle").agg(
        *map(
            expr,
            [
                "sum(size) AS size",
                "sum(total) AS total",
                "count(*) AS length",
                "max(farthest) AS direct",
            ],
        )
    )
    # Parent pointers lead to lower ``place`` values, so paths that enter at a lower one must wrap around the cycle.
    with_prefix_max = with_preceding_max(
        trees,
        "place",
        "farthest",
        "passed",
        within=["cycle"],
        bits=jump_distance.bit_length(),
    )
    cycle_lookup = Lookup.by(cycle_totals, "cycle")
    depth_expr = "int(greatest(direct, passed + length) - place) AS depth"
    return look_up(with_prefix_max, [cycle_lookup], spread_by=["node"]).selectExpr(
        "node", "amount", "size", depth_expr, "total"
    )
