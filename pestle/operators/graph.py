"""Reachability and topological ordering for a directed graph, given as an edge table with ``src`` and ``dst`` columns.

Duplicate edges and cycles are allowed. Every algorithm iterates to a fixed point with no depth limit and materializes
each iteration, so it either returns a complete result or fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pestle.operators.joins import skew_join, union_by_name
from pestle.operators.key_sets import KeySet
from pestle.runtime import append_with_metrics, new_scratch_path
from pestle.sources.sorted_runs import SortedRuns, range_partition_by_key


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``src``, ``dst`` pair connected by a path, with its shortest-path ``distance``.

    Uses path doubling: each iteration joins only the pairs at the current maximum distance to all known paths, so a
    chain of a thousand edges takes ten iterations. Each iteration writes only the new pairs.
    """
    scratch_path = new_scratch_path(edges.sparkSession, "closure")
    new_paths = edges.select("src", "dst").distinct().withColumn("distance", lit(1))
    max_distance = 1
    while True:
        paths, metrics = append_with_metrics(
            new_paths, scratch_path, farthest=f"count_if(distance = {max_distance})"
        )
        if not metrics["farthest"]:
            return paths
        frontier = paths.where(col("distance") == max_distance).selectExpr(
            "src", "dst AS via"
        )
        extensions = paths.selectExpr(
            "src AS via", "dst", f"distance + {max_distance} AS distance"
        )
        candidates = paths.unionByName(
            skew_join(frontier, extensions, "via").drop("via")
        )
        new_paths = (
            candidates.groupBy("src", "dst")
            .agg(F.min("distance").alias("distance"))
            .where(f"distance > {max_distance}")
        )
        max_distance *= 2


def shortest_distances(
    edges: DataFrame, start_nodes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the shortest ``distance`` to every ``node`` reachable from ``start_nodes``, which have distance 0.

    The ``within`` columns must exist on both inputs and separate independent searches that run in the same pass.
    Each node is expanded once, in the step that first reaches it.
    """
    initial_visits = start_nodes.distinct().withColumn("change", lit(0).cast("bigint"))
    visits = _traverse_breadth_first(
        _store_sorted_edges(edges, within),
        initial_visits,
        within,
        lambda step: F.min("step") == step,
    )
    return visits.groupBy(*start_nodes.columns).agg(F.min("step").alias("distance"))


def topological_levels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and ``level``, the length of the longest path ending at it.

    Self-loops are ignored. Nodes on or downstream of a cycle have a null level.

    Uses Kahn's algorithm: every node has a counter initialized to its in-degree. Each step takes the nodes whose
    counters just reached zero and decrements those of their successors. A node's level is the step at which its
    counter reaches zero.
    """
    edges = _store_sorted_edges(edges)
    non_loop_edges = edges.where("node != dst")
    endpoints = union_by_name(
        [
            edges.selectExpr("node", "0 AS change"),
            non_loop_edges.selectExpr("dst AS node", "1 AS change"),
        ]
    )
    is_ready = F.sum("change") == 0
    visits = _traverse_breadth_first(
        non_loop_edges,
        endpoints.groupBy("node").agg(F.sum("change").alias("change")),
        (),
        lambda _: is_ready,
    )
    return visits.groupBy("node").agg(
        F.max("change").alias("in_degree"), when(is_ready, F.max("step")).alias("level")
    )


def _store_sorted_edges(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Materialize the distinct edges as ``node``, ``dst`` pairs sorted by ``node``."""
    distinct_edges = edges.select(col("src").alias("node"), *within, "dst").distinct()
    return _create_sorted_runs(distinct_edges, "edges").add(
        range_partition_by_key(distinct_edges, "node")
    )


def _create_sorted_runs(template_df: DataFrame, label: str) -> SortedRuns:
    return SortedRuns(
        template_df.sparkSession,
        new_scratch_path(template_df.sparkSession, label),
        template_df.schema,
        "node",
    )


def _traverse_breadth_first(
    edges: DataFrame,
    initial_visits: DataFrame,
    within: Sequence[str],
    is_ready: Callable[[int], Column],
) -> DataFrame:
    """Traverse breadth-first from ``initial_visits`` and return a visit log of ``node``, ``step`` and ``change``.

    Each step expands the nodes logged by the previous step that satisfy ``is_ready``, an aggregate over all of a node's
    log rows. It logs every node it reaches, with ``change`` set to minus the number of edges followed to that node.

    The log is append-only apart from occasional compaction, and has at most one row per edge plus the initial rows.
    A step shuffles only the rows that match its frontier. With string node ids it also skips unrelated pages of both
    tables.
    """
    node_keys = ["node", *within]
    new_visits = initial_visits.withColumn("step", lit(0))
    visit_log = _create_sorted_runs(new_visits, "visits")
    for step in count():
        frontier = KeySet.stored(visit_log.add, new_visits, node_keys)
        if not frontier:
            return visit_log.read()
        node_states = (
            frontier.select_from(visit_log.read())
            .groupBy(*node_keys)
            .agg(is_ready(step).alias("is_ready"))
        )
        out_edges = frontier.select_from(
            edges, spread_by=["dst"], only=node_states.where("is_ready")
        )
        edges_by_dst = out_edges.groupBy(col("dst").alias("node"), *within)
        new_visits = edges_by_dst.agg(
            (-F.count("*")).alias("change"), lit(step + 1).alias("step")
        )
