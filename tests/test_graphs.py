"""Test the graph and hierarchy operators against a reference breadth-first search in Python."""

import random

import pytest

from pestle.operators.graph import (
    shortest_distances,
    topological_levels,
    transitive_closure,
)
from pestle.operators.hierarchy import roll_up_hierarchy
from pestle.runtime import create_local_df
from pestle.sources.table import Table
from tests.support import collect_sorted_tuples


def compute_shortest_distances(edges, start):
    """Return the shortest distance to each node reachable from `start` through at least one edge."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def generate_random_edges(seed):
    rng = random.Random(seed)
    return [(rng.randrange(30), rng.randrange(30)) for _ in range(40)] + [
        (1, 1),
        (2, 3),
        (2, 3),
    ]


@pytest.mark.parametrize(
    "edges",
    [
        generate_random_edges(1),
        [(n, n + 1) for n in range(130)],
        [(n, (n + 1) % 8) for n in range(8)],
    ],
)
def test_transitive_closure_returns_all_shortest_distances(spark, edges):
    expected = [
        (src, *node_distance)
        for src in {src for src, _ in edges}
        for node_distance in compute_shortest_distances(edges, src).items()
    ]
    assert collect_sorted_tuples(
        transitive_closure(create_local_df(spark, edges, "src int, dst int"))
    ) == sorted(expected)


def test_shortest_distances_with_start_node_in_cycle(spark, no_broadcast):
    edges = [*generate_random_edges(2), (0, 5), (5, 0)]
    distances_df = shortest_distances(
        create_local_df(spark, edges, "src int, dst int"),
        create_local_df(spark, [(0,)], "node int"),
    )
    assert dict(collect_sorted_tuples(distances_df)) == compute_shortest_distances(
        edges, 0
    ) | {0: 0}


def test_topological_level_is_longest_path_or_null_when_blocked_by_cycle(spark):
    edges = ["ab", "ab", "bc", "ac", "cc", "ss", "cx", "xy", "yx", "yz"]
    assert collect_sorted_tuples(
        topological_levels(create_local_df(spark, edges, "src string, dst string"))
    ) == [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 2, 2),
        ("s", 0, 0),
        ("x", 2, None),
        ("y", 1, None),
        ("z", 1, None),
    ]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_levels_and_distances_on_long_chain(spark, set_broadcast_limit, limit):
    set_broadcast_limit(limit)
    # The chain ends in a hub node, so every iteration has a hot key.
    edges_df = create_local_df(
        spark, [(min(n, 40), n + 1) for n in range(50)], "src int, dst int"
    )
    assert collect_sorted_tuples(topological_levels(edges_df)) == [
        (n, min(n, 1), min(n, 41)) for n in range(51)
    ]
    distances_df = shortest_distances(
        edges_df, create_local_df(spark, [(0,)], "node int")
    )
    assert collect_sorted_tuples(distances_df) == [(n, min(n, 41)) for n in range(51)]


def test_topological_levels_write_volume_is_linear_in_graph_size_regardless_of_depth(
    spark, monkeypatch
):
    # Each non-root node also depends on the first root, so its in-degree counter stays pending until its level is reached.
    layered_edges = [
        (f"{level}.{a}", f"{level + 1}.{b}")
        for level in range(12)
        for a in range(3)
        for b in range(3)
    ]
    edges = {*layered_edges, *[("0.0", dst) for _, dst in layered_edges]}
    written_row_counts = []
    original_writer = Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda table, df: written_row_counts.append(df.count())
        or original_writer(table, df),
    )
    levels_df = topological_levels(
        create_local_df(spark, edges, "src string, dst string")
    )
    assert dict(collect_sorted_tuples(levels_df, "node", "level")) == {
        f"{level}.{n}": level for level in range(13) for n in range(3)
    }
    assert sum(written_row_counts) <= 2 * len(edges) + 39


def generate_random_parents(seed):
    """Assign random parents within small groups of nodes, producing cycles of varying length with subtrees attached."""
    rng = random.Random(seed)
    return {
        node: rng.choice([None, -1, *range(node // 30 * 30, node // 30 * 30 + 30)])
        for node in range(900)
    }


@pytest.mark.parametrize(
    "parents",
    [
        generate_random_parents(1),
        generate_random_parents(2),
        {node: node - 1 for node in range(70)},
        {node: (node + 1) % 11 for node in range(11)}
        | {20: 3, 21: 20, 22: 21, 30: 30, 31: 30, 40: 41, 41: 40},
        {node: (node + 7) % 300 for node in range(300)},
    ],
    ids=["random", "another", "chain", "cycles", "one large cycle"],
)
def test_hierarchy_rollup_counts_each_descendant_once(spark, parents):
    edges = [(parent, node) for node, parent in parents.items()]
    subtrees = {
        node: compute_shortest_distances(edges, node) | {node: 0} for node in parents
    }
    expected = [
        (node, node**2, len(subtree), max(subtree.values()), sum(m**2 for m in subtree))
        for node, subtree in subtrees.items()
    ]
    records = [(node, parent, node**2) for node, parent in parents.items()]
    nodes_df = create_local_df(spark, records, "node int, parent int, amount int")
    assert collect_sorted_tuples(roll_up_hierarchy(nodes_df)) == sorted(expected)


def test_rollup_handles_deep_hierarchy_without_broadcast_joins(spark, no_broadcast):
    chain_df = spark.range(5000).selectExpr(
        "id AS node", "least(id - 1, 3000) AS parent", "1 AS amount"
    )
    root_df = roll_up_hierarchy(chain_df).where("node = 0")
    assert collect_sorted_tuples(root_df, "size", "depth", "total") == [
        (5000, 3001, 5000)
    ]
