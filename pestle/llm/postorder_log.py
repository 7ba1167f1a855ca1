"""Merkle trees with a fan-out of 16, each stored as an append-only log in postorder.

A node is appended right after its last child, so its position depends only on its level and last leaf: every complete
subtree to the left is already in the log. Tasks that each process an aligned block of leaves can therefore write their
parts of the log independently, and a proof locates its siblings arithmetically, without pointers or an index.

Many trees share one table. In a ``tree`` of ``size`` leaves, a node is identified by its ``level`` (0 for leaves) and
its ``index`` from the left. A parent hashes the concatenated hex digests of its 1 to 16 children, even if it has only
one. In a single-leaf tree, the leaf is the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pestle.llm.steps import store
from pestle.operators.joins import union_by_name

FAN_OUT_BITS = 4
FAN_OUT = 1 << FAN_OUT_BITS
# Each tier builds this many levels, so a block has at most 4,096 input nodes.
LEVELS_PER_TIER = 3

LOG_SCHEMA = "tree long, position long, size long, level int, index long, digest string"
# Proof path from leaf to root: the concatenated digests of the left and right siblings at each level.
PATH_TYPE = "array<struct<left: string, right: string>>"
# SQL expression for the root's level, computed from the tree's size.
_HEIGHT_SQL = f"IF(size = 1, 0, int(ceil(length(bin(size - 1)) / {FAN_OUT_BITS})))"


def tree_height(size: int) -> int:
    """Return the root's level in a tree with ``size`` leaves."""
    return -(-max(size - 1, 0).bit_length() // FAN_OUT_BITS)


def node_position_sql(size: str, level: str, index: str) -> str:
    """Return SQL for a node's log position: its level plus the number of complete subtrees before its last leaf."""
    last_leaf = (
        f"(least(shiftleft({index} + 1, {FAN_OUT_BITS} * ({level})), {size}) - 1)"
    )
    subtree_counts = [
        f"shiftright({last_leaf}, {bits})" for bits in range(0, 48, FAN_OUT_BITS)
    ]
    return f"({level}) + {' + '.join(subtree_counts)}"


def is_root() -> Column:
    return expr(f"shiftright(size - 1, {FAN_OUT_BITS} * level) = 0")


def write_log(
    leaves: DataFrame, max_height: int, levels_per_tier: int = LEVELS_PER_TIER
) -> DataFrame:
    """Build and materialize the log from ``leaves`` with columns ``tree``, ``size``, ``index`` and ``digest``.

    The block roots of each tier are the input to the next tier, up to ``max_height``, the height of the tallest tree.
    """
    nodes = leaves.withColumn("level", lit(0))
    tiers = []
    for base_level in range(0, max(max_height, 1), levels_per_tier):
        tiers.append(store(_build_tier(nodes, base_level, levels_per_tier)))
        nodes = tiers[-1].where(
            (col("level") == base_level + levels_per_tier) & ~is_root()
        )
    return union_by_name(tiers)


def _build_tier(nodes: DataFrame, base_level: int, num_levels: int) -> DataFrame:
    """Build the ``num_levels`` levels above ``base_level``, emitting each block in postorder along with any leaves."""
    schema = to_arrow_schema(StructType.fromDDL(LOG_SCHEMA))

    def build_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_by_level: list[list[str]] = [[] for _ in range(num_levels)]

        def append_node(
            tree: int, position: int, size: int, level: int, index: int, digest: str
        ) -> Iterator[tuple]:
            if level == 0:
                yield tree, position, size, level, index, digest
            for siblings in pending_by_level:
                last_index = (size - 1) >> (FAN_OUT_BITS * level)
                if last_index == 0:
                    return
                siblings.append(digest)
                if len(siblings) < FAN_OUT and index < last_index:
                    return
                digest = hashlib.sha256("".join(siblings).encode()).hexdigest()
                siblings.clear()
                position = position + 1
                level = level + 1
                index = index >> FAN_OUT_BITS
                yield tree, position, size, level, index, digest

        for batch in batches:
            if entries := list(
                chain.from_iterable(map(append_node, *batch.to_pydict().values()))
            ):
                yield pa.record_batch(
                    list(map(list, zip(*entries, strict=True))), schema=schema
                )

    positioned = nodes.withColumn(
        "position", expr(node_position_sql("size", "level", "index"))
    ).select(*schema.names)
    blocks = positioned.repartition(
        "tree", shiftright("index", FAN_OUT_BITS * num_levels)
    )
    return blocks.sortWithinPartitions("tree", "index").mapInArrow(
        build_partition, LOG_SCHEMA
    )


def extract_paths(
    log: DataFrame,
    leaves: DataFrame,
    max_height: int,
    root_paths: DataFrame | None = None,
) -> DataFrame:
    """Return the ``payload`` and proof ``path`` of ``leaves`` with ``tree``, ``size``, ``index`` and ``payload``.

    ``root_paths`` optionally gives each ``tree`` a ``path`` that continues from its root. Paths are propagated down one
    level at a time, so a node is joined with at most 16 others and the wide per-leaf rows are never shuffled.
    """
    bundle_agg = collect_list(
        struct(expr(f"int(index % {FAN_OUT}) AS slot"), "payload")
    ).alias("bundle")
    bundles = leaves.groupBy(
        "tree", "size", shiftright("index", FAN_OUT_BITS).alias("index")
    ).agg(bundle_agg)
    child_digests = store(_read_child_digests(log, bundles, max_height))
    # A single-leaf tree has no child digests. It starts at level 1 like a tree of height 1, but adds no path element.
    roots = bundles.selectExpr(
        "tree", f"greatest({_HEIGHT_SQL}, 1) AS level", "0L AS index"
    ).distinct()
    roots = store(
        roots.withColumn("path", array().cast(PATH_TYPE))
        if root_paths is None
        else roots.join(root_paths, "tree")
    )
    propagated = []

    def join_child_digests(level: int) -> DataFrame:
        nodes = union_by_name(
            [roots.where(col("level") == level).drop("level"), *propagated]
        )
        children = child_digests.where(col("level") == level).drop("level")
        return nodes.join(
            children, ["tree", "index"], "left" if level == 1 else "inner"
        )

    for level in range(max_height, 1, -1):
        slots = join_child_digests(level).withColumn(
            "slot", expr("explode(sequence(0, size(run) - 1))")
        )
        propagated = [
            slots.select(
                "tree", expr(f"index * {FAN_OUT} + slot AS index"), _extend_path()
            )
        ]
    leaf_rows = (
        join_child_digests(1)
        .join(bundles, ["tree", "index"])
        .select("run", "path", inline("bundle"))
    )
    return leaf_rows.select("payload", _extend_path())


def _read_child_digests(
    log: DataFrame, parents: DataFrame, max_height: int
) -> DataFrame:
    """Look up the ordered child digests (``run``) of the level-1 ``parents`` and their ancestors by log position."""
    levels = explode(lit(list(range(1, max(max_height, 1) + 1)))).alias("level")
    exploded = parents.select("tree", "size", "index", levels).where(
        f"level <= {_HEIGHT_SQL}"
    )
    ancestors = exploded.withColumn(
        "index", expr(f"shiftright(index, {FAN_OUT_BITS} * (level - 1))")
    ).distinct()
    last_child = f"least((index + 1) * {FAN_OUT} - 1, shiftright(size - 1, {FAN_OUT_BITS} * (level - 1)))"
    children = ancestors.withColumn(
        "child", expr(f"explode(sequence(index * {FAN_OUT}, {last_child}))")
    )
    positions = children.selectExpr(
        "tree",
        "level",
        "index",
        f"{node_position_sql('size', 'level - 1', 'child')} AS position",
    )
    joined = positions.join(
        log.select("tree", "position", "digest"), ["tree", "position"]
    )
    sorted_children = sort_array(collect_list(struct("position", "digest")))
    return joined.groupBy("tree", "level", "index").agg(
        sorted_children["digest"].alias("run")
    )


def _extend_path() -> Column:
    """Return the ``path`` of the child at ``slot`` by prepending its siblings in ``run`` to the parent's path."""
    left = "array_join(slice(run, 1, slot), '')"
    right = f"array_join(slice(run, slot + 2, {FAN_OUT}), '')"
    return expr(
        f"IF(run IS NULL, path, concat(array(struct({left} AS left, {right} AS right)), path)) AS path"
    )
