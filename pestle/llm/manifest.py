"""Merkle manifest for a dataset: a single root digest and a compact inclusion proof for every row.

Each row is a leaf. Each source's leaves, ordered by id, form a subtree, and the subtree roots (subroots), ordered by
source, form the top-level tree. Given a trusted root, any row can be verified without reading the other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from pestle.functions.sql import quoted
from pestle.llm.postorder_log import (
    LEVELS_PER_TIER,
    extract_paths,
    tree_height,
    is_root,
    write_log,
)
from pestle.llm.steps import (
    join_lookup,
    with_global_row_number,
    passing_steps,
    store,
    materialize_with_row_ids,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Id of the top-level tree built over the subroots. Per-source trees are numbered from 0.
TOP_TREE_ID = -1


def leaf_digest(*fields: Column | str) -> Column:
    """Return the hex SHA-256 of the fields in order, each encoded as '<UTF-8 byte count>:<value>' or '-' if null."""
    values = [
        (col(quoted(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in length_prefixed]), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was modified."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def concat_sibling_digests(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests into one string, ordered leaf to root and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest backed by three materialized tables.

    ``leaves`` maps each row to a ``tree`` and an ``index``, ``sources`` holds each tree's ``source``, ``size`` and
    ``subroot``, and ``log`` holds all nodes in postorder.
    """

    leaves: DataFrame
    sources: DataFrame
    log: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = LEAF_FIELDS,
        note: Column | None = None,
        builder_levels: int = LEVELS_PER_TIER,
    ) -> Manifest:
        """Build a manifest over the ``fields`` of every row. ``note`` is stored with each leaf but is not hashed.

        Texts are read once, hashed in full and never shuffled. Other columns are ignored. Null and empty fields
        hash differently. Null sources and null ids sort first, rows with the same id are ordered by digest, and
        each duplicate row gets its own leaf. An empty input has no leaves and no root.
        """
        note = lit(None).cast("string") if note is None else note
        hashed = docs.select(
            "source", "doc_id", leaf_digest(*fields).alias("digest"), note.alias("note")
        )
        with passing_steps(docs.sparkSession) as retain:
            ranked = with_global_row_number(
                materialize_with_row_ids(hashed, "copy"),
                "source",
                "doc_id",
                "digest",
                "copy",
            )
            source_ranges = ranked.groupBy("source").agg(
                F.min("number").alias("first"), count("*").alias("size")
            )
            trees = with_global_row_number(source_ranges, "source").withColumnRenamed(
                "number", "tree"
            )
            # Wrap the join key in a struct so that null sources match each other.
            join_key = struct("source").alias("group")
            tree_lookup = trees.select(join_key, "tree", "first", "size")
            joined = join_lookup(
                ranked.select("*", join_key), tree_lookup, "group", spread_by=["number"]
            )
            leaves = retain(
                joined.selectExpr(
                    "tree",
                    "size",
                    "number - first AS index",
                    "doc_id",
                    "digest",
                    "note",
                )
            )
            trees = retain(trees.drop("first"))
        num_trees, max_size = trees.agg(count("*"), F.max("size")).first()
        source_log = write_log(leaves, tree_height(max_size or 0), builder_levels)
        sources = store(
            trees.join(
                source_log.where(is_root()).selectExpr("tree", "digest AS subroot"),
                "tree",
            )
        )
        top_log = write_log(
            _build_top_tree_leaves(sources, num_trees),
            tree_height(num_trees),
            builder_levels,
        )
        return cls(leaves, sources, source_log.unionByName(top_log))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(
            *[
                spark.read.parquet(f"{path}/{name}")
                for name in ("leaves", "sources", "log")
            ]
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory for publishing alongside the dataset."""
        for name, df in {
            "leaves": self.leaves,
            "sources": self.sources,
            "log": self.log,
        }.items():
            df.write.parquet(f"{path}/{name}")

    @cached_property
    def root(self) -> str | None:
        root_row = self.log.where((col("tree") == TOP_TREE_ID) & is_root()).first()
        return root_row and root_row["digest"]

    def proofs(self, condition: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``note``, ``leaf``, ``source``, ``subroot`` and ``proof`` for each leaf.

        ``condition`` optionally filters ``leaves``. Only siblings on the selected paths are extracted from the log.
        """
        leaves = self.leaves if condition is None else self.leaves.where(condition)
        num_trees, max_size = self.sources.agg(count("*"), F.max("size")).first()
        selected_sources = self.sources.join(
            leaves.select("tree").distinct(), "tree", "left_semi"
        )
        top_paths = extract_paths(
            self.log,
            _build_top_tree_leaves(selected_sources, num_trees),
            tree_height(num_trees),
        )
        enriched = join_lookup(
            leaves, self.sources.drop("size"), "tree", spread_by=["tree", "index"]
        )
        payload = struct(
            "doc_id", "note", col("digest").alias("leaf"), "source", "subroot"
        )
        suffixes = top_paths.selectExpr("payload AS tree", "path")
        paths = extract_paths(
            self.log,
            enriched.withColumn("payload", payload),
            tree_height(max_size or 0),
            suffixes,
        )
        return paths.selectExpr("payload.*", "path AS proof")


def _build_top_tree_leaves(sources: DataFrame, num_trees: int) -> DataFrame:
    """Convert sources to leaves of the top-level tree, with each source's tree id as ``payload``."""
    position_exprs = f"{TOP_TREE_ID}L AS tree", f"{num_trees}L AS size", "tree AS index"
    return sources.selectExpr(*position_exprs, "subroot AS digest", "tree AS payload")
