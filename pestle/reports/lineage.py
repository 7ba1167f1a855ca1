"""Reports on a lineage table, where each row records that ``object_name`` depends on ``depends_on_object``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from pestle.operators.graph import (
    shortest_distances,
    topological_levels,
    transitive_closure,
)
from pestle.operators.joins import union_by_name
from pestle.runtime import create_local_df


def _lineage_edges(dependencies_df: DataFrame) -> DataFrame:
    return dependencies_df.selectExpr("depends_on_object AS src", "object_name AS dst")


def reload_scopes(dependencies_df: DataFrame) -> DataFrame:
    """Return the tables to reload when each ``root_object`` changes. A non-source table is included in its own scope."""
    dependents_df = transitive_closure(_lineage_edges(dependencies_df)).where(
        "src != dst"
    )
    self_pairs_df = dependencies_df.selectExpr(
        "object_name AS root_object", "object_name"
    ).distinct()
    return dependents_df.selectExpr(
        "src AS root_object", "dst AS object_name"
    ).unionByName(self_pairs_df)


def impact_analysis(
    dependencies_df: DataFrame, downstream_of: str, upstream_of: str
) -> DataFrame:
    """Return all objects downstream of one table and upstream of another, with the shortest distance to each."""
    lineage_df = _lineage_edges(dependencies_df)
    edges_df = union_by_name(
        [
            lineage_df.selectExpr("'downstream' AS direction", "src", "dst"),
            lineage_df.selectExpr(
                "'upstream' AS direction", "dst AS src", "src AS dst"
            ),
        ]
    )
    roots = [("downstream", downstream_of), ("upstream", upstream_of)]
    roots_df = create_local_df(
        dependencies_df.sparkSession, roots, "direction string, node string"
    )
    reachable_df = shortest_distances(edges_df, roots_df, within=["direction"]).where(
        "distance > 0"
    )
    load_targets_df = lineage_df.selectExpr(
        "dst AS node", "true AS is_loaded"
    ).distinct()
    return reachable_df.join(load_targets_df, "node", "left").select(
        "direction",
        col("node").alias("object_name"),
        "distance",
        isnull("is_loaded").alias("is_source"),
    )


def load_levels(dependencies_df: DataFrame) -> DataFrame:
    """Return each table's level in topological load order. Tables in or downstream of a cycle are marked as blocked."""
    return topological_levels(_lineage_edges(dependencies_df)).selectExpr(
        "node AS object_name",
        "in_degree AS dependency_cnt",
        "level AS load_level",
        "level IS NULL AS is_blocked",
    )
