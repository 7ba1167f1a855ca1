"""Compare two snapshots of a table at the partition, row or aggregate level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, struct

from pestle.functions.amounts import coalesce_zero
from pestle.functions.sql import quoted
from pestle.operators.joins import drill_across, union_by_name
from pestle.operators.key_sets import KeySet
from pestle.runtime import checkpoint

# Maps each partition value to its row count and the sum of its row hashes.
Digests = dict[int, tuple[int, Decimal]]


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash the columns with their null flags. Spark's hash skips nulls, so (x, null) would collide with (null, x)."""
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, columns))})"
    )


def compute_partition_digests(
    df: DataFrame, partition_col: str, columns: Sequence[str]
) -> Digests:
    """Compute a digest of ``columns`` for each partition. It is order-independent, so no rows are shuffled.

    The probability that two different partitions have the same digest is 1 in 2**64.
    """
    digests_df = df.groupBy(partition_col).agg(
        count("*"), F.sum(_null_safe_hash(columns).cast("decimal(28, 0)"))
    )
    return {
        partition: (row_count, hash_sum)
        for partition, row_count, hash_sum in digests_df.collect()
    }


def find_changed_partitions(left: Digests, right: Digests) -> list[int]:
    """Return the partitions that differ between two snapshots or exist in only one of them."""
    return sorted(
        partition
        for partition in left.keys() | right.keys()
        if left.get(partition) != right.get(partition)
    )


def drifted_rows(
    stored: DataFrame, source: DataFrame, grain: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between a stored table and its source. The grain must be unique on each side.

    ``drift`` is 'deleted' for a row found only in ``stored``, 'missing' for one found only in ``source``, and 'stale'
    if any of ``columns`` differs. Comparisons are null-safe, including on the grain. The ``stored`` and ``source``
    structs hold each side's columns, or null if that side has no row.

    Only a key hash and a content hash per row are shuffled at first, and only rows with mismatched hashes are joined.
    As with the digests, the probability of missing a difference is 1 in 2**64.
    """
    key_hash = _null_safe_hash(grain).alias("_identity")
    sides = {
        "stored": stored.select("*", key_hash),
        "source": source.select("*", key_hash),
    }
    hashes = union_by_name(
        df.select("_identity", _null_safe_hash([*grain, *columns]).alias("_content"))
        for df in sides.values()
    )
    mismatches = (
        hashes.groupBy("_identity")
        .agg(bit_xor("_content").alias("_content"))
        .where("_content != 0")
    )
    candidate_keys = KeySet.stored(
        checkpoint, mismatches.select("_identity"), ["_identity"]
    )
    left, right = (
        candidate_keys.sift(df)[0].select(
            struct(*grain).alias("_grain"), struct(*columns).alias(side)
        )
        for side, df in sides.items()
    )
    drift_expr = "CASE WHEN source IS NULL THEN 'deleted' WHEN stored IS NULL THEN 'missing' ELSE 'stale' END AS drift"
    diff_df = left.join(right, "_grain", "full").where("NOT stored <=> source")
    return diff_df.selectExpr("_grain.*", drift_expr, "stored", "source")


def diff_totals(
    before: DataFrame, after: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the groups where any measure's sum differs, with ``<measure>_before`` and ``<measure>_after`` columns.

    A group missing from one snapshot counts as 0 there. Both snapshots are aggregated in a single shuffle.
    """
    snapshots = {"before": before, "after": after}
    sides = [
        df.select(
            *grain, *[col(measure).alias(f"{measure}_{suffix}") for measure in measures]
        )
        for suffix, df in snapshots.items()
    ]
    total_cols = [f"{measure}_{suffix}" for measure in measures for suffix in snapshots]
    totals = drill_across(sides, grain).select(
        *grain, *[coalesce_zero(name).alias(name) for name in total_cols]
    )
    return totals.where(
        " OR ".join(f"{measure}_before != {measure}_after" for measure in measures)
    )


def with_previous_totals(
    totals: DataFrame,
    snapshots: Mapping[str, DataFrame],
    grain: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_<name>`` columns from each named earlier snapshot of the totals, using 0 for missing groups."""
    join_key = struct(*grain).alias("_group")
    result = totals.select("*", join_key)
    for name, snapshot in snapshots.items():
        previous_cols = [f"{measure}_{name}" for measure in measures]
        result = result.join(
            snapshot.select(join_key, *measures).toDF("_group", *previous_cols),
            "_group",
            "left",
        ).fillna(0, previous_cols)
    return result.drop("_group")
