"""Skew-resistant many-to-one lookup joins, and drill-across of aggregates on a shared grain."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from pestle.functions.sql import literal, quoted
from pestle.runtime import (
    get_broadcast_threshold,
    checkpoint,
    estimate_size_bytes,
    fits_broadcast,
    fits_size_limit,
    create_local_df,
    materialize,
)

SLICES_PER_PARTITION = 64
SAMPLE_BYTES = 2 * 1024 * 1024
MIN_SAMPLE_FRACTION = 0.0001
ROWS_PER_CELL = 1000
# Above this many hot keys, use a broadcast table: the driver keeps many string copies of a plan's literals.
MAX_LISTED_KEYS = 128
# An input small enough for a single task gets through a hash join quickly without salting, regardless of skew.
UNSALTED_BYTES = 128 * 1024 * 1024
# Fraction of the broadcast threshold for a lookup table as large as its input, where a shuffle is just as cheap.
SMALL_INPUT_FRACTION = 1 / 64

# Hot key hashes grouped by salt count. Salt counts are powers of eight to keep the number of groups small.
HotKeys = dict[int, list[int]]


@dataclass(frozen=True)
class Lookup:
    """A many-to-one join against a lookup table: each input row matches at most one table row.

    ``on`` maps the table's join key columns to expressions over the input; its other columns are added to the
    result. Unmatched rows get the ``defaults``, or null. ``condition`` builds an extra join predicate from a
    function that resolves the table's columns by name. Without ``measured_bytes``, the table's size is estimated
    from its input files. The table is broadcast if it fits within ``broadcast_share`` of the broadcast threshold.
    """

    table: DataFrame
    on: Mapping[str, Column]
    defaults: Mapping[str, Any] = field(default_factory=dict)
    condition: Callable[[Callable[[str], Column]], Column] | None = None
    measured_bytes: int | None = None
    broadcast_share: float = 1

    def fits_broadcast(self, fraction: float = 1) -> bool:
        limit = math.floor(fraction * get_broadcast_threshold(self.table.sparkSession))
        return (
            fits_size_limit(self.table, limit)
            if self.measured_bytes is None
            else self.measured_bytes <= limit
        )

    @classmethod
    def by(cls, table: DataFrame, *columns: str) -> Lookup:
        """Create a lookup whose join keys have the same names on both sides."""
        return cls(table, {name: col(name) for name in columns})


def look_up(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Sequence[str] = (),
    aggregated: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to each lookup table, preserving the row count. Added columns replace same-named ones.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join, with hot keys
    salted across partitions by ``spread_by``, the columns that distinguish rows sharing a key. Leave it empty only
    if no key can be skewed. Hot keys are detected by sampling; ``aggregated`` inputs are checkpointed first, since
    sampling them would cost as much as computing them.
    """
    if not lookups:
        return rows
    shuffled = {
        i: lookup
        for i, lookup in enumerate(lookups)
        if not lookup.fits_broadcast(lookup.broadcast_share)
    }
    # These need a shuffle hash hint, or Spark would auto-broadcast them.
    hinted = {
        i
        for i, lookup in shuffled.items()
        if lookup.broadcast_share < 1 and lookup.fits_broadcast()
    }
    hot_keys = {}
    if (
        shuffled
        and spread_by
        and not (hinted == shuffled.keys() and fits_size_limit(rows, UNSALTED_BYTES))
    ):
        rows = checkpoint(rows) if aggregated else rows
        hot_keys = _detect_hot_keys(rows, shuffled, spread_by)
    select_exprs = {name: quoted(name) for name in rows.columns}
    # Run shuffle joins first, while the rows are still narrow.
    for i, lookup in sorted(
        enumerate(lookups), key=lambda entry: entry[0] not in shuffled
    ):
        prefix = f"_lookup{i}_"
        table = lookup.table.toDF(*[prefix + name for name in lookup.table.columns])
        conditions = _join_conditions(lookup, prefix)
        if i in hot_keys:
            rows, table, salt_condition = _salt_hot_keys(
                rows, table, lookup, prefix, hot_keys[i], spread_by
            )
            conditions.append(salt_condition)
        if i in hinted:
            table = table.hint("shuffle_hash")
        rows = rows.join(
            table if i in shuffled else broadcast(table), conditions, "left"
        )
        select_exprs |= _added_column_exprs(lookup, prefix)
    return rows.selectExpr(*select_exprs.values())


def semi_join(
    rows: DataFrame,
    keys_df: DataFrame,
    spread_by: Sequence[str],
    measured_bytes: int | None = None,
) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, which must be distinct, with the size check and salting of a lookup."""
    on = {name: col(name) for name in keys_df.columns}
    key_lookup = Lookup(
        keys_df.selectExpr("*", "true AS _wanted"), on, measured_bytes=measured_bytes
    )
    return look_up(rows, [key_lookup], spread_by).where("_wanted").drop("_wanted")


def skew_join(
    left: DataFrame, right: DataFrame, *on: str, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Inner-join two materialized DataFrames many-to-many, handling key skew on either side.

    The left side is broadcast if it fits the threshold. Otherwise unmatched keys are dropped, and each remaining
    key is salted into a grid of cells with about ``rows_per_cell`` rows from each side.
    """
    if fits_broadcast(left):
        return broadcast(left).join(right, list(on))
    sides = {"_row": left, "_column": right}
    keys_df = union_by_name(
        df.select(*on, lit(1).alias(f"{axis}s")) for axis, df in sides.items()
    )
    grid_dims = [
        ceil(F.count(f"{axis}s") / rows_per_cell).alias(f"{axis}s") for axis in sides
    ]
    grids = Lookup.by(
        materialize(
            keys_df.groupBy(*on).agg(*grid_dims).where("_rows > 0 AND _columns > 0")
        ),
        *on,
    )

    def assign_cells(axis: str, other_axis: str) -> DataFrame:
        columns = sides[axis].columns
        matched_df = look_up(sides[axis], [grids], spread_by=columns).where(
            "_rows IS NOT NULL"
        )
        replica_id = explode(sequence(lit(0), col(f"{other_axis}s") - 1)).alias(
            other_axis
        )
        return matched_df.select(
            *columns, pmod(xxhash64(*columns), f"{axis}s").alias(axis), replica_id
        )

    return (
        assign_cells("_row", "_column")
        .join(assign_cells("_column", "_row"), [*on, *sides])
        .drop(*sides)
    )


def _join_conditions(lookup: Lookup, prefix: str) -> list[Column]:
    def lookup_col(name: str) -> Column:
        return col(quoted(prefix + name))

    key_conditions = [expr == lookup_col(name) for name, expr in lookup.on.items()]
    return (
        [*key_conditions, lookup.condition(lookup_col)]
        if lookup.condition
        else key_conditions
    )


def _added_column_exprs(lookup: Lookup, prefix: str) -> dict[str, str]:
    is_unmatched = f"{quoted(prefix + next(iter(lookup.on)))} IS NULL"
    exprs = {
        name: quoted(prefix + name)
        for name in lookup.table.columns
        if name not in lookup.on
    }
    for name, default in lookup.defaults.items():
        typed_default = f"CAST({literal(default)} AS {lookup.table.schema[name].dataType.simpleString()})"
        exprs[name] = f"IF({is_unmatched}, {typed_default}, {exprs[name]})"
    return {name: f"{expr} AS {quoted(name)}" for name, expr in exprs.items()}


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    lookup: Lookup,
    prefix: str,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the input rows, the table with each hot row replicated once per salt, and the salt join condition."""
    salt_counts = [
        (key_hash, num_salts)
        for num_salts, hashes in hot_keys.items()
        for key_hash in hashes
    ]

    def with_salt_count(
        df: DataFrame, key_cols: Sequence[Column | str], name: str
    ) -> tuple[DataFrame, Column]:
        key_hash = xxhash64(*key_cols)
        if len(salt_counts) <= MAX_LISTED_KEYS:
            return df, coalesce(
                *[when(key_hash.isin(hashes), n) for n, hashes in hot_keys.items()],
                lit(1),
            )
        salt_counts_df = broadcast(
            create_local_df(
                df.sparkSession, salt_counts, f"{name}_key long, {name} int"
            )
        )
        return df.join(
            salt_counts_df, key_hash == col(f"{name}_key"), "left"
        ), coalesce(name, lit(1))

    table, num_copies = with_salt_count(
        table, [quoted(prefix + name) for name in lookup.on], f"{prefix}_their_copies"
    )
    rows, salt_count = with_salt_count(
        rows, _cast_join_keys(lookup), f"{prefix}_own_copies"
    )
    table = table.withColumn(
        f"{prefix}_salt", explode(sequence(lit(0), num_copies - 1))
    )
    return rows, table, pmod(F.hash(*spread_by), salt_count) == col(f"{prefix}_salt")


def _cast_join_keys(lookup: Lookup) -> list[Column]:
    """Cast the input's join keys to the lookup table's types, so equal keys hash the same on both sides."""
    return [
        expr.cast(lookup.table.schema[name].dataType)
        for name, expr in lookup.on.items()
    ]


def _detect_hot_keys(
    rows: DataFrame, lookups: Mapping[int, Lookup], spread_by: Sequence[str]
) -> dict[int, HotKeys]:
    """Find each lookup's hot keys: those exceeding one slice (1 / ``SLICES_PER_PARTITION``) of a shuffle partition.

    A key's salt count is proportional to its frequency in a sample, so table replication is bounded by the number of
    slices. The sample only affects salting, never the join result. Rows are sampled by a hash of ``spread_by``,
    a filter that Spark can push down below a deduplication.
    """
    hashes_df = rows.select(
        xxhash64(*spread_by).alias("ticket"),
        array(
            *[xxhash64(*_cast_join_keys(lookup)) for lookup in lookups.values()]
        ).alias("keys"),
    )
    fraction = max(
        SAMPLE_BYTES / max(estimate_size_bytes(hashes_df), 1), MIN_SAMPLE_FRACTION
    )
    sample_df = hashes_df.where(col("ticket") / 2.0**64 + 0.5 <= fraction)
    # Append a constant sentinel key, so the highest count equals the sample size.
    keys_df = sample_df.select(
        posexplode(array_append("keys", lit(0).cast("bigint"))).alias("position", "key")
    )
    num_slices = SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # A lookup cannot have more hot keys than there are slices, so the limit below captures all of them.
    counts_df = keys_df.groupBy("position", "key").count().where("count > 1")
    top_counts = counts_df.orderBy(desc("count")).take(num_slices * len(lookups) + 1)
    lookup_ids = list(lookups)
    hot_keys: dict[int, HotKeys] = {}
    for position, key_hash, count in top_counts:
        slices_filled = num_slices * count / top_counts[0]["count"]
        if position < len(lookup_ids) and slices_filled > 1:
            num_salts = 8 ** math.ceil(math.log(slices_filled, 8))
            hot_keys.setdefault(lookup_ids[position], {}).setdefault(
                num_salts, []
            ).append(key_hash)
    return hot_keys


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drill_across(dfs: Sequence[DataFrame], grain: Sequence[str]) -> DataFrame:
    """Sum the measures of several DataFrames into one row per ``grain`` value found in any of them.

    This replaces a chain of full outer joins with a single shuffle. Nulls in the grain match each other, and a
    measure is null where its DataFrame has no row.
    """
    union_df = union_by_name(dfs)
    return union_df.groupBy(*grain).agg(
        *[F.sum(name).alias(name) for name in union_df.columns if name not in grain]
    )
