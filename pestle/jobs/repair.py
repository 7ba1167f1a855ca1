"""Full reloads that report what they repair: rows that drifted from the source, and unresolved foreign keys."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.cycle import reload_downstream
from pestle.jobs.silver import rebuilt_fact, replace_fact
from pestle.jobs.warehouse import Warehouse
from pestle.load import LOAD_AUDIT_COLUMNS, LoadContext
from pestle.operators.differences import (
    Digests,
    find_changed_partitions,
    drifted_rows,
    compute_partition_digests,
)
from pestle.operators.joins import union_by_name
from pestle.plans.model import Dimension, Fact
from pestle.plans.silver import SILVER_TABLES, get_downstream_tables
from pestle.runtime import materialize, staged
from pestle.sources.fact_table import FactTable
from pestle.sources.readers import Source


class UnrepairedDriftError(RuntimeError):
    """Raised when a fact still differs from bronze right after a reload, which indicates another writer."""


class _FactComparison:
    """Compares a stored fact with a staged copy of its expected contents.

    Digests identify the partitions that differ, and only those are joined. A row that moved between partitions
    changes the digests of both, so its old and new versions are both included.
    """

    def __init__(
        self,
        fact: Fact,
        table: FactTable,
        rebuilt_df: DataFrame,
        columns: Sequence[str],
    ):
        self._grain = fact.grain
        self._table = table
        self._rebuilt = rebuilt_df
        self._columns = columns or [
            name
            for name in table.schema.names
            if name not in (*fact.grain, *LOAD_AUDIT_COLUMNS)
        ]
        self._wanted = self._digests(rebuilt_df)

    def drift(self) -> DataFrame:
        """Return the rows that differ between the currently stored fact and its expected contents."""
        changed_partitions = find_changed_partitions(
            self._digests(self._table.read()), self._wanted
        )
        expected_df = self._rebuilt.where(
            col(self._table.partition).isin(changed_partitions)
        )
        return drifted_rows(
            self._table.read_partitions(changed_partitions),
            expected_df,
            self._grain,
            self._columns,
        )

    def _digests(self, df: DataFrame) -> Digests:
        return compute_partition_digests(
            df, self._table.partition, [*self._grain, *self._columns]
        )


def fact_drift(
    fact: Fact,
    bronze: Source,
    warehouse: Warehouse,
    load: LoadContext,
    columns: Sequence[str] = (),
    without: Collection[str] = (),
) -> DataFrame:
    """Return the rows a full reload would change, in :func:`drifted_rows` format, without modifying the warehouse.

    Incremental loads drift when the source deletes a row or updates it with an old timestamp. Unless ``columns``
    is given, all columns except the load audit columns are compared.
    """
    with staged(rebuilt_fact(fact, bronze, warehouse, load, without)) as rebuilt_df:
        return materialize(
            _FactComparison(
                fact, warehouse.silver.facts[fact.name], rebuilt_df, columns
            ).drift()
        )


def repair_fact(
    fact: Fact,
    bronze: Source,
    warehouse: Warehouse,
    load: LoadContext,
    columns: Sequence[str] = (),
    without: Collection[str] = (),
) -> DataFrame:
    """Fully reload a fact, verify that no drift remains, and return its :func:`fact_drift` from before the reload.

    The fact is built once and reused for the reload and both comparisons.
    """
    table = warehouse.silver.facts[fact.name]
    with staged(rebuilt_fact(fact, bronze, warehouse, load, without)) as rebuilt_df:
        comparison = _FactComparison(fact, table, rebuilt_df, columns)
        drift_df = materialize(comparison.drift())

        def reload_table(_: str) -> FactTable:
            replace_fact(fact, rebuilt_df, warehouse, load)
            return table

        warehouse.log.run(load, "silver", {fact.name: fact.level}, reload_table)
        if remaining_count := comparison.drift().count():
            raise UnrepairedDriftError(
                f"{remaining_count} rows of {fact.name} still differ from bronze after load {load.id!r}"
            )
    return drift_df


def repair_unknown_keys(
    root: str,
    source: Source,
    warehouse: Warehouse,
    load: LoadContext,
    without: Collection[str] = (),
) -> DataFrame:
    """Fully reload everything downstream of a table that has new members, such as a lookup table or the calendar.

    Returns the load log, with ``repaired_cnt`` counting the current rows in which at least one unknown key was resolved.
    All affected tables must have been loaded before.
    """
    with staged(
        _build_unknown_key_masks(warehouse, get_downstream_tables(root)).where(
            "unknown != 0"
        )
    ) as before_df:
        reloaded_tables = reload_downstream(
            root, source, warehouse, load, force_full=True, without=without
        )
        after_df = _build_unknown_key_masks(
            warehouse, reloaded_tables
        ).withColumnRenamed("unknown", "still_unknown")
        repaired_df = before_df.join(after_df, ["object_name", "identity"]).where(
            "(unknown & ~still_unknown) != 0"
        )
        counts_df = repaired_df.groupBy("object_name").agg(
            count("*").alias("repaired_cnt")
        )
        return materialize(
            warehouse.log.read(load.id)
            .join(counts_df, "object_name", "left")
            .fillna(0, "repaired_cnt")
        )


def _build_unknown_key_masks(
    warehouse: Warehouse, table_names: Iterable[str]
) -> DataFrame:
    """Return an ``unknown`` bitmask for every current row, with a bit set for each key referencing the unknown member."""

    def build_table_masks(table: Dimension | Fact) -> DataFrame:
        df = warehouse.silver.rows(table)
        id_column = "row_key" if isinstance(table, Fact) else table.key
        key_columns = sorted(
            name for name in df.columns if name.endswith("_key") and name != "row_key"
        )
        bits = [
            when(col(key) == UNKNOWN_KEY, 1 << position).otherwise(0)
            for position, key in enumerate(key_columns)
        ]
        columns = lit(table.name), id_column, reduce(operator.add, bits)
        return df.select(*columns).toDF("object_name", "identity", "unknown")

    return union_by_name(build_table_masks(SILVER_TABLES[name]) for name in table_names)
