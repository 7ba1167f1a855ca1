"""Storage for a slowly changing dimension (SCD)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from pestle.functions.dates import calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.load import LoadContext
from pestle.operators.scd import merge_snapshot, create_dimension, with_parent_key
from pestle.sources.table import PartitionedTable, Table

CLOSED_MONTH_COLUMN = "closed_in"
CURRENT_PARTITION = UNKNOWN_KEY


class DimensionTable:
    """An SCD table partitioned by the month each version was closed, with a separate partition for current versions.

    Lookups read only the current partition, and a merge never rewrites the history of earlier months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        natural_key: Sequence[str],
        keep_history: bool = True,
        unknown: Mapping[str, Any] | None = None,
    ):
        self.key = key
        self.natural_key = natural_key
        self._keep_history = keep_history
        self._unknown = unknown
        self._table = PartitionedTable(
            spark, path, CLOSED_MONTH_COLUMN, rebalance=False
        )
        self._collapsed = Table(spark, f"{path.rstrip('/')}_collapsed")

    @property
    def keep_history(self) -> bool:
        return self._keep_history and not self._collapsed.exists()

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read all versions of all members."""
        return self._table.read().drop(CLOSED_MONTH_COLUMN)

    def row_count(self) -> int:
        return self._table.row_count()

    def current(self) -> DataFrame:
        """Read the current versions, including the unknown member."""
        return self._table.read_partition(CURRENT_PARTITION)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a tracked attribute, which is null for existing versions."""
        self._table.add_column(name, data_type)

    def merge(
        self,
        snapshot: DataFrame,
        load: LoadContext,
        parent_ids: Mapping[str, str] | None = None,
        allow_empty: bool = False,
    ) -> bool:
        """Merge a full snapshot and return whether anything changed. The first merge creates the table.

        ``parent_ids`` maps parent key columns to the snapshot columns that reference a parent in this dimension.
        """
        self._table.settle()
        is_new = not self.exists()
        existing_df = None if is_new else self.read()
        last_key = (
            self._collapsed.read().first().last_key if self._collapsed.exists() else 0
        )
        for parent_key, parent_id in (parent_ids or {}).items():
            snapshot = with_parent_key(
                snapshot,
                existing_df,
                self.key,
                *self.natural_key,
                parent_id,
                parent_key,
                last_key,
            )
        if is_new:
            existing_df = create_dimension(snapshot, self.key, self._unknown)
        merge_options = dict(
            keep_history=self.keep_history, allow_empty=allow_empty, last_key=last_key
        )
        result = merge_snapshot(
            existing_df, snapshot, self.key, self.natural_key, load, **merge_options
        )
        if is_new or result.has_changes:
            end_date = col("end_date")
            affected_df = result.rows.where(
                end_date.isNull() | (end_date >= load.today.replace(day=1))
            )
            self._table.replace_partitions(
                affected_df.withColumn(
                    CLOSED_MONTH_COLUMN, calendar_attribute("month_key", end_date)
                )
            )
        return result.has_changes

    def collapse_history(self) -> None:
        """Convert the dimension to SCD Type 1: drop closed versions and overwrite in place from now on.

        Current members keep their surrogate keys. Deleted members are dropped, but their keys are never reused:
        a small sidecar table records the conversion and the highest key assigned so far.
        """
        if not self._collapsed.exists():
            self._collapsed.overwrite(
                self.read().agg(greatest(F.max(self.key), lit(0)).alias("last_key"))
            )
        if (
            not self._table.read()
            .where(col(CLOSED_MONTH_COLUMN) != CURRENT_PARTITION)
            .isEmpty()
        ):
            self._table.overwrite(
                self.current().withColumn(CLOSED_MONTH_COLUMN, lit(CURRENT_PARTITION))
            )
