"""Incremental refresh of marts by month partition.

Marts report history using current dimension attributes, so a month can change in two ways: its fact rows are written,
or a dimension member they reference is reassigned, merged or split. Each mart checkpoints the fact's files and
snapshots the dimension attributes it uses, and a refresh recomputes only the months affected by a change in either.
Only partitions whose contents differ are overwritten, so a month's audit columns identify the last load that changed it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from pestle.functions.dates import calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.bookmarks import FingerprintCheckpoint, read_months
from pestle.jobs.warehouse import BY_MONTH, Warehouse
from pestle.load import LoadContext
from pestle.operators.differences import (
    find_changed_partitions,
    compute_partition_digests,
)
from pestle.operators.joins import union_by_name
from pestle.operators.key_sets import KeySet
from pestle.plans.gold import build_combined_mart
from pestle.plans.marts import AnyMart, CombinedMart, Mart, MemberSets
from pestle.runtime import staged, staging
from pestle.sources.table import Table


def with_month_key(df: DataFrame) -> DataFrame:
    """Add the month partition column to a mart's rows."""
    is_daily = "calendar_date" in df.columns
    date_col = (
        when(col("date_key") != UNKNOWN_KEY, col("calendar_date"))
        if is_daily
        else col("month_start")
    )
    return df.withColumn(BY_MONTH, calendar_attribute(BY_MONTH, date_col))


class MartRefresher:
    """Rebuilds or incrementally refreshes one mart during a single run."""

    def __init__(self, mart: AnyMart, warehouse: Warehouse):
        self._mart = mart
        self._warehouse = warehouse
        self._table = warehouse.gold.marts[mart.name]
        if isinstance(mart, CombinedMart):
            self._inputs = [warehouse.gold.marts[part.name] for part in mart.parts]
            self._members = None
        else:
            self._inputs = [warehouse.silver.facts[mart.fact.name]]
            self._members = _DimensionSnapshot(mart, warehouse)
        self._bookmark = FingerprintCheckpoint(self._table, self._inputs)

    def rebuild(self, load: LoadContext) -> None:
        """Recompute and overwrite the entire mart."""
        self._table.partition = BY_MONTH
        self._table.overwrite(
            self._rows(self._bookmark.months()).select(*load.stamps(), "*")
        )
        if self._members:
            self._members.remember()
        self._bookmark.save()

    def refresh(self, load: LoadContext) -> None:
        """Overwrite the month partitions that have changed. Retrying after a failure completes the refresh."""
        if not (self._table.exists() and self._table.partition == BY_MONTH):
            self.rebuild(load)
            return
        if months := self._stale_months():
            with staged(self._rows(months)) as recomputed_df:
                compared_dfs = self._table.read_partitions(months), recomputed_df
                changed_months = find_changed_partitions(
                    *[
                        compute_partition_digests(df, BY_MONTH, recomputed_df.columns)
                        for df in compared_dfs
                    ]
                )
                if changed_months:
                    updates_df = recomputed_df.where(
                        col(BY_MONTH).isin(changed_months)
                    ).select(*load.stamps(), "*")
                    self._table.replace_partitions(updates_df, changed_months)
            self._bookmark.save()

    def _stale_months(self) -> set[int]:
        stale_months = self._bookmark.stale_months()
        restated_months = self._members and self._members.restated_months(
            self._bookmark.months() - stale_months
        )
        if restated_months is not None:
            # Checkpoint the stale months first: they can't be detected again once the dimension snapshot is updated.
            stale_months |= restated_months
            self._bookmark.save(still_stale=stale_months)
            self._members.remember()
        return stale_months

    def _rows(self, months: Collection[int]) -> DataFrame:
        mart = self._mart
        silver = self._warehouse.silver
        gold = self._warehouse.gold
        if isinstance(mart, CombinedMart):
            return with_month_key(
                build_combined_mart(
                    mart,
                    gold,
                    lambda day: calendar_attribute(BY_MONTH, day).isin(list(months)),
                )
            )
        return with_month_key(mart.build(silver, read_months(*self._inputs, months)))


class _DimensionSnapshot:
    """The dimension attributes a mart last read for each possible foreign key value. Unused attributes are ignored."""

    COLUMNS = "link string, key bigint, seen string"

    def __init__(self, mart: Mart | MemberSets, warehouse: Warehouse):
        self._mart = mart
        self._silver = warehouse.silver
        self._table = Table(
            warehouse.spark, f"{warehouse.gold.marts[mart.name].path}/_members/seen"
        )

    def remember(self) -> None:
        self._table.overwrite(self._current())

    def restated_months(self, candidate_months: set[int]) -> set[int] | None:
        """Return the candidate months whose fact rows reference a changed member, or None if no member has changed.

        Only the fact's key columns are scanned. New keys are skipped, as they can't appear in an unmodified month.
        """
        if not self._table.exists():
            return candidate_months
        previous_df = self._table.read(self.COLUMNS).withColumnRenamed("seen", "before")
        changes_df = previous_df.join(self._current(), ["link", "key"], "full").where(
            "NOT before <=> seen"
        )
        with staging() as stage:
            changed_keys = KeySet.stored(
                stage,
                changes_df,
                ["key", "link"],
                links="collect_set(IF(before IS NULL, NULL, link))",
            )
            if not changed_keys.measured["links"]:
                return set() if changed_keys else None
            fact_df = read_months(
                self._silver.facts[self._mart.fact.name], candidate_months
            )
            referenced_keys_df = fact_df.unpivot(
                BY_MONTH, changed_keys.measured["links"], "link", "key"
            ).distinct()
            return {
                month
                for (month,) in changed_keys.select_from(referenced_keys_df)
                .select(BY_MONTH)
                .distinct()
                .collect()
            }

    def _current(self) -> DataFrame:
        """Look up current attributes for every key ever assigned, since fact rows still reference deleted members."""
        fact, member_dfs = self._mart.fact, []
        for link in fact.links:
            if paths := {
                path.replace(".", "_"): path
                for path in self._mart.paths
                if path.startswith(f"{link.name}.")
            }:
                versions_df = self._silver.dimensions[link.target.name].read()
                keys_df = versions_df.select(
                    col(link.target.key).alias(link.key)
                ).distinct()
                snapshot_cols = lit(link.key), link.key, to_json(struct(*paths))
                member_dfs.append(
                    self._silver.follow(keys_df, fact, paths)
                    .select(*snapshot_cols)
                    .toDF("link", "key", "seen")
                )
        return union_by_name(member_dfs)
