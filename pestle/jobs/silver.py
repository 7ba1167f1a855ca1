"""Bronze to silver: merge every dimension against a full snapshot, then update the facts.

Each step is idempotent. After a failure, rerun the load: dimensions that were already merged see no change, and a
fact whose watermark was not saved reprocesses the same ids.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, lit

from pestle.functions.dates import calendar_attribute, timestamp_literal
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.control import INITIAL_WATERMARK, StoredTable
from pestle.jobs.static import seed_static_tables
from pestle.jobs.stock_flows import refresh_stock_flows
from pestle.jobs.warehouse import BY_MONTH, SilverLayer, Warehouse
from pestle.load import LoadContext
from pestle.operators.dedup import deduplicate_by_key, split_duplicate_candidates
from pestle.operators.joins import union_by_name
from pestle.operators.key_sets import KeySet
from pestle.operators.scd import EmptySnapshotError
from pestle.plans.dictionaries import ERP_SYSTEM_KEY
from pestle.plans.facts import FCT_INVENTORY_MOVEMENT
from pestle.plans.model import Dimension, Fact, SilverTable
from pestle.plans.silver import SILVER_TABLES
from pestle.runtime import in_background, staging
from pestle.sources.deliveries import MICRO_BATCH_ID_COLUMN
from pestle.sources.readers import Source

logger = logging.getLogger(__name__)


class MissingDimensionError(LookupError):
    """Raised when a table references a dimension that has never been loaded."""


def load_silver(
    bronze: Source,
    warehouse: Warehouse,
    load: LoadContext,
    *,
    force_full: bool = False,
    only: Collection[str] | None = None,
    lookback: timedelta = timedelta(0),
    without: Collection[str] = (),
) -> None:
    """Load all silver tables, or those named in ``only``, in dependency order.

    Facts load incrementally from their watermark minus ``lookback``. This misses late-arriving rows with old
    timestamps and rows deleted at the source, and it leaves a row on the unknown member when its dimension record
    arrives late. ``force_full`` rebuilds the facts and fixes all three; run it regularly.

    A table fails if it references a dimension that was never loaded, unless that dimension is listed in ``without``.
    In that case its foreign keys stay unknown until a full load.
    """
    table_names = SILVER_TABLES if only is None else only
    if unknown_tables := set(table_names) - SILVER_TABLES.keys():
        raise ValueError(f"not silver tables: {sorted(unknown_tables)}")

    def load_table(name: str) -> StoredTable:
        table = SILVER_TABLES[name]
        if isinstance(table, Dimension):
            merge_dimension(table, bronze, warehouse.silver, load, without)
            return warehouse.silver.dimensions[name]
        warehouse.bronze.deliveries[table.source.name].compact()
        if force_full:
            reload_fact(table, bronze, warehouse, load, without)
        else:
            upsert_fact(table, bronze, warehouse, load, lookback, without)
            refresh_streaming_totals(table, warehouse)
        return warehouse.silver.facts[name]

    with in_background(warehouse.spark) as submit:
        if only is None:
            submit(seed_static_tables, warehouse, load)
        warehouse.log.run(
            load,
            "silver",
            {name: SILVER_TABLES[name].level for name in table_names},
            load_table,
        )


def resolve_foreign_keys(
    df: DataFrame,
    table: SilverTable,
    silver: SilverLayer,
    without: Collection[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Look up the durable key of each referenced dimension. Only dimensions listed in ``without`` may be missing."""
    missing_dimensions = {
        parent.name
        for parent in table.parents
        if not silver.dimensions[parent.name].exists()
    }
    if missing_required := missing_dimensions.difference(without):
        raise MissingDimensionError(
            f"{table.name} needs {sorted(missing_required)}; load them first, or load without them"
        )
    links = [link for link in table.links if link.target]
    resolvable_links = [
        link
        for link in links
        if (link.via or link.target).name not in missing_dimensions
    ]
    df = silver.follow(
        df,
        table,
        {link.key: link.key for link in resolvable_links},
        spread_by or table.grain,
    )
    if unresolved_keys := [link.key for link in links if link not in resolvable_links]:
        logger.info(
            "%s: %s stay unknown until their dimensions are loaded",
            table.name,
            ", ".join(unresolved_keys),
        )
        df = df.withColumns(
            dict.fromkeys(unresolved_keys, lit(UNKNOWN_KEY).cast("bigint"))
        )
    return df


def merge_dimension(
    dimension: Dimension,
    bronze: Source,
    silver: SilverLayer,
    load: LoadContext,
    without: Collection[str] = (),
) -> None:
    """Merge the current source snapshot into the dimension, replacing referenced names and ids with foreign keys.

    An empty snapshot is allowed only while the dimension has no members, e.g. when the source has no chains yet.
    """
    snapshot_df = resolve_foreign_keys(
        dimension.members(bronze, silver.static_content), dimension, silver, without
    )
    lookup_columns = {
        column for link in dimension.links if link.target for column in link.columns
    }
    snapshot_df = snapshot_df.drop(*lookup_columns.difference(dimension.natural_key))
    table = silver.dimensions[dimension.name]
    try:
        table.merge(snapshot_df, load, dimension.parent_ids)
    except EmptySnapshotError as error:
        if error.members:
            raise
        table.merge(snapshot_df, load, dimension.parent_ids, allow_empty=True)


def add_fact_audit_columns(df: DataFrame, fact: Fact, load: LoadContext) -> DataFrame:
    """Add the audit columns and month key. The row key is the surviving source row's id, which is unique and traceable."""
    return df.select(
        col("row_id").alias("row_key"),
        lit(ERP_SYSTEM_KEY).cast("bigint").alias("src_system_key"),
        *load.stamps(),
        *[name for name in df.columns if name != "row_id"],
        calendar_attribute(BY_MONTH, fact.keyed_day()),
    )


def finalize_fact(
    keyed_df: DataFrame, fact: Fact, silver: SilverLayer, load: LoadContext
) -> DataFrame:
    """Add measures and audit columns to deduplicated source rows whose foreign keys are already resolved."""
    fact_df = fact.shaped(keyed_df, load.today, silver.static_content)
    foreign_keys = [
        name for name in keyed_df.columns if name in {link.key for link in fact.links}
    ]
    return add_fact_audit_columns(
        fact_df.select(*fact_df.drop(*foreign_keys).columns, *foreign_keys), fact, load
    )


def finalize_partitioned_fact(
    keyed_df: DataFrame,
    fact: Fact,
    silver: SilverLayer,
    load: LoadContext,
    in_order: bool = False,
) -> DataFrame:
    """Repartition by the table's partition column while the rows are still narrow, then apply :func:`finalize_fact`.

    With ``in_order``, the rows are also sorted by that column first, so writing only these rows needs no further sort.
    """
    table = silver.facts[fact.name]
    partition_col = calendar_attribute(
        table.partition, fact.day(load.today, silver.static_content)
    )
    partitioned_df = table.gather(
        keyed_df.select("*", partition_col)
    ).withColumnRenamed(table.partition, "_home")
    finalized_df = finalize_fact(
        partitioned_df.sortWithinPartitions("_home") if in_order else partitioned_df,
        fact,
        silver,
        load,
    )
    return finalized_df.withColumn(table.partition, col("_home")).drop("_home")


def rebuilt_fact(
    fact: Fact,
    bronze: Source,
    warehouse: Warehouse,
    load: LoadContext,
    without: Collection[str] = (),
) -> DataFrame:
    """Build the full fact from the bronze snapshot and later micro-batches, deduplicating the source rows.

    A stream-only fact needs no snapshot. The result is repartitioned by the fact table's partition column.
    """
    streamed_dfs = _read_streamed_rows(fact, warehouse)
    try:
        bronze_df = bronze.read(fact.source.name)
    except FileNotFoundError:
        if not streamed_dfs:
            raise
        bronze_df = streamed_dfs[0].limit(0)
    return _build_full_fact(
        fact, [bronze_df, *streamed_dfs], warehouse.silver, load, without
    )


def reload_fact(
    fact: Fact,
    bronze: Source,
    warehouse: Warehouse,
    load: LoadContext,
    without: Collection[str] = (),
) -> None:
    """Rebuild the whole fact from bronze."""
    replace_fact(
        fact, rebuilt_fact(fact, bronze, warehouse, load, without), warehouse, load
    )


def replace_fact(
    fact: Fact, df: DataFrame, warehouse: Warehouse, load: LoadContext
) -> None:
    """Create or overwrite the fact from :func:`rebuilt_fact` output, and reset its watermark to the max ``updated_at``."""
    table = warehouse.silver.facts[fact.name]
    table.overwrite(df, gathered=True)
    refresh_streaming_totals(fact, warehouse)
    warehouse.watermarks.save(
        fact.name, table.read().selectExpr("max(updated_at)").first()[0], load
    )


def upsert_fact(
    fact: Fact,
    bronze: Source,
    warehouse: Warehouse,
    load: LoadContext,
    lookback: timedelta,
    without: Collection[str] = (),
) -> None:
    """Upsert every business id that has a row newer than the watermark, then advance the watermark.

    Each id is rebuilt from all its rows, including streamed ones, not just the new ones. This keeps the original
    record when a duplicate arrives, and clears the latest-version flag on a case's previous version.

    Reads are pruned to little more than the changes: in bronze, the latest month and the pages around the changed ids;
    in the fact, only the partitions that its index lists for those ids. New ids are appended.

    A fact loaded only by streaming has no watermark, so the whole bronze snapshot counts as changed and is not
    filtered by id.
    """
    table = warehouse.silver.facts[fact.name]
    is_initial_load = not table.exists()
    watermark = (
        INITIAL_WATERMARK if is_initial_load else warehouse.watermarks.get(fact.name)
    )
    bronze_df = bronze.read(fact.source.name)
    streamed_dfs = _read_streamed_rows(fact, warehouse)
    cutoff = watermark - lookback
    if is_initial_load and not streamed_dfs:
        min_updated_at, max_updated_at = bronze_df.selectExpr(
            "min(updated_at)", "max(updated_at)"
        ).first()
        if min_updated_at is None or min_updated_at > cutoff:
            table.overwrite(
                _build_full_fact(fact, [bronze_df], warehouse.silver, load, without),
                gathered=True,
            )
            warehouse.watermarks.save(fact.name, max_updated_at, load)
            return
    is_changed = col("updated_at") > timestamp_literal(cutoff)
    if watermark == INITIAL_WATERMARK and not is_initial_load and not streamed_dfs:
        total_count, changed_count, max_updated_at = bronze_df.select(
            count("*"), count_if(is_changed), F.max("updated_at")
        ).first()
        if changed_count == total_count > table.row_count() / 2:
            non_null_key_df = bronze_df.where(isnotnull(table.key))
            table.upsert_most(
                non_null_key_df.select(table.key),
                _build_full_fact(
                    fact, [non_null_key_df], warehouse.silver, load, without
                ),
            )
            if max_updated_at > watermark:
                warehouse.watermarks.save(fact.name, max_updated_at, load)
            return
    changed_df = bronze.rows_around(fact.source.name, cutoff).where(is_changed)
    with staging() as stage:
        id_timestamps_df = changed_df.select(table.key, "updated_at")
        changed_ids = KeySet.stored(
            stage, id_timestamps_df, [table.key], newest="string(max(updated_at))"
        )
        if not changed_ids and not is_initial_load:
            return
        affected_df = changed_ids.select_from(
            union_by_name([bronze_df, *streamed_dfs]), spread_by=["row_id"]
        )
        deduplicated_df = fact.survivors(
            _get_latest_records(affected_df) if streamed_dfs else affected_df
        )
        # Stage a small change set; otherwise Spark estimates it to be as large as its source.
        deduplicated_df = (
            stage(deduplicated_df) if changed_ids.fits_broadcast() else deduplicated_df
        )
        fact_df = _build_fact_rows(
            fact, deduplicated_df, warehouse.silver, load, without
        )
        if is_initial_load:
            table.overwrite(fact_df, gathered=True)
        else:
            table.upsert(changed_ids, lambda _: fact_df, gathered=True)
    max_updated_at = (
        datetime.fromisoformat(changed_ids.measured["newest"]) if changed_ids else None
    )
    if is_initial_load or max_updated_at > watermark:
        warehouse.watermarks.save(fact.name, max_updated_at, load)


def refresh_streaming_totals(fact: Fact, warehouse: Warehouse) -> None:
    """Refresh the fact's streaming aggregates, if a stream has created any."""
    if fact is FCT_INVENTORY_MOVEMENT and warehouse.gold.stock_flows.exists():
        refresh_stock_flows(warehouse)


def _read_streamed_rows(fact: Fact, warehouse: Warehouse) -> list[DataFrame]:
    """Return the rows streamed since the last bronze snapshot as a one-element list, or an empty list if there are none."""
    batch_store = warehouse.bronze.deliveries[fact.source.name]
    return (
        [batch_store.read().drop(MICRO_BATCH_ID_COLUMN)] if batch_store.exists() else []
    )


def _get_latest_records(source_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(source_df, ["row_id"], [desc("updated_at")])


def _build_fact_rows(
    fact: Fact,
    df: DataFrame,
    silver: SilverLayer,
    load: LoadContext,
    without: Collection[str],
) -> DataFrame:
    """Transform deduplicated source rows into fact rows, repartitioned by the table's partition column."""
    return finalize_partitioned_fact(
        resolve_foreign_keys(df, fact, silver, without),
        fact,
        silver,
        load,
        in_order=True,
    )


def _build_full_fact(
    fact: Fact,
    source_dfs: Sequence[DataFrame],
    silver: SilverLayer,
    load: LoadContext,
    without: Collection[str],
) -> DataFrame:
    """Build the full fact, repartitioned for writing. Optimized for sources in which most ids have a single row.

    Only duplicate candidates are shuffled for deduplication. Measures and audit columns are added after the last shuffle.
    """
    table = silver.facts[fact.name]
    may_overlap = len(source_dfs) > 1
    candidates_df, unique_df = split_duplicate_candidates(
        union_by_name(source_dfs),
        *([table.key, "row_id"] if may_overlap else [table.key]),
    )
    deduplicated_df = union_by_name(
        [
            fact.sole_survivors(unique_df),
            fact.survivors(
                _get_latest_records(candidates_df) if may_overlap else candidates_df
            ),
        ]
    )
    return _build_fact_rows(fact, deduplicated_df, silver, load, without)
