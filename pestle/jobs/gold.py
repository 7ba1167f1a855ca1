"""Silver to gold: load the reporting dimensions, and rebuild the marts in full or refresh only their changed months."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pestle.jobs.marts import MartRefresher, with_month_key
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.plans.gold import GOLD_LEVELS, build_gold_table
from pestle.plans.marts import ALL_MARTS, MEMBER_SETS
from pestle.sources.table import PartitionedTable, Table


def load_gold(
    warehouse: Warehouse,
    load: LoadContext,
    keep_earlier: Collection[str] = (),
    *,
    changed_months: bool = False,
    add_sets: Collection[str] = (),
) -> None:
    """Rebuild all reporting tables from the silver layer and register them as temp views for ``spark.sql``.

    With ``changed_months``, the marts end up with the same rows, but only changed month partitions are overwritten.
    ``add_sets`` names ``MEMBER_SETS`` to start materializing; once they exist, every load refreshes them like marts.

    The marts named in ``keep_earlier`` are snapshotted first, so that the metrics the load restates can be reported.
    Rerunning a load with the same id preserves the snapshot taken by its first run.
    """
    gold = warehouse.gold
    marts = ALL_MARTS | MEMBER_SETS
    snapshot_tables = {name: gold.earlier[name] for name in keep_earlier}
    materialized_sets = [
        *(MEMBER_SETS[name] for name in add_sets),
        *filter(gold.keeps, MEMBER_SETS.values()),
    ]

    def load_table(name: str) -> Table:
        table = gold.tables[name]
        if (
            name in snapshot_tables
            and table.exists()
            and table.read().where(col("load_id") == load.id).isEmpty()
        ):
            snapshot_tables[name].overwrite(table.read())
        if name not in marts:
            replace_gold_table(
                table, build_gold_table(name, warehouse.silver, gold), load
            )
        elif changed_months:
            MartRefresher(marts[name], warehouse).refresh(load)
        else:
            MartRefresher(marts[name], warehouse).rebuild(load)
        table.read().createOrReplaceTempView(name)
        return table

    levels = GOLD_LEVELS | {
        member_sets.name: GOLD_LEVELS[member_sets.mart.name]
        for member_sets in materialized_sets
    }
    warehouse.log.run(load, "gold", levels, load_table)


def replace_gold_table(table: Table, df: DataFrame, load: LoadContext) -> DataFrame:
    """Atomically overwrite the table with ``df`` plus the load's audit columns, and return the stored rows."""
    output_df = with_month_key(df) if isinstance(table, PartitionedTable) else df
    table.overwrite(output_df.select(*load.stamps(), "*"))
    return table.read()
