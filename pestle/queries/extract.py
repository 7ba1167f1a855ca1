"""Helpers for querying a folder of extracted source tables as a warehouse."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import SparkSession

from pestle.jobs.gold import replace_gold_table
from pestle.jobs.warehouse import BY_MONTH, GoldLayer, Warehouse
from pestle.load import LoadContext
from pestle.plans.gold import OnDemandGold
from pestle.plans.silver import OnDemandSilver
from pestle.runtime import run_concurrently, new_scratch_path
from pestle.sources.readers import FileSource

# Fix the current business date so that query results do not depend on the system clock.
TODAY = date(2026, 8, 14)
LAST_COMPLETE_MONTH = date(2026, 7, 1)
FIRST_BUSINESS_DAY = date(2024, 1, 1)


def on_demand_silver(spark: SparkSession, folder: str) -> OnDemandSilver:
    return OnDemandSilver(FileSource(spark, folder), TODAY)


def on_demand_gold(spark: SparkSession, folder: str) -> OnDemandGold:
    return OnDemandGold(on_demand_silver(spark, folder))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, with facts partitioned by month for bulk backfills."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), BY_MONTH)


def create_todays_load(load_id: str, hour: int = 0) -> LoadContext:
    return LoadContext(load_id, datetime.combine(TODAY, time(hour)))


def build_stored_gold(spark: SparkSession, folder: str, *table_names: str) -> GoldLayer:
    """Create a gold layer and materialize only the given tables, directly from the source."""
    source_gold = on_demand_gold(spark, folder)
    stored_gold = create_scratch_warehouse(spark).gold

    def materialize_table(name: str) -> None:
        replace_gold_table(
            stored_gold.tables[name],
            source_gold.table(name),
            create_todays_load("extract"),
        )

    run_concurrently(spark, materialize_table, table_names)
    return stored_gold
