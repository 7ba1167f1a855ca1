"""Monthly stock flow aggregates, kept in sync with the movement fact across both streaming and batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, trunc

from pestle.functions.amounts import coalesce_zero
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.bookmarks import FingerprintCheckpoint, read_months
from pestle.jobs.warehouse import BY_MONTH, Warehouse
from pestle.plans.dictionaries import (
    MOVEMENT_TYPE,
    StaticDimension,
    movement_type_attribute,
)
from pestle.plans.facts import FCT_INVENTORY_MOVEMENT
from pestle.plans.marts import stock_flows


def aggregate_monthly_flows(
    movements_df: DataFrame, movement_types: StaticDimension = MOVEMENT_TYPE
) -> DataFrame:
    """Aggregate flows by month and source warehouse and product ids, so the result doesn't depend on master data."""
    return (
        movements_df.where(col(BY_MONTH) != UNKNOWN_KEY)
        .withColumn(
            "flow",
            movement_type_attribute("code", trim("movement_type"), movement_types),
        )
        .groupBy(
            trunc("movement_date", "month").alias("month_start"),
            "warehouse_id",
            "product_id",
            BY_MONTH,
        )
        .agg(
            *[
                coalesce_zero(agg_expr).cast("bigint").alias(name)
                for name, agg_expr in stock_flows().items()
            ]
        )
    )


def refresh_stock_flows(warehouse: Warehouse) -> None:
    """Recompute the months in which the fact was written since the last refresh, creating the totals table if needed.

    Recomputing, rather than adding deltas, removes a superseded or deleted movement from its group and drops groups
    that become empty. It also recovers from any failed refresh.
    """
    movements_table = warehouse.silver.facts[FCT_INVENTORY_MOVEMENT.name]
    totals_table = warehouse.gold.stock_flows
    checkpoint = FingerprintCheckpoint(totals_table, [movements_table])
    if stale_months := checkpoint.stale_months():
        movement_types = warehouse.silver.static_content.dictionary(MOVEMENT_TYPE)
        totals_table.replace_partitions(
            aggregate_monthly_flows(
                read_months(movements_table, stale_months), movement_types
            ),
            stale_months,
        )
        checkpoint.save()
