"""Stock reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last_day,
    percentile_approx,
    to_date,
    trim,
)

from pestle.functions import flags
from pestle.functions.amounts import MONEY_TOTAL_TYPE, abs_as_long
from pestle.functions.unknown import coalesce_unknown
from pestle.operators.joins import Lookup, look_up
from pestle.plans.dictionaries import movement_type_attribute
from pestle.plans.gold import Gold
from pestle.plans.measures import evaluate_measures
from pestle.runtime import checkpoint_with_metrics
from pestle.sources.readers import Source

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def writeoffs_by_warehouse(gold: Gold, year: int) -> DataFrame:
    """Return the written-off quantity per warehouse name for a year."""
    return evaluate_measures(
        gold, ["qty_writeoff"], ["warehouse_name"], {"year_num": year}
    )


def build_consignment_snapshots(source: Source, today: date) -> DataFrame:
    """Build month-end stock snapshots per owning customer and product, valued at the current price.

    Only months with movements get a snapshot. Movements with an out-of-range date or quantity are excluded, as are
    unknown products and owners.
    """
    day = to_date("movement_date")
    quantity = col("quantity").cast("bigint")
    is_valid = ~flags.is_out_of_range(day, today) & (
        F.abs(quantity) <= flags.QUANTITY_OUTLIER_THRESHOLD
    )
    net_flows = (
        source.survivors("inventory_movements")
        .where(is_valid)
        .groupBy("warehouse_id", "product_id", last_day(day).alias("snapshot_date"))
        .agg(
            F.sum(
                quantity * movement_type_attribute("qty_sign", trim("movement_type"))
            ).alias("flow")
        )
    )
    warehouses = source.survivors("warehouses").select(
        "warehouse_id", col("owner_customer_id").alias("customer_id")
    )
    owner_flows = look_up(
        net_flows,
        [Lookup.by(warehouses, "warehouse_id")],
        spread_by=net_flows.columns,
        aggregated=True,
    )
    position_keys = ["customer_id", "product_id"]
    cumulative_window = Window.partitionBy(*position_keys).orderBy("snapshot_date")
    balances = (
        owner_flows.where("customer_id IS NOT NULL")
        .groupBy(*position_keys, "snapshot_date")
        .agg(F.sum(F.sum("flow")).over(cumulative_window).alias("quantity_on_hand"))
    )
    owners = source.survivors("customers").select(
        "customer_id", coalesce_unknown("name").alias("account_name")
    )
    products = source.survivors("products").select(
        "product_id",
        coalesce_unknown("brand_name").alias("product_name"),
        "base_price_uah",
    )
    lookups = [Lookup.by(owners, "customer_id"), Lookup.by(products, "product_id")]
    enriched_df = look_up(balances, lookups, spread_by=position_keys, aggregated=True)
    return enriched_df.where(
        "account_name IS NOT NULL AND product_name IS NOT NULL"
    ).select(
        *position_keys,
        "account_name",
        "product_name",
        "snapshot_date",
        "quantity_on_hand",
        (col("quantity_on_hand") * col("base_price_uah"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("stock_value"),
    )


def get_latest_position(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots for the latest date overall. Positions without a snapshot on that date are omitted."""
    snapshots, metrics = checkpoint_with_metrics(snapshots, latest="max(snapshot_date)")
    return snapshots.where(col("snapshot_date") == metrics["latest"])


def compute_movement_quantiles(source: Source, accuracy: int = 10_000) -> DataFrame:
    """Compute movement size quantiles and outlier counts per warehouse, to help tune the outlier threshold.

    Quantiles come from a mergeable sketch with a relative rank error of at most ``1 / accuracy``. All other
    statistics are exact.
    """
    quantity = col("quantity")
    summary = (
        source.survivors("inventory_movements")
        .where(quantity.isNotNull())
        .groupBy("warehouse_id")
        .agg(
            count("*").alias("movement_cnt"),
            count_if(flags.is_outlier(quantity)).alias("outlier_cnt"),
            percentile_approx(
                abs_as_long(quantity), list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
            F.max(abs_as_long(quantity)).alias("max_size"),
        )
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return summary.select(
        "warehouse_id", "movement_cnt", "outlier_cnt", *quantile_cols, "max_size"
    )
