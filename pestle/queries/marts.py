"""Build each gold table independently, write it with audit columns and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestle.jobs.gold import replace_gold_table
from pestle.queries.extract import (
    on_demand_gold,
    create_scratch_warehouse,
    create_todays_load,
)


def _build_and_store(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = on_demand_gold(spark, folder).table(name)
    return replace_gold_table(
        create_scratch_warehouse(spark).gold.tables[name],
        df,
        create_todays_load("init"),
    ).select(*df.columns)


def gold_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return current products with manufacturer and drug-class names."""
    return _build_and_store(spark, folder, "gold_dim_product")


def gold_dim_client_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return golden account records with chain, legal-entity and location names."""
    return _build_and_store(spark, folder, "gold_dim_client_account")


def gold_dim_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Return golden doctor records with specialty, facility and location names."""
    return _build_and_store(spark, folder, "gold_dim_doctor")


def gold_dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return current employees with territory and manager names."""
    return _build_and_store(spark, folder, "gold_dim_employee")


def gold_dim_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return current warehouses with location names and the name of the owner's golden account."""
    return _build_and_store(spark, folder, "gold_dim_warehouse")


def agg_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all order lines, including returns, by day, product, account, rep, warehouse, status and currency."""
    return _build_and_store(spark, folder, "agg_sales_daily")


def agg_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and returns by month, product, rep, and the golden account's region and type."""
    return _build_and_store(spark, folder, "agg_sales_monthly")


def agg_visit_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate field activity by month, rep, product, activity type, and the doctor's specialty and region."""
    return _build_and_store(spark, folder, "agg_visit_monthly")


def agg_prescription_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate prescriptions by month, product, and the doctor's specialty and region."""
    return _build_and_store(spark, folder, "agg_prescription_monthly")


def agg_inventory_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stock movements by month, warehouse and product."""
    return _build_and_store(spark, folder, "agg_inventory_monthly")


def agg_adverse_event_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count safety cases, fatal cases and logical errors by month, product, seriousness and region."""
    return _build_and_store(spark, folder, "agg_adverse_event_monthly")


def agg_promo_effect_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate visits, samples, prescriptions and sales by month, product and region."""
    return _build_and_store(spark, folder, "agg_promo_effect_monthly")
