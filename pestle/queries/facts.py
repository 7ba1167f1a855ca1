"""Build each fact table independently, write it with audit columns and read it back. Keys match an initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestle.functions.amounts import MONEY_TYPE, cast_decimal_strict
from pestle.jobs.silver import add_fact_audit_columns
from pestle.plans import facts
from pestle.plans.model import Fact
from pestle.queries.extract import (
    on_demand_silver,
    create_scratch_warehouse,
    create_todays_load,
)


def _build_and_store(
    spark: SparkSession, folder: str, fact: Fact, columns: str
) -> DataFrame:
    silver = on_demand_silver(spark, folder)
    keyed_df = silver.follow(
        silver.rows(fact), fact, {link.key: link.key for link in fact.links}, fact.grain
    )
    table = create_scratch_warehouse(spark).silver.facts[fact.name]
    table.overwrite(add_fact_audit_columns(keyed_df, fact, create_todays_load("init")))
    return table.read().select(*columns.split())


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order line with keys and quality flags. Gross and discount amounts must be below 10^14."""
    columns = """order_line_id order_number order_date date_key delivery_date_key customer_ref_key warehouse_ref_key
        product_ref_key employee_ref_key status_key currency_key quantity unit_price discount_pct gross_amount
        discount_amount line_amount is_return is_cancelled is_amount_consistent is_period_out_of_range
        is_src_duplicate updated_at"""
    sales_df = _build_and_store(spark, folder, facts.FCT_SALES, columns)
    return sales_df.withColumns(
        {
            name: cast_decimal_strict(sales_df[name], MONEY_TYPE)
            for name in ("gross_amount", "discount_amount")
        }
    )


def fct_inventory_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stock movement, with the quantity signed by movement type and outliers flagged."""
    columns = """movement_id reference_document movement_date date_key warehouse_ref_key product_ref_key
        employee_ref_key movement_type_key quantity quantity_signed is_qty_outlier is_src_duplicate updated_at"""
    return _build_and_store(spark, folder, facts.FCT_INVENTORY_MOVEMENT, columns)


def fct_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per field visit, with doctor, rep, product and activity keys."""
    columns = """visit_id visit_date date_key doctor_ref_key employee_ref_key product_ref_key activity_type_key
        duration_min samples_qty visit_cnt is_src_duplicate updated_at"""
    return _build_and_store(spark, folder, facts.FCT_VISIT, columns)


def fct_prescription(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per prescription entry, with doctor, product and employee keys."""
    columns = """prescription_id prescription_date date_key doctor_ref_key product_ref_key employee_ref_key
        patients_count prescriptions_count is_src_duplicate updated_at"""
    return _build_and_store(spark, folder, facts.FCT_PRESCRIPTION, columns)


def fct_adverse_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each safety case, flagging the latest version and logical errors."""
    columns = """ae_id case_version item_id report_date date_key product_ref_key doctor_ref_key seriousness_key
        outcome_key report_source_key region_key is_latest_version is_logical_error case_cnt updated_at"""
    return _build_and_store(spark, folder, facts.FCT_ADVERSE_EVENT, columns)
