"""Schemas and deduplication rules for the operational source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from pestle.operators.dedup import deduplicate_by_key


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. Only ``row_id``, the arrival order, is unique.

    Transaction tables have a business date; master data tables do not.
    """

    name: str
    business_id: str
    attributes: str
    business_date: str | None = None
    version: str | None = None

    @property
    def schema(self) -> str:
        audit_columns = "created_at timestamp_ntz, updated_at timestamp_ntz"
        return f"row_id bigint, {self.business_id} string, {self.attributes}, {audit_columns}"

    def survivors(self, df: DataFrame, duplicate_flag: str | None = None) -> DataFrame:
        """Deduplicate to one row per business key.

        Keeps the latest update for master data, the highest version for versioned tables, and the first row to
        arrive for other transactions.
        """
        if self.business_date is None:
            order_by = [desc("updated_at"), desc("row_id")]
        elif self.version:
            order_by = [desc_nulls_last(self.version), desc("row_id")]
        else:
            order_by = ["row_id"]
        return deduplicate_by_key(df, [self.business_id], order_by, duplicate_flag)


PRODUCTS = SourceTable(
    "products",
    "product_id",
    "sku_code string, barcode string, registration_number string, inn string, brand_name string, atc_code string, "
    "form string, dosage string, manufacturer string, rx_otc string, base_price_uah decimal(18,4), is_active boolean",
)
CUSTOMERS = SourceTable(
    "customers",
    "customer_id",
    "edrpou string, tax_id string, name string, customer_type string, chain_name string, region string, "
    "city string, address string, is_active boolean",
)
DOCTORS = SourceTable(
    "doctors",
    "doctor_id",
    "last_name string, first_name string, middle_name string, specialty string, lpu_name string, region string, "
    "city string, segment string, target_flag boolean",
)
EMPLOYEES = SourceTable(
    "employees",
    "employee_id",
    "full_name string, role string, territory string, line string, manager_id string, hire_date date, "
    "is_active boolean",
)
WAREHOUSES = SourceTable(
    "warehouses",
    "warehouse_id",
    "warehouse_code string, name string, warehouse_type string, owner_customer_id string, region string, city string",
)
SALES_ORDERS = SourceTable(
    "sales_orders",
    "order_line_id",
    "order_number string, order_date date, delivery_date date, customer_id string, warehouse_id string, "
    "product_id string, employee_id string, quantity int, unit_price decimal(18,4), discount_pct decimal(5,2), "
    "line_amount decimal(18,4), currency string, status string",
    business_date="order_date",
)
INVENTORY_MOVEMENTS = SourceTable(
    "inventory_movements",
    "movement_id",
    "movement_date timestamp_ntz, warehouse_id string, product_id string, movement_type string, quantity int, "
    "reference_document string, employee_id string",
    business_date="movement_date",
)
DOCTOR_VISITS = SourceTable(
    "doctor_visits",
    "visit_id",
    "visit_date timestamp_ntz, doctor_id string, employee_id string, product_id string, activity_type string, "
    "duration_min int, samples_qty int, notes string",
    business_date="visit_date",
)
PRESCRIPTIONS = SourceTable(
    "prescriptions",
    "prescription_id",
    "prescription_date date, doctor_id string, product_id string, patients_count int, prescriptions_count int, "
    "entered_by_employee_id string",
    business_date="prescription_date",
)
ADVERSE_EVENTS = SourceTable(
    "adverse_events",
    "ae_id",
    "report_date date, product_id string, reporter_doctor_id string, seriousness string, outcome string, "
    "region string, report_source string, case_version smallint",
    business_date="report_date",
    version="case_version",
)

MASTER_TABLES = (PRODUCTS, CUSTOMERS, DOCTORS, EMPLOYEES, WAREHOUSES)
TRANSACTION_TABLES = (
    SALES_ORDERS,
    INVENTORY_MOVEMENTS,
    DOCTOR_VISITS,
    PRESCRIPTIONS,
    ADVERSE_EVENTS,
)
SOURCE_TABLES = {table.name: table for table in MASTER_TABLES + TRANSACTION_TABLES}

# Sales targets and table lineage are read by reports but not copied into the warehouse.
SCHEMAS = {
    **{name: table.schema for name, table in SOURCE_TABLES.items()},
    "rep_plans": "row_id bigint, plan_date date, employee_id string, product_id string, planned_units int, "
    "planned_amount decimal(18,2), planned_visits int",
    "object_dependencies": "object_name string, depends_on_object string",
}
