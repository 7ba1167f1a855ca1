"""Silver dimensions and key maps as built by an initial load, each including its unknown member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from pestle.functions.dates import calendar_attribute, calendar_day
from pestle.operators.joins import union_by_name
from pestle.operators.scd import with_unknown_member
from pestle.plans import entities, value_lists
from pestle.plans.calendar import calendar
from pestle.plans.model import Dimension
from pestle.queries.extract import TODAY, on_demand_silver
from pestle.sources.readers import FileSource


def _initial_load(
    spark: SparkSession,
    folder: str,
    dimension: Dimension,
    columns: str = "",
    **column_paths: str,
) -> DataFrame:
    members_df = on_demand_silver(spark, folder).select(
        dimension, *columns.split(), **column_paths
    )
    return with_unknown_member(members_df, dimension.unknown)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension with fiscal periods and the number of order and delivery dates mapped to each key."""
    date_roles = {"order_rows": "order_date", "delivery_rows": "delivery_date"}
    date_keys = array(
        *[
            calendar_attribute("date_key", calendar_day(column, TODAY))
            for column in date_roles.values()
        ]
    )
    key_counts_df = (
        FileSource(spark, folder)
        .read("sales_orders")
        .select(posexplode(date_keys).alias("role", "date_key"))
        .groupBy("date_key")
        .agg(
            *[
                count_if(col("role") == position).alias(name)
                for position, name in enumerate(date_roles)
            ]
        )
    )
    calendar_df = calendar(spark, TODAY).drop("year_month")
    return calendar_df.join(key_counts_df, "date_key", "left").fillna(
        0, list(date_roles)
    )


def dim_member_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions, territories, chains, manufacturers and specialties found in the source."""
    dimensions = (
        value_lists.DIM_REGION,
        value_lists.DIM_TERRITORY,
        value_lists.DIM_CHAIN,
        value_lists.DIM_MANUFACTURER,
        value_lists.DIM_SPECIALTY,
    )
    return union_by_name(
        _initial_load(
            spark, folder, dimension, "member_id name", member_key=dimension.key
        ).select(
            lit(dimension.name).alias("dimension"), "member_key", "member_id", "name"
        )
        for dimension in dimensions
    )


def dim_coded_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activity types, seriousness grades, outcomes and report sources in use, with their attributes."""
    attributes_by_dimension = {
        value_lists.DIM_ACTIVITY_TYPE: "is_remote is_group_event",
        value_lists.DIM_AE_SERIOUSNESS: "severity_rank",
        value_lists.DIM_AE_OUTCOME: "is_fatal is_recovered",
        value_lists.DIM_REPORT_SOURCE: "is_hcp_reported",
    }
    return union_by_name(
        _initial_load(
            spark, folder, dimension, f"name {attributes}", member_key=dimension.key
        ).select(
            lit(dimension.name).alias("dimension"),
            "member_key",
            "name",
            *attributes.split(),
        )
        for dimension, attributes in attributes_by_dimension.items()
    )


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer, doctor and warehouse cities. Cities with the same name in different regions are distinct."""
    return _initial_load(
        spark, folder, value_lists.DIM_CITY, "city_key city_id name region_key"
    )


def dim_legal_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return one legal entity per company registration number, with attributes from its oldest customer record."""
    return _initial_load(
        spark, folder, entities.DIM_LEGAL_ENTITY, "legal_entity_key edrpou name tax_id"
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return current products with manufacturer and drug-class keys."""
    columns = """product_key product_id brand_name sku_code barcode registration_number inn atc_code atc_class_key
        form dosage manufacturer_key rx_otc base_price_uah is_active is_atc_code_valid created_at"""
    return _initial_load(spark, folder, entities.DIM_PRODUCT, columns)


def dim_client_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return golden account records, deduplicating customers by registration number."""
    columns = """account_key customer_id name customer_type chain_key legal_entity_key region_key city_key address
        is_active duplicate_cnt created_at"""
    return _initial_load(spark, folder, entities.DIM_CLIENT_ACCOUNT, columns)


def dim_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Return the medical facilities referenced by doctor records."""
    return _initial_load(
        spark,
        folder,
        value_lists.DIM_FACILITY,
        "facility_key facility_id name region_key city_key",
    )


def dim_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Return golden doctor records, deduplicated by full name and facility."""
    columns = """doctor_key doctor_id full_name last_name first_name middle_name specialty_key facility_key
        region_key city_key segment target_flag duplicate_cnt created_at"""
    return _initial_load(spark, folder, entities.DIM_DOCTOR, columns)


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return current employees with territory and manager keys."""
    columns = "employee_key employee_id full_name role territory_key line manager_key hire_date is_active created_at"
    return _initial_load(spark, folder, entities.DIM_EMPLOYEE, columns)


def dim_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return current warehouses. Consignment warehouses reference their owner's golden account."""
    columns = """warehouse_key warehouse_id name warehouse_code warehouse_type owner_account_key region_key city_key
        created_at"""
    return _initial_load(spark, folder, entities.DIM_WAREHOUSE, columns)


def ref_client_account(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer ID to the durable key of its golden account."""
    columns = "customer_ref_key customer_id raw_name raw_edrpou is_golden account_key"
    return _initial_load(spark, folder, entities.REF_CLIENT_ACCOUNT, columns)


def ref_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Map each doctor ID to the durable key of its golden record."""
    columns = "doctor_ref_key doctor_id raw_full_name raw_lpu_name is_golden doctor_key"
    return _initial_load(spark, folder, entities.REF_DOCTOR, columns)


def ref_direct_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key maps for products, employees and warehouses, whose IDs are never merged."""
    extra_columns_by_map = {
        entities.REF_PRODUCT: "raw_sku_code",
        entities.REF_EMPLOYEE: "",
        entities.REF_WAREHOUSE: "",
    }
    key_maps_df = union_by_name(
        _initial_load(
            spark,
            folder,
            key_map,
            f"src_system_key raw_name {extra_columns}",
            ref_key=key_map.key,
            source_id=key_map.natural_key[0],
            target_key=key_map.links[0].key,
        ).withColumn("map_name", lit(key_map.name))
        for key_map, extra_columns in extra_columns_by_map.items()
    )
    return key_maps_df.select(
        "map_name",
        "ref_key",
        "source_id",
        "src_system_key",
        "raw_name",
        "raw_sku_code",
        "target_key",
    )


def ref_movement_type(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw movement type to its canonical type and quantity sign."""
    return _initial_load(
        spark,
        folder,
        entities.REF_MOVEMENT_TYPE,
        ref_key="movement_type_key",
        raw_type="raw_type",
        canonical_type="canonical.code",
        canonical_key="canonical_key",
        qty_sign="canonical.qty_sign",
    )
