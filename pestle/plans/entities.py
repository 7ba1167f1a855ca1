"""Master data dimensions and the key maps that link facts to them.

A key map has one row per source ID, referencing that ID's golden record. Facts store the key map's surrogate key,
so merging two duplicate customers updates a single key map row and no fact rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substring, trim

from pestle.functions.text import clean_text, full_name, match_key
from pestle.functions.unknown import UNKNOWN_KEY, UNKNOWN_TEXT, coalesce_unknown
from pestle.operators.dedup import (
    deduplicate_by_key,
    select_golden_records,
    with_golden_id,
)
from pestle.plans.dictionaries import (
    ATC_CLASS,
    ERP_SYSTEM_KEY,
    MOVEMENT_TYPE,
    StaticDimension,
    movement_type_key,
)
from pestle.plans.model import Dimension, ForeignKey
from pestle.plans.value_lists import (
    DIM_CHAIN,
    DIM_CITY,
    DIM_FACILITY,
    DIM_MANUFACTURER,
    DIM_REGION,
    DIM_SPECIALTY,
    DIM_TERRITORY,
    distinct_values,
)
from pestle.sources.schemas import (
    CUSTOMERS,
    DOCTORS,
    EMPLOYEES,
    PRODUCTS,
    WAREHOUSES,
    SourceTable,
)

NO_SEGMENT = "N"
NAME_PARTS = ("last_name", "first_name", "middle_name")
LOCATION_FOREIGN_KEYS = (
    ForeignKey("region", DIM_REGION, ["region"]),
    ForeignKey("city", DIM_CITY, ["region", "city"]),
)


def _coalesce_to_unknown(*columns: str) -> list[Column]:
    return [F.expr(f"coalesce({name}, '{UNKNOWN_TEXT}') AS {name}") for name in columns]


def _source_system_key() -> Column:
    return lit(ERP_SYSTEM_KEY).cast("bigint").alias("src_system_key")


def same_firm() -> Column:
    """Return the customer match key: the registration number, or the customer ID if the number is missing."""
    return coalesce(
        concat(lit("number:"), clean_text("edrpou")), concat(lit("id:"), "customer_id")
    )


def same_person() -> Column:
    """Return the doctor match key: full name and facility, ignoring only case and leading or trailing spaces."""
    return match_key(*NAME_PARTS, "lpu_name")


def _define_key_map(
    name: str,
    source: SourceTable,
    target: Dimension,
    raw_columns: Callable[[], dict[str, Column]],
    match: Callable[[], Column] | None = None,
) -> Dimension:
    source_id = source.business_id

    def build(source_df: DataFrame) -> DataFrame:
        deduplicated_df = source.survivors(source_df)
        columns = [
            source_id,
            _source_system_key(),
            *[
                coalesce_unknown(expr).alias(alias)
                for alias, expr in raw_columns().items()
            ],
        ]
        if match is None:
            return deduplicated_df.select(*columns)
        is_golden = (col(source_id) == col("golden_id")).alias("is_golden")
        return with_golden_id(deduplicated_df, source_id, match()).select(
            *columns, is_golden, "golden_id"
        )

    return Dimension(
        name=name,
        key=f"{source_id.removesuffix('_id')}_ref_key",
        natural_key=[source_id],
        sources=[source.name],
        build=build,
        links=[
            ForeignKey(
                target.key.removesuffix("_key"),
                target,
                ["golden_id" if match else source_id],
            )
        ],
    )


def _build_products(
    products: DataFrame, atc_class: StaticDimension = ATC_CLASS
) -> DataFrame:
    atc_class_key = atc_class.key_of(substring(trim("atc_code"), 1, 1))
    return PRODUCTS.survivors(products).select(
        "product_id",
        *_coalesce_to_unknown(
            "brand_name",
            "sku_code",
            "barcode",
            "registration_number",
            "inn",
            "atc_code",
        ),
        atc_class_key.alias("atc_class_key"),
        *_coalesce_to_unknown("form", "dosage", "rx_otc"),
        "manufacturer",
        "base_price_uah",
        "is_active",
        (atc_class_key != UNKNOWN_KEY).alias("is_atc_code_valid"),
        "created_at",
    )


DIM_PRODUCT = Dimension(
    name="dim_product",
    key="product_key",
    natural_key=["product_id"],
    sources=["products"],
    build=_build_products,
    links=[ForeignKey("manufacturer", DIM_MANUFACTURER, ["manufacturer"])],
    codes={"atc_class": ATC_CLASS},
)
REF_PRODUCT = _define_key_map(
    "ref_product",
    PRODUCTS,
    DIM_PRODUCT,
    lambda: {"raw_name": col("brand_name"), "raw_sku_code": col("sku_code")},
)


def _build_legal_entities(customers: DataFrame) -> DataFrame:
    """Build one legal entity per registration number, using the earliest created customer record."""
    registered_df = (
        CUSTOMERS.survivors(customers)
        .withColumn("edrpou", clean_text("edrpou"))
        .where("edrpou IS NOT NULL")
    )
    earliest_df = deduplicate_by_key(
        registered_df, ["edrpou"], ["created_at", "customer_id"]
    )
    return earliest_df.select("edrpou", *_coalesce_to_unknown("name", "tax_id"))


DIM_LEGAL_ENTITY = Dimension(
    name="dim_legal_entity",
    key="legal_entity_key",
    natural_key=["edrpou"],
    sources=["customers"],
    build=_build_legal_entities,
    identify=lambda edrpou: [clean_text(edrpou)],
)


def _build_accounts(customers: DataFrame) -> DataFrame:
    return select_golden_records(
        CUSTOMERS.survivors(customers), "customer_id", same_firm()
    ).select(
        "customer_id",
        *_coalesce_to_unknown("name", "customer_type", "address"),
        "chain_name",
        "edrpou",
        "region",
        "city",
        "is_active",
        "duplicate_cnt",
        "created_at",
    )


DIM_CLIENT_ACCOUNT = Dimension(
    name="dim_client_account",
    key="account_key",
    natural_key=["customer_id"],
    sources=["customers"],
    build=_build_accounts,
    links=[
        ForeignKey("chain", DIM_CHAIN, ["chain_name"]),
        ForeignKey("legal_entity", DIM_LEGAL_ENTITY, ["edrpou"]),
        *LOCATION_FOREIGN_KEYS,
    ],
)
REF_CLIENT_ACCOUNT = _define_key_map(
    "ref_client_account",
    CUSTOMERS,
    DIM_CLIENT_ACCOUNT,
    lambda: {"raw_name": col("name"), "raw_edrpou": clean_text("edrpou")},
    match=same_firm,
)


def _build_doctors(doctors: DataFrame) -> DataFrame:
    return select_golden_records(
        DOCTORS.survivors(doctors), "doctor_id", same_person()
    ).select(
        "doctor_id",
        full_name(*NAME_PARTS).alias("full_name"),
        *_coalesce_to_unknown(*NAME_PARTS),
        "specialty",
        "lpu_name",
        "region",
        "city",
        coalesce("segment", lit(NO_SEGMENT)).alias("segment"),
        "target_flag",
        "duplicate_cnt",
        "created_at",
    )


DIM_DOCTOR = Dimension(
    name="dim_doctor",
    key="doctor_key",
    natural_key=["doctor_id"],
    sources=["doctors"],
    build=_build_doctors,
    links=[
        ForeignKey("specialty", DIM_SPECIALTY, ["specialty"]),
        ForeignKey("facility", DIM_FACILITY, ["lpu_name"]),
        *LOCATION_FOREIGN_KEYS,
    ],
    unknown={"segment": NO_SEGMENT},
)
REF_DOCTOR = _define_key_map(
    "ref_doctor",
    DOCTORS,
    DIM_DOCTOR,
    lambda: {"raw_full_name": full_name(*NAME_PARTS), "raw_lpu_name": col("lpu_name")},
    match=same_person,
)


def _build_employees(employees: DataFrame) -> DataFrame:
    return EMPLOYEES.survivors(employees).select(
        "employee_id",
        *_coalesce_to_unknown("full_name", "role", "line"),
        "territory",
        "manager_id",
        "hire_date",
        "is_active",
        "created_at",
    )


DIM_EMPLOYEE = Dimension(
    name="dim_employee",
    key="employee_key",
    natural_key=["employee_id"],
    sources=["employees"],
    build=_build_employees,
    links=[
        ForeignKey("territory", DIM_TERRITORY, ["territory"]),
        ForeignKey("manager", None, ["manager_id"]),
    ],
)
REF_EMPLOYEE = _define_key_map(
    "ref_employee", EMPLOYEES, DIM_EMPLOYEE, lambda: {"raw_name": col("full_name")}
)


def _build_warehouses(warehouses: DataFrame) -> DataFrame:
    return WAREHOUSES.survivors(warehouses).select(
        "warehouse_id",
        *_coalesce_to_unknown("name", "warehouse_code", "warehouse_type"),
        "owner_customer_id",
        "region",
        "city",
        "created_at",
    )


DIM_WAREHOUSE = Dimension(
    name="dim_warehouse",
    key="warehouse_key",
    natural_key=["warehouse_id"],
    sources=["warehouses"],
    build=_build_warehouses,
    links=[
        ForeignKey(
            "owner_account",
            DIM_CLIENT_ACCOUNT,
            ["owner_customer_id"],
            via=REF_CLIENT_ACCOUNT,
        ),
        *LOCATION_FOREIGN_KEYS,
    ],
)
REF_WAREHOUSE = _define_key_map(
    "ref_warehouse", WAREHOUSES, DIM_WAREHOUSE, lambda: {"raw_name": col("name")}
)


def _build_movement_type_map(
    movements: DataFrame, canonical: StaticDimension = MOVEMENT_TYPE
) -> DataFrame:
    """Build one row per distinct raw movement type, so that unrecognised values can be found and counted."""
    raw_types_df = distinct_values([movements], "movement_type", "raw_type")
    canonical_key = movement_type_key(col("raw_type"), canonical)
    return raw_types_df.select(
        "raw_type", _source_system_key(), canonical_key.alias("canonical_key")
    )


REF_MOVEMENT_TYPE = Dimension(
    name="ref_movement_type",
    key="movement_type_key",
    natural_key=["raw_type"],
    sources=["inventory_movements"],
    build=_build_movement_type_map,
    identify=lambda raw_type: [clean_text(raw_type)],
    describe=lambda raw_type: {
        "raw_type": coalesce_unknown(raw_type),
        "canonical_key": movement_type_key(raw_type),
    },
    codes={"canonical": MOVEMENT_TYPE},
)
