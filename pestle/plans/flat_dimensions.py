"""Denormalised reporting dimensions: the current version of each entity, with foreign keys resolved to names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pestle.operators.scd import with_unknown_member
from pestle.plans.entities import (
    DIM_CLIENT_ACCOUNT,
    DIM_DOCTOR,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_WAREHOUSE,
)
from pestle.plans.model import Dimension
from pestle.plans.silver import Silver

GOLD_DIM_DATE = "gold_dim_date"
REPORTING_CALENDAR_COLUMNS = (
    "date_key",
    "calendar_date",
    "day_of_month",
    "month_num",
    "month_name",
    "quarter_num",
    "year_num",
    "year_month",
    "fiscal_year",
    "fiscal_quarter",
)


@dataclass(frozen=True, eq=False)
class FlatDimension:
    """A denormalised dimension. ``columns`` maps each output column to its join path from the silver dimension."""

    name: str
    dimension: Dimension
    columns: Mapping[str, str]

    def build(self, silver: Silver) -> DataFrame:
        return with_unknown_member(
            silver.select(self.dimension, **self.columns), self.dimension.unknown
        )


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {name: name for name in columns}


GOLD_DIM_PRODUCT = FlatDimension(
    "gold_dim_product",
    DIM_PRODUCT,
    {
        **_identity_mapping(
            "product_key", "product_id", "brand_name", "sku_code", "inn", "atc_code"
        ),
        "atc_class": "atc_class.name",
        **_identity_mapping("form", "dosage"),
        "manufacturer": "manufacturer.name",
        **_identity_mapping("rx_otc", "base_price_uah", "is_active"),
    },
)
GOLD_DIM_CLIENT_ACCOUNT = FlatDimension(
    "gold_dim_client_account",
    DIM_CLIENT_ACCOUNT,
    {
        **_identity_mapping("account_key", "customer_id", "name", "customer_type"),
        "chain_name": "chain.name",
        "legal_entity_name": "legal_entity.name",
        "edrpou": "legal_entity.edrpou",
        "region": "region.name",
        "city": "city.name",
        **_identity_mapping("is_active", "duplicate_cnt"),
    },
)
GOLD_DIM_DOCTOR = FlatDimension(
    "gold_dim_doctor",
    DIM_DOCTOR,
    {
        **_identity_mapping("doctor_key", "doctor_id", "full_name"),
        "specialty": "specialty.name",
        "facility": "facility.name",
        "region": "region.name",
        "city": "city.name",
        **_identity_mapping("segment", "target_flag"),
    },
)
GOLD_DIM_EMPLOYEE = FlatDimension(
    "gold_dim_employee",
    DIM_EMPLOYEE,
    {
        **_identity_mapping("employee_key", "employee_id", "full_name", "role"),
        "territory": "territory.name",
        **_identity_mapping("line"),
        "manager_name": "manager.full_name",
        **_identity_mapping("hire_date", "is_active"),
    },
)
GOLD_DIM_WAREHOUSE = FlatDimension(
    "gold_dim_warehouse",
    DIM_WAREHOUSE,
    {
        **_identity_mapping(
            "warehouse_key", "warehouse_id", "name", "warehouse_code", "warehouse_type"
        ),
        "owner_account_name": "owner_account.name",
        "region": "region.name",
        "city": "city.name",
    },
)

FLAT_DIMENSIONS = {
    table.name: table
    for table in (
        GOLD_DIM_PRODUCT,
        GOLD_DIM_CLIENT_ACCOUNT,
        GOLD_DIM_DOCTOR,
        GOLD_DIM_EMPLOYEE,
        GOLD_DIM_WAREHOUSE,
    )
}
