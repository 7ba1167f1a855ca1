"""Fact table definitions. Only duplicates are dropped; rows that fail quality checks are flagged and kept."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, rtrim, trim

from pestle.functions import flags
from pestle.functions.amounts import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TYPE,
    discount_amount,
    gross_amount,
    coalesce_zero,
)
from pestle.functions.dates import calendar_attribute, calendar_day
from pestle.functions.text import is_one_of
from pestle.functions.unknown import coalesce_unknown
from pestle.plans.dictionaries import (
    CURRENCY,
    MOVEMENT_TYPE,
    ORDER_STATUS,
    movement_type_attribute,
)
from pestle.plans.entities import (
    REF_CLIENT_ACCOUNT,
    REF_DOCTOR,
    REF_EMPLOYEE,
    REF_MOVEMENT_TYPE,
    REF_PRODUCT,
    REF_WAREHOUSE,
)
from pestle.plans.model import Fact, ForeignKey
from pestle.plans.static import StaticContent
from pestle.plans.value_lists import (
    DIM_ACTIVITY_TYPE,
    DIM_AE_OUTCOME,
    DIM_AE_SERIOUSNESS,
    DIM_REGION,
    DIM_REPORT_SOURCE,
)
from pestle.sources.schemas import (
    ADVERSE_EVENTS,
    DOCTOR_VISITS,
    INVENTORY_MOVEMENTS,
    PRESCRIPTIONS,
    SALES_ORDERS,
)

_PRODUCT_FK = ForeignKey("product_ref", REF_PRODUCT, ["product_id"])
_EMPLOYEE_FK = ForeignKey("employee_ref", REF_EMPLOYEE, ["employee_id"])
_WAREHOUSE_FK = ForeignKey("warehouse_ref", REF_WAREHOUSE, ["warehouse_id"])
_DOCTOR_FK = ForeignKey("doctor_ref", REF_DOCTOR, ["doctor_id"])


def has_status(*statuses: str) -> Column:
    """Check whether an order line has one of the statuses. Trailing spaces are ignored; leading spaces are not."""
    return is_one_of(rtrim("status"), *statuses)


def _transform_order_lines(
    order_lines: DataFrame, today: date, static: StaticContent
) -> DataFrame:
    quantity = col("quantity")
    unit_price = col("unit_price")
    discount_pct = col("discount_pct")
    gross = gross_amount(quantity, unit_price)
    delivery_day = calendar_day("delivery_date", today, static.first_day())
    return order_lines.withColumns(
        {
            "order_number": coalesce_unknown("order_number"),
            "delivery_date_key": calendar_attribute("date_key", delivery_day),
            "status_key": static.dictionary(ORDER_STATUS).key_of(trim("status")),
            "currency_key": static.dictionary(CURRENCY).key_of(trim("currency")),
            "quantity": quantity.cast(QUANTITY_TYPE),
            "gross_amount": gross.cast(MONEY_TOTAL_TYPE),
            "discount_amount": discount_amount(gross, discount_pct).cast(
                MONEY_TOTAL_TYPE
            ),
            "is_return": has_status("RETURN"),
            "is_cancelled": has_status("CANCELLED"),
            "is_amount_consistent": flags.is_amount_consistent(
                quantity, unit_price, discount_pct, col("line_amount")
            ),
            "is_period_out_of_range": flags.is_out_of_range(col("order_date"), today),
        }
    )


FCT_SALES = Fact(
    name="fct_sales",
    source=SALES_ORDERS,
    shape=_transform_order_lines,
    links=[
        ForeignKey("customer_ref", REF_CLIENT_ACCOUNT, ["customer_id"]),
        _WAREHOUSE_FK,
        _PRODUCT_FK,
        _EMPLOYEE_FK,
    ],
    codes={"status": ORDER_STATUS, "currency": CURRENCY},
)


def _transform_movements(
    movements: DataFrame, today: date, static: StaticContent
) -> DataFrame:
    quantity = col("quantity").cast("bigint")
    sign = movement_type_attribute(
        "qty_sign", trim("movement_type"), static.dictionary(MOVEMENT_TYPE)
    )
    return movements.withColumns(
        {
            "reference_document": coalesce_unknown("reference_document"),
            "quantity": quantity.cast(QUANTITY_TYPE),
            "quantity_signed": (quantity * sign).cast(QUANTITY_TYPE),
            "is_qty_outlier": flags.is_outlier(quantity),
        }
    )


FCT_INVENTORY_MOVEMENT = Fact(
    name="fct_inventory_movement",
    source=INVENTORY_MOVEMENTS,
    shape=_transform_movements,
    links=[
        _WAREHOUSE_FK,
        _PRODUCT_FK,
        _EMPLOYEE_FK,
        ForeignKey("movement_type", REF_MOVEMENT_TYPE, ["movement_type"]),
    ],
)

FCT_VISIT = Fact(
    name="fct_visit",
    source=DOCTOR_VISITS,
    shape=lambda visits, *_: visits.drop("notes").withColumn("visit_cnt", lit(1)),
    links=[
        _DOCTOR_FK,
        _EMPLOYEE_FK,
        _PRODUCT_FK,
        ForeignKey("activity_type", DIM_ACTIVITY_TYPE, ["activity_type"]),
    ],
)

FCT_PRESCRIPTION = Fact(
    name="fct_prescription",
    source=PRESCRIPTIONS,
    shape=lambda prescriptions, *_: prescriptions,
    links=[
        _DOCTOR_FK,
        _PRODUCT_FK,
        ForeignKey("employee_ref", REF_EMPLOYEE, ["entered_by_employee_id"]),
    ],
)


def _transform_adverse_events(
    adverse_events: DataFrame, today: date, static: StaticContent
) -> DataFrame:
    return adverse_events.withColumns(
        {
            "item_id": concat_ws("-", "ae_id", coalesce_zero("case_version")),
            "is_logical_error": flags.is_logical_error(
                col("seriousness"), col("outcome")
            ),
            "case_cnt": lit(1),
        }
    )


FCT_ADVERSE_EVENT = Fact(
    name="fct_adverse_event",
    source=ADVERSE_EVENTS,
    shape=_transform_adverse_events,
    links=[
        _PRODUCT_FK,
        ForeignKey("doctor_ref", REF_DOCTOR, ["reporter_doctor_id"]),
        ForeignKey("seriousness", DIM_AE_SERIOUSNESS, ["seriousness"]),
        ForeignKey("outcome", DIM_AE_OUTCOME, ["outcome"]),
        ForeignKey("report_source", DIM_REPORT_SOURCE, ["report_source"]),
        ForeignKey("region", DIM_REGION, ["region"]),
    ],
)

FACTS = (
    FCT_SALES,
    FCT_INVENTORY_MOVEMENT,
    FCT_VISIT,
    FCT_PRESCRIPTION,
    FCT_ADVERSE_EVENT,
)

# Monitored data quality flags, each mapped to a fact column and the value that indicates a failed check.
QUALITY_FLAGS = {
    "is_src_duplicate": ("is_src_duplicate", True),
    "is_period_out_of_range": ("is_period_out_of_range", True),
    "is_amount_inconsistent": ("is_amount_consistent", False),
    "is_qty_outlier": ("is_qty_outlier", True),
    "is_logical_error": ("is_logical_error", True),
}
