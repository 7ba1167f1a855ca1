"""Aggregate tables (marts) of the gold layer.

Marts report history using current dimension attributes and do not filter on quality flags. The daily mart assigns
rows without a valid date to the unknown date key, so it reconciles with its fact table; monthly marts exclude them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trunc

from pestle.functions.amounts import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    coalesce_zero,
    sum_where,
)
from pestle.functions.dates import DayFilter, calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.operators.bitmaps import build_member_sets
from pestle.plans.facts import (
    FCT_ADVERSE_EVENT,
    FCT_INVENTORY_MOVEMENT,
    FCT_PRESCRIPTION,
    FCT_SALES,
    FCT_VISIT,
)
from pestle.plans.model import Fact
from pestle.plans.silver import Silver, get_path_root_columns

DAY_COLUMNS = ("date_key", "calendar_date")
MONTH_COLUMNS = ("month_start", "year_month", "year_num", "month_num")


@dataclass(frozen=True, eq=False)
class Mart:
    """A fact table aggregated by day or month and by ``grain``, which maps column names to join paths from the fact.

    ``figures`` returns the measure expressions, which may reference fact columns and ``inputs``. All measures are
    additive except ``distinct_counts``, which count distinct values at a path and are valid only at the mart's grain.
    """

    name: str
    fact: Fact
    grain: Mapping[str, str]
    figures: Callable[[], dict[str, Column]]
    inputs: Mapping[str, str] = field(default_factory=dict)
    distinct_counts: Mapping[str, str] = field(default_factory=dict)
    daily: bool = False

    @property
    def period_columns(self) -> Sequence[str]:
        return DAY_COLUMNS if self.daily else MONTH_COLUMNS

    @property
    def paths(self) -> list[str]:
        """Join paths of all dimension columns that the mart reads."""
        return [
            *self.grain.values(),
            *self.inputs.values(),
            *self.distinct_counts.values(),
        ]

    def build(self, silver: Silver, fact_rows: DataFrame | None = None) -> DataFrame:
        """Build the mart from ``fact_rows`` if given, otherwise from the full fact table."""
        measures = self.figures()
        fact_df = silver.rows(self.fact) if fact_rows is None else fact_rows
        calendar_columns = [
            calendar_attribute(name, col("period")) for name in self.period_columns
        ]
        aggregated_df = self._at_own_grain(
            silver, self._dated_rows(fact_df), self.grain, measures
        )
        return aggregated_df.select(*calendar_columns, *self.grain, *measures)

    def summarise(
        self,
        silver: Silver,
        paths: Mapping[str, str],
        measure_names: Sequence[str],
        period_filter: DayFilter,
    ) -> DataFrame:
        """Return partial aggregates of the named measures with ``period`` and ``paths``, at the coarsest usable grain.

        Additive measures are pre-aggregated before the dimension joins, so a lookup sees one row per period and key.
        """
        pruned_df = silver.rows_around(
            self.fact,
            lambda day: period_filter(day if self.daily else trunc(day, "month")),
        )
        fact_df = self._dated_rows(pruned_df).where(period_filter(col("period")))
        measures = {
            name: expr for name, expr in self.figures().items() if name in measure_names
        }
        if measures.keys() & self.distinct_counts.keys():
            return self._at_own_grain(
                silver, fact_df, {**self.grain, **paths}, measures
            )
        fact_df = silver.follow(
            fact_df, self.fact, self.inputs, silver.row_identity(self.fact)
        )
        keys = get_path_root_columns(self.fact, fact_df, paths.values())
        aggregated_df = fact_df.groupBy("period", *keys).agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )
        return silver.follow(
            aggregated_df,
            self.fact,
            paths,
            keys if len(keys) > 1 else (),
            aggregated=True,
        )

    def _at_own_grain(
        self,
        silver: Silver,
        fact_df: DataFrame,
        grain: Mapping[str, str],
        measures: Mapping[str, Column],
    ) -> DataFrame:
        distinct_paths = {
            path.rpartition(".")[2]: path for path in self.distinct_counts.values()
        }
        fact_df = silver.follow(
            fact_df,
            self.fact,
            {**grain, **self.inputs, **distinct_paths},
            silver.row_identity(self.fact),
        )
        return fact_df.groupBy("period", *grain).agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )

    def _dated_rows(self, fact_df: DataFrame) -> DataFrame:
        """Add ``period``: the date (null if unknown), or the month start for monthly marts, which drop undated rows."""
        if self.daily:
            return fact_df.withColumn("period", self.fact.keyed_day())
        month_start = trunc(self.fact.source.business_date, "month")
        return fact_df.where(col("date_key") != UNKNOWN_KEY).withColumn(
            "period", month_start
        )


def _sum_quantity(condition: Column | None = None, column: str = "quantity") -> Column:
    """Sum a quantity as bigint. Source quantities are whole packs, and integers sum much faster than decimals."""
    quantity = col(column).cast("bigint")
    return (
        F.sum(quantity) if condition is None else sum_where(condition, quantity)
    ).cast(QUANTITY_TOTAL_TYPE)


def _daily_sales_aggregates() -> dict[str, Column]:
    return {
        "order_line_cnt": count("*"),
        "total_qty": _sum_quantity(),
        "gross_amount": F.sum("gross_amount").cast(MONEY_TOTAL_TYPE),
        "discount_amount": F.sum("discount_amount").cast(MONEY_TOTAL_TYPE),
        "net_amount": F.sum("line_amount").cast(MONEY_TOTAL_TYPE),
    }


AGG_SALES_DAILY = Mart(
    "agg_sales_daily",
    FCT_SALES,
    grain={
        "product_key": "product_ref.product_key",
        "account_key": "customer_ref.account_key",
        "employee_key": "employee_ref.employee_key",
        "warehouse_key": "warehouse_ref.warehouse_key",
        "order_status": "status.name",
        "currency": "currency.name",
    },
    figures=_daily_sales_aggregates,
    daily=True,
)


def _monthly_sales_aggregates() -> dict[str, Column]:
    """Return the monthly sales measures.

    Every line other than a return counts as a sale, including cancelled lines and unconverted foreign currency.
    """
    is_return = col("is_return")
    return {
        "order_line_cnt": count("*"),
        "account_cnt": count_distinct("account_key"),
        "total_qty": _sum_quantity(~is_return),
        "net_amount": sum_where(~is_return, "line_amount").cast(MONEY_TOTAL_TYPE),
        "return_qty": _sum_quantity(is_return),
        "return_amount": sum_where(is_return, "line_amount").cast(MONEY_TOTAL_TYPE),
    }


AGG_SALES_MONTHLY = Mart(
    "agg_sales_monthly",
    FCT_SALES,
    grain={
        "product_key": "product_ref.product_key",
        "employee_key": "employee_ref.employee_key",
        "region": "customer_ref.account.region.name",
        "account_type": "customer_ref.account.customer_type",
    },
    figures=_monthly_sales_aggregates,
    distinct_counts={"account_cnt": "customer_ref.account_key"},
)

AGG_VISIT_MONTHLY = Mart(
    "agg_visit_monthly",
    FCT_VISIT,
    grain={
        "employee_key": "employee_ref.employee_key",
        "product_key": "product_ref.product_key",
        "specialty": "doctor_ref.doctor.specialty.name",
        "activity_type": "activity_type.name",
        "region": "doctor_ref.doctor.region.name",
    },
    figures=lambda: {
        "visit_cnt": count("*"),
        "doctor_cnt": count_distinct("doctor_key"),
        "duration_min": coalesce_zero(F.sum("duration_min")),
        "samples_qty": coalesce_zero(F.sum("samples_qty")),
    },
    distinct_counts={"doctor_cnt": "doctor_ref.doctor_key"},
)

AGG_PRESCRIPTION_MONTHLY = Mart(
    "agg_prescription_monthly",
    FCT_PRESCRIPTION,
    grain={
        "product_key": "product_ref.product_key",
        "specialty": "doctor_ref.doctor.specialty.name",
        "region": "doctor_ref.doctor.region.name",
    },
    figures=lambda: {
        "doctor_cnt": count_distinct("doctor_key"),
        "patients_cnt": coalesce_zero(F.sum("patients_count")),
        "prescriptions_cnt": coalesce_zero(F.sum("prescriptions_count")),
    },
    distinct_counts={"doctor_cnt": "doctor_ref.doctor_key"},
)


def stock_flows() -> dict[str, Column]:
    """Return inventory measures by canonical movement type, read from the ``flow`` column.

    Transfers and unknown types contribute only to the movement count.
    """
    movement_type = col("flow")
    return {
        "movement_cnt": count("*"),
        "qty_in": _sum_quantity(movement_type == "IN"),
        "qty_out": _sum_quantity(movement_type == "OUT"),
        "qty_writeoff": _sum_quantity(movement_type == "WRITEOFF"),
        "qty_net": _sum_quantity(column="quantity_signed"),
    }


AGG_INVENTORY_MONTHLY = Mart(
    "agg_inventory_monthly",
    FCT_INVENTORY_MOVEMENT,
    grain={
        "warehouse_key": "warehouse_ref.warehouse_key",
        "product_key": "product_ref.product_key",
    },
    inputs={"flow": "movement_type.canonical.code"},
    figures=stock_flows,
)

# Each case is counted once, in the month of its latest version. Logical errors are counted across all versions.
AGG_ADVERSE_EVENT_MONTHLY = Mart(
    "agg_adverse_event_monthly",
    FCT_ADVERSE_EVENT,
    grain={
        "product_key": "product_ref.product_key",
        "seriousness": "seriousness.name",
        "region": "region.name",
    },
    inputs={"is_fatal": "outcome.is_fatal"},
    figures=lambda: {
        "case_cnt": count_if("is_latest_version"),
        "fatal_cnt": count_if(col("is_latest_version") & col("is_fatal")),
        "logical_error_cnt": count_if("is_logical_error"),
    },
)

MARTS = {
    mart.name: mart
    for mart in (
        AGG_SALES_DAILY,
        AGG_SALES_MONTHLY,
        AGG_VISIT_MONTHLY,
        AGG_PRESCRIPTION_MONTHLY,
        AGG_INVENTORY_MONTHLY,
        AGG_ADVERSE_EVENT_MONTHLY,
    )
}


@dataclass(frozen=True, eq=False)
class CombinedMart:
    """A drill-across of several monthly marts at a shared grain. Missing totals default to 0."""

    name: str
    grain: Sequence[str]
    parts: Mapping[Mart, Sequence[str]]
    ratios: Mapping[str, tuple[str, str]]
    daily = False
    period_columns = MONTH_COLUMNS


# Region comes from the customer account for sales, and from the doctor for visits and prescriptions.
AGG_PROMO_EFFECT_MONTHLY = CombinedMart(
    "agg_promo_effect_monthly",
    grain=("product_key", "region"),
    parts={
        AGG_VISIT_MONTHLY: ("visit_cnt", "samples_qty"),
        AGG_PRESCRIPTION_MONTHLY: ("prescriptions_cnt",),
        AGG_SALES_MONTHLY: ("total_qty", "net_amount"),
    },
    ratios={"net_amount_per_visit": ("net_amount", "visit_cnt")},
)

ALL_MARTS: dict[str, Mart | CombinedMart] = MARTS | {
    AGG_PROMO_EFFECT_MONTHLY.name: AGG_PROMO_EFFECT_MONTHLY
}


@dataclass(frozen=True, eq=False)
class MemberSets:
    """Exact sets of the member keys underlying a monthly mart's distinct count, per month and group.

    Unlike distinct counts, the sets can be merged across any months and attributes. Rows without a valid date are
    kept with a null ``month_start``.
    """

    name: str
    mart: Mart
    daily = False
    period_columns = ("month_start",)

    @property
    def fact(self) -> Fact:
        return self.mart.fact

    @property
    def grain(self) -> Mapping[str, str]:
        return self.mart.grain

    @property
    def paths(self) -> list[str]:
        return self.mart.paths

    def build(self, silver: Silver, fact_rows: DataFrame | None = None) -> DataFrame:
        """Build the member sets from ``fact_rows`` if given, otherwise from the full fact table."""
        (member_path,), fact_df = self.mart.distinct_counts.values(), (
            silver.rows(self.fact) if fact_rows is None else fact_rows
        )
        with_month_df = fact_df.withColumn(
            "month_start", trunc(self.fact.keyed_day(), "month")
        )
        members_df = silver.follow(
            with_month_df,
            self.fact,
            {**self.grain, "member": member_path},
            silver.row_identity(self.fact),
        )
        return build_member_sets(
            members_df, [*self.period_columns, *self.grain], "member"
        )


SET_BUYING_CLIENTS = MemberSets("set_buying_clients", AGG_SALES_MONTHLY)
SET_VISITED_DOCTORS = MemberSets("set_visited_doctors", AGG_VISIT_MONTHLY)
SET_PRESCRIBING_DOCTORS = MemberSets(
    "set_prescribing_doctors", AGG_PRESCRIPTION_MONTHLY
)
MEMBER_SETS = {
    member_sets.name: member_sets
    for member_sets in (
        SET_BUYING_CLIENTS,
        SET_VISITED_DOCTORS,
        SET_PRESCRIBING_DOCTORS,
    )
}

AnyMart = Mart | CombinedMart | MemberSets
