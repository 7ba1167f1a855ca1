"""Build gold layer tables and query marts by dimension attributes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc, when

from pestle.functions.amounts import coalesce_zero, safe_divide_decimal
from pestle.functions.dates import CALENDAR_ATTRIBUTES, DayFilter, calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.operators.bitmaps import SET_COLUMNS
from pestle.operators.joins import Lookup, drill_across, look_up, union_by_name
from pestle.plans.flat_dimensions import (
    FLAT_DIMENSIONS,
    GOLD_DIM_CLIENT_ACCOUNT,
    GOLD_DIM_DATE,
    GOLD_DIM_EMPLOYEE,
    GOLD_DIM_PRODUCT,
    GOLD_DIM_WAREHOUSE,
    REPORTING_CALENDAR_COLUMNS,
    FlatDimension,
)
from pestle.plans.marts import (
    AGG_PROMO_EFFECT_MONTHLY,
    MARTS,
    MEMBER_SETS,
    AnyMart,
    CombinedMart,
    Mart,
    MemberSets,
)
from pestle.plans.silver import Silver

# Gold tables in load order. Tables at the same level do not depend on each other.
GOLD_LEVELS = {
    **dict.fromkeys([GOLD_DIM_DATE, *FLAT_DIMENSIONS], 1),
    **dict.fromkeys(MARTS, 2),
    AGG_PROMO_EFFECT_MONTHLY.name: 3,
}

# Calendar attributes that vary within a month, so only the daily mart can be grouped by them.
DAY_ATTRIBUTES = (
    "date_key",
    "calendar_date",
    *[name for name in CALENDAR_ATTRIBUTES if name.startswith(("day_", "week"))],
)

# Maps report attribute names to the columns of each reporting dimension.
ENTITY_ATTRIBUTES: dict[FlatDimension, dict[str, str]] = {
    GOLD_DIM_PRODUCT: {
        "product_id": "product_id",
        "product_name": "brand_name",
        "sku_code": "sku_code",
        "inn": "inn",
        "atc_code": "atc_code",
        "atc_class": "atc_class",
        "form": "form",
        "dosage": "dosage",
        "manufacturer": "manufacturer",
        "rx_otc": "rx_otc",
        "product_is_active": "is_active",
    },
    GOLD_DIM_CLIENT_ACCOUNT: {
        "account_id": "customer_id",
        "account_name": "name",
        "account_type": "customer_type",
        "chain_name": "chain_name",
        "legal_entity_name": "legal_entity_name",
        "edrpou": "edrpou",
        "region": "region",
        "city": "city",
        "account_is_active": "is_active",
    },
    GOLD_DIM_EMPLOYEE: {
        "employee_id": "employee_id",
        "employee_name": "full_name",
        "role": "role",
        "territory": "territory",
        "product_line": "line",
        "manager_name": "manager_name",
        "employee_is_active": "is_active",
    },
    GOLD_DIM_WAREHOUSE: {
        "warehouse_id": "warehouse_id",
        "warehouse_name": "name",
        "warehouse_code": "warehouse_code",
        "warehouse_type": "warehouse_type",
        "warehouse_owner": "owner_account_name",
        "warehouse_region": "region",
        "warehouse_city": "city",
    },
}


def available_attributes(mart: AnyMart) -> set[str]:
    """Return all attributes that a mart can be grouped or filtered by."""
    dim_attrs = [
        name
        for dim, names in ENTITY_ATTRIBUTES.items()
        if dim.dimension.key in mart.grain
        for name in names
    ]
    return {*mart.grain, *dim_attrs, *CALENDAR_ATTRIBUTES}.difference(
        () if mart.daily else DAY_ATTRIBUTES
    )


def _classify_attributes(
    mart: AnyMart, attributes: Sequence[str]
) -> tuple[list[str], list[str], dict[FlatDimension, dict[str, str]]]:
    """Split attributes into grain columns, calendar attributes and per-dimension column mappings."""
    related_dims = [dim for dim in ENTITY_ATTRIBUTES if dim.dimension.key in mart.grain]
    grain_attrs = []
    calendar_attrs = []
    attrs_by_dim = {}
    for name in attributes:
        matching_dims = [dim for dim in related_dims if name in ENTITY_ATTRIBUTES[dim]]
        if name in mart.grain:
            grain_attrs.append(name)
        elif name in CALENDAR_ATTRIBUTES and (mart.daily or name not in DAY_ATTRIBUTES):
            calendar_attrs.append(name)
        elif matching_dims:
            attrs_by_dim.setdefault(matching_dims[0], {})[name] = ENTITY_ATTRIBUTES[
                matching_dims[0]
            ][name]
        else:
            raise ValueError(f"{mart.name} cannot be grouped or filtered by {name!r}")
    return grain_attrs, calendar_attrs, attrs_by_dim


class Gold(ABC):
    """Read interface for the gold reporting tables."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return all rows of a table listed in ``GOLD_LEVELS`` or ``MEMBER_SETS``."""

    def keeps(self, member_sets: MemberSets) -> bool:
        """Return whether the member sets are materialised, and so cheaper to count than the underlying fact rows."""
        return False

    def rows_around(self, name: str, day_filter: DayFilter) -> DataFrame:
        """Return a mart's rows for the days matching ``day_filter``, plus any other rows stored with them."""
        return self.table(name)

    def partial_sums(
        self,
        mart: Mart | CombinedMart,
        attributes: Sequence[str],
        columns: Sequence[str],
        period_filter: DayFilter,
    ) -> DataFrame:
        """Return partial sums of ``columns`` with the requested attributes, for the caller to filter and aggregate.

        The mart is filtered to the period and pre-aggregated by the required keys before any dimension is joined.
        """

        def sum_by_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
            return df.groupBy(*grain).agg(
                *[F.sum(name).alias(name) for name in columns]
            )

        return self._described(mart, attributes, period_filter, sum_by_grain)

    def partial_sets(
        self,
        member_sets: MemberSets,
        attributes: Sequence[str],
        period_filter: DayFilter,
    ) -> DataFrame:
        """Return the period's member sets with the requested attributes, for the caller to filter and merge."""
        return self._described(
            member_sets,
            attributes,
            period_filter,
            lambda df, grain: df.select(*grain, *SET_COLUMNS),
        )

    def _described(
        self,
        mart: AnyMart,
        attributes: Sequence[str],
        period_filter: DayFilter,
        reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Filter the mart to the period, reduce it to the required keys with ``reduce_fn``, and add the attributes."""
        grain_attrs, calendar_attrs, attrs_by_dim = _classify_attributes(
            mart, attributes
        )
        keys = list(
            dict.fromkeys([*grain_attrs, *[dim.dimension.key for dim in attrs_by_dim]])
        )
        period_date = (
            when(col("date_key") != UNKNOWN_KEY, col("calendar_date"))
            if mart.daily
            else col("month_start")
        )
        pruned_df = self.rows_around(
            mart.name,
            lambda day: period_filter(day if mart.daily else trunc(day, "month")),
        )
        reduced_df = reduce_fn(
            pruned_df.where(period_filter(period_date)), [*mart.period_columns, *keys]
        )
        lookups = [
            Lookup.by(
                self.table(dim.name).select(
                    dim.dimension.key,
                    *[col(c).alias(name) for name, c in column_map.items()],
                ),
                dim.dimension.key,
            )
            for dim, column_map in attrs_by_dim.items()
        ]
        calendar_columns = [
            calendar_attribute(name, period_date)
            for name in calendar_attrs
            if name not in mart.period_columns
        ]
        return look_up(
            reduced_df, lookups, keys if len(keys) > 1 else (), aggregated=True
        ).select("*", *calendar_columns)


def build_gold_table(name: str, silver: Silver, gold: Gold) -> DataFrame:
    """Build a gold table from silver or, for the promotion mart, from the other marts."""
    if name == GOLD_DIM_DATE:
        return silver.calendar().select(*REPORTING_CALENDAR_COLUMNS)
    if name == AGG_PROMO_EFFECT_MONTHLY.name:
        return build_combined_mart(AGG_PROMO_EFFECT_MONTHLY, gold)
    return (FLAT_DIMENSIONS | MARTS | MEMBER_SETS)[name].build(silver)


def build_combined_mart(
    mart: CombinedMart, gold: Gold, period_filter: DayFilter = isnotnull
) -> DataFrame:
    """Build a combined mart for the months matching ``period_filter`` (all months by default)."""
    grain = ["month_start", *mart.grain]
    partial_dfs = [
        gold.partial_sums(source_mart, grain, measures, period_filter).select(
            *grain, *measures
        )
        for source_mart, measures in mart.parts.items()
    ]
    return drill_across(partial_dfs, grain).select(
        *[calendar_attribute(name, col("month_start")) for name in mart.period_columns],
        *mart.grain,
        *[
            coalesce_zero(name).alias(name)
            for measures in mart.parts.values()
            for name in measures
        ],
        *[
            safe_divide_decimal(
                coalesce_zero(numerator), col(denominator), 38, 4
            ).alias(name)
            for name, (numerator, denominator) in mart.ratios.items()
        ],
    )


class OnDemandGold(Gold):
    """Gold layer computed on demand from silver, without materialising any tables."""

    def __init__(self, silver: Silver):
        self.silver = silver

    def table(self, name: str) -> DataFrame:
        return build_gold_table(name, self.silver, self)

    def partial_sums(
        self,
        mart: Mart | CombinedMart,
        attributes: Sequence[str],
        columns: Sequence[str],
        period_filter: DayFilter,
    ) -> DataFrame:
        """Compute partial sums directly from the facts, without building the mart or its reporting dimensions."""
        grain_attrs, calendar_attrs, attrs_by_dim = _classify_attributes(
            mart, attributes
        )
        if isinstance(mart, CombinedMart):
            unioned_df = union_by_name(
                self.partial_sums(
                    source_mart, attributes, measures, period_filter
                ).select(*attributes, *measures)
                for source_mart, measures in mart.parts.items()
            )
            return unioned_df.select(
                *attributes, *[coalesce_zero(name).alias(name) for name in columns]
            )
        paths = {name: mart.grain[name] for name in grain_attrs}
        for dim, column_map in attrs_by_dim.items():
            dim_path = mart.grain[dim.dimension.key].removesuffix("_key")
            paths |= {
                name: f"{dim_path}.{dim.columns[column]}"
                for name, column in column_map.items()
            }
        aggregated_df = mart.summarise(self.silver, paths, columns, period_filter)
        return aggregated_df.select(
            "*", *[calendar_attribute(name, col("period")) for name in calendar_attrs]
        )
