"""Business measure definitions and their evaluation at any grain and filter."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    explode,
    grouping_id,
    lit,
    when,
)

from pestle.functions.amounts import coalesce_zero, safe_divide, sum_where
from pestle.functions.dates import CALENDAR_ATTRIBUTES, DayFilter, calendar_attribute
from pestle.operators.bitmaps import SET_COLUMNS, count_distinct_members
from pestle.operators.joins import drill_across
from pestle.plans.dictionaries import SERIOUS_GRADES
from pestle.plans.gold import Gold, available_attributes
from pestle.plans.marts import (
    AGG_ADVERSE_EVENT_MONTHLY,
    AGG_INVENTORY_MONTHLY,
    AGG_PRESCRIPTION_MONTHLY,
    AGG_PROMO_EFFECT_MONTHLY,
    AGG_SALES_DAILY,
    AGG_SALES_MONTHLY,
    AGG_VISIT_MONTHLY,
    SET_BUYING_CLIENTS,
    CombinedMart,
    Mart,
    MemberSets,
)

ALL_PERIODS = "ALL"
ROLLED_UP = "rolled_up"


@dataclass(frozen=True)
class SumMeasure:
    """The sum of a mart column, optionally restricted to rows matching the ``only`` filter.

    With ``distinct``, the measure is a distinct count of that attribute instead, which is cheaper to compute from
    the bitmaps in ``sets`` when they are materialized. A ``within_month`` measure is not additive across months, as
    it would count the same people repeatedly, so it is null whenever several months are in scope. ``needs`` names a
    count column; the measure does not apply to mart rows where that count is 0.
    """

    mart: Mart | CombinedMart
    column: str
    only: Mapping[str, Any] = field(default_factory=dict)
    distinct: str | None = None
    sets: MemberSets | None = None
    within_month: bool = False
    needs: str | None = None

    @property
    def attributes(self) -> list[str]:
        return [*self.only, self.distinct] if self.distinct else list(self.only)

    def aggregate(self) -> Column:
        if self.distinct:
            return count_distinct(self.distinct)
        return (
            sum_where(_filter_condition(self.only), self.column)
            if self.only
            else F.sum(self.column)
        )


@dataclass(frozen=True)
class RatioMeasure:
    """One measure divided by the sum of others. Computed after aggregation, so it is correct at every grain."""

    numerator: str
    denominator: Sequence[str]
    factor: int = 1


MEASURES: dict[str, SumMeasure | RatioMeasure] = {
    # Monthly sales report returns separately.
    "sales_amount": SumMeasure(AGG_SALES_MONTHLY, "net_amount"),
    "packs_sold": SumMeasure(AGG_SALES_MONTHLY, "total_qty"),
    "returns_amount": SumMeasure(AGG_SALES_MONTHLY, "return_amount"),
    "packs_returned": SumMeasure(AGG_SALES_MONTHLY, "return_qty"),
    "order_line_cnt": SumMeasure(AGG_SALES_MONTHLY, "order_line_cnt"),
    "return_share": RatioMeasure("returns_amount", ["sales_amount", "returns_amount"]),
    # Daily sales include returns.
    "daily_sales_amount": SumMeasure(AGG_SALES_DAILY, "net_amount"),
    "daily_packs": SumMeasure(AGG_SALES_DAILY, "total_qty"),
    "gross_amount": SumMeasure(AGG_SALES_DAILY, "gross_amount"),
    "discount_amount": SumMeasure(AGG_SALES_DAILY, "discount_amount"),
    "buying_clients": SumMeasure(
        AGG_SALES_DAILY,
        "order_line_cnt",
        distinct="account_key",
        sets=SET_BUYING_CLIENTS,
    ),
    "average_discount_pct": RatioMeasure(
        "discount_amount", ["gross_amount"], factor=100
    ),
    # Field activity.
    "visit_cnt": SumMeasure(AGG_VISIT_MONTHLY, "visit_cnt"),
    "samples_qty": SumMeasure(AGG_VISIT_MONTHLY, "samples_qty"),
    "visit_minutes": SumMeasure(AGG_VISIT_MONTHLY, "duration_min"),
    "doctors_covered": SumMeasure(AGG_VISIT_MONTHLY, "doctor_cnt", within_month=True),
    "minutes_per_visit": RatioMeasure("visit_minutes", ["visit_cnt"]),
    "sales_per_visit": RatioMeasure("sales_amount", ["visit_cnt"]),
    # Prescriptions.
    "prescriptions_cnt": SumMeasure(AGG_PRESCRIPTION_MONTHLY, "prescriptions_cnt"),
    "patients_cnt": SumMeasure(AGG_PRESCRIPTION_MONTHLY, "patients_cnt"),
    "doctors_prescribing": SumMeasure(
        AGG_PRESCRIPTION_MONTHLY, "doctor_cnt", within_month=True
    ),
    "prescriptions_per_patient": RatioMeasure("prescriptions_cnt", ["patients_cnt"]),
    # Inventory movements.
    "movement_cnt": SumMeasure(AGG_INVENTORY_MONTHLY, "movement_cnt"),
    "qty_in": SumMeasure(AGG_INVENTORY_MONTHLY, "qty_in"),
    "qty_out": SumMeasure(AGG_INVENTORY_MONTHLY, "qty_out"),
    "qty_writeoff": SumMeasure(AGG_INVENTORY_MONTHLY, "qty_writeoff"),
    "qty_net": SumMeasure(AGG_INVENTORY_MONTHLY, "qty_net"),
    # Drug safety. Some mart rows contain only superseded reports, which do not count as cases.
    "case_cnt": SumMeasure(AGG_ADVERSE_EVENT_MONTHLY, "case_cnt", needs="case_cnt"),
    "serious_cnt": SumMeasure(
        AGG_ADVERSE_EVENT_MONTHLY,
        "case_cnt",
        {"seriousness": SERIOUS_GRADES},
        needs="case_cnt",
    ),
    "fatal_cnt": SumMeasure(AGG_ADVERSE_EVENT_MONTHLY, "fatal_cnt", needs="case_cnt"),
    "logical_error_cnt": SumMeasure(AGG_ADVERSE_EVENT_MONTHLY, "logical_error_cnt"),
    # The promotion mart serves queries by month, product and region from a single small table.
    "promo_visit_cnt": SumMeasure(AGG_PROMO_EFFECT_MONTHLY, "visit_cnt"),
    "promo_prescriptions_cnt": SumMeasure(
        AGG_PROMO_EFFECT_MONTHLY, "prescriptions_cnt"
    ),
    "promo_sales_amount": SumMeasure(AGG_PROMO_EFFECT_MONTHLY, "net_amount"),
    "promo_sales_per_visit": RatioMeasure("promo_sales_amount", ["promo_visit_cnt"]),
}

_MONTH_OF_YEAR_ATTRIBUTES = (
    "month_num",
    "month_name",
    "month_name_short",
    "fiscal_month",
)
# Combinations of calendar attributes that uniquely identify a month.
_SINGLE_MONTH_GRAINS = (
    ("month_start",),
    ("month_key",),
    ("year_month",),
    ("month_year",),
    ("mm_yyyy",),
    *[
        (year, month)
        for year in ("year_num", "fiscal_year")
        for month in _MONTH_OF_YEAR_ATTRIBUTES
    ],
)


def evaluate_measures(
    gold: Gold,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Evaluate measures from one or more marts, returning one column per measure.

    ``by`` lists the group-by attributes, taken from the calendar, a reporting dimension or the marts themselves.
    ``where`` maps attributes to a value, a collection of values or a function that builds a predicate from the
    column. ``subtotals`` lists additional attributes to group by and roll up, from coarse to fine. They are null in
    subtotal rows; the ``rolled_up`` column counts the rolled-up attributes, which distinguishes a subtotal row from
    a member whose attribute is null.

    When measures span several marts, a sum is 0 where its mart has no matching rows, and null if its mart lacks one
    of the attributes. Raises ``ValueError`` if no mart has all the attributes.
    """
    where = where or {}
    base_measures = _required_totals(measures)
    grain = [*by, *subtotals]
    grouping_sets = [grain[:size] for size in range(len(by), len(grain) + 1)]
    rollup_columns = [bit_count(grouping_id()).alias(ROLLED_UP)] if subtotals else []
    mart_dfs, unavailable_dtypes = [], {}
    for mart in dict.fromkeys(measure.mart for measure in base_measures.values()):
        mart_measures = {
            name: measure
            for name, measure in base_measures.items()
            if measure.mart is mart
        }
        agg_exprs = [
            measure.aggregate().alias(name) for name, measure in mart_measures.items()
        ]
        first_name, *other_names = mart_measures
        member_sets = None if other_names else mart_measures[first_name].sets
        if (
            member_sets
            and gold.keeps(member_sets)
            and available_attributes(member_sets) >= {*grain, *where}
        ):
            mart_dfs.append(
                evaluate_distinct_count(
                    gold, member_sets, first_name, by, where, subtotals
                )
            )
        elif available_attributes(mart) >= {*grain, *where}:
            df = _read_partial_sums(gold, mart, mart_measures.values(), grain, where)
            grouped = (
                df.groupingSets(grouping_sets, *grain)
                if subtotals
                else df.groupBy(*grain)
            )
            mart_dfs.append(grouped.agg(*rollup_columns, *agg_exprs))
        else:
            unavailable_dtypes |= dict(
                _read_partial_sums(gold, mart, mart_measures.values(), [], {})
                .agg(*agg_exprs)
                .dtypes
            )
    if not mart_dfs:
        raise ValueError(
            f"none of {list(measures)} can be grouped or filtered by all of {[*grain, *where]}"
        )

    def build_measure_expr(name: str) -> Column:
        measure = MEASURES[name]
        if isinstance(measure, RatioMeasure):
            denominator = reduce(
                operator.add, map(build_measure_expr, measure.denominator)
            )
            return (
                safe_divide(build_measure_expr(measure.numerator), denominator)
                * measure.factor
            )
        if name in unavailable_dtypes:
            return lit(None).cast(unavailable_dtypes[name])
        total = coalesce_zero(name) if len(mart_dfs) > 1 else col(name)
        return (
            when(_is_single_month(grain, where), total)
            if measure.within_month
            else total
        )

    group_keys = [*grain, ROLLED_UP] if subtotals else grain
    combined_df = (
        drill_across(mart_dfs, group_keys) if len(mart_dfs) > 1 else mart_dfs[0]
    )
    return combined_df.select(
        *group_keys, *[build_measure_expr(name).alias(name) for name in measures]
    )


def evaluate_distinct_count(
    gold: Gold,
    member_sets: MemberSets,
    output_column: str,
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Compute an exact distinct count of clients or doctors from monthly bitmaps, at month grain or coarser.

    See :func:`evaluate_measures` for the other arguments. As in the marts, the unknown member counts as one member.
    """
    where, grain = where or {}, [*by, *subtotals]
    df = gold.partial_sets(
        member_sets, list(dict.fromkeys([*grain, *where])), _period_filter(where)
    ).where(_filter_condition(where))
    if not subtotals:
        return count_distinct_members(df, grain, output_column)
    exploded_df = df.withColumn(
        ROLLED_UP, explode(lit(list(range(len(subtotals) + 1))))
    )
    subtotal_columns = [
        when(col(ROLLED_UP) < len(subtotals) - i, col(name)).alias(name)
        for i, name in enumerate(subtotals)
    ]
    return count_distinct_members(
        exploded_df.select(*by, *subtotal_columns, ROLLED_UP, *SET_COLUMNS),
        [*grain, ROLLED_UP],
        output_column,
    )


def period_label(subtotals: Sequence[str]) -> Column:
    """Return a ``period`` column holding the finest non-null subtotal attribute, or 'ALL' if there is none."""
    return coalesce(
        *[col(name).cast("string") for name in reversed(subtotals)], lit(ALL_PERIODS)
    ).alias("period")


def _read_partial_sums(
    gold: Gold,
    mart: Mart | CombinedMart,
    measures: Collection[SumMeasure],
    grain: Sequence[str],
    where: Mapping[str, Any],
) -> DataFrame:
    """Read and filter the partial sums needed to compute the given measures from one mart."""
    required_counts = {measure.needs for measure in measures}
    attributes = dict.fromkeys(
        [*grain, *where, *[name for measure in measures for name in measure.attributes]]
    )
    columns = dict.fromkeys(
        [*[measure.column for measure in measures], *sorted(required_counts - {None})]
    )
    df = gold.partial_sums(
        mart, list(attributes), list(columns), _period_filter(where)
    ).where(_filter_condition(where))
    return (
        df
        if None in required_counts
        else df.where(reduce(operator.or_, [col(name) > 0 for name in required_counts]))
    )


def _period_filter(where: Mapping[str, Any]) -> DayFilter:
    date_filters = {
        name: criterion
        for name, criterion in where.items()
        if name in CALENDAR_ATTRIBUTES
    }
    return lambda day: _filter_condition(
        date_filters, lambda name: calendar_attribute(name, day)
    )


def _required_totals(measures: Sequence[str]) -> dict[str, SumMeasure]:
    unknown_measures = [name for name in measures if name not in MEASURES]
    if unknown_measures or not measures:
        raise ValueError(
            f"unknown measures {unknown_measures}; choose from {list(MEASURES)}"
        )
    base_measures = {}
    for name in measures:
        measure = MEASURES[name]
        base_names = (
            [measure.numerator, *measure.denominator]
            if isinstance(measure, RatioMeasure)
            else [name]
        )
        base_measures |= {name: MEASURES[name] for name in base_names}
    return base_measures


def _as_list(value: Any) -> list:
    return (
        list(value)
        if isinstance(value, Collection) and not isinstance(value, str)
        else [value]
    )


def _filter_condition(
    filters: Mapping[str, Any], resolve_column: Callable[[str], Column] = col
) -> Column:
    conditions = [
        (
            criterion(resolve_column(name))
            if callable(criterion)
            else resolve_column(name).isin(_as_list(criterion))
        )
        for name, criterion in filters.items()
    ]
    return reduce(operator.and_, conditions, lit(True))


def _is_single_month(grain: Sequence[str], filters: Mapping[str, Any]) -> Column:
    """Return whether the grain and filters restrict a result row to exactly one month."""
    single_valued = {name: col(name).isNotNull() for name in grain}
    for name, criterion in filters.items():
        if not callable(criterion) and len(_as_list(criterion)) == 1:
            single_valued[name] = lit(True)
    conditions = [
        reduce(operator.and_, map(single_valued.get, names))
        for names in _SINGLE_MONTH_GRAINS
        if single_valued.keys() >= set(names)
    ]
    return reduce(operator.or_, conditions, lit(False))
