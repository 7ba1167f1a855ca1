"""Distinct counts of doctors and clients reached over any range of months.

The marts' distinct counts are non-additive. Monthly member sets can be merged, as can HyperLogLog sketches, which
trade exactness for a fixed size. Both are stored once and roll up to any longer period without rescanning the facts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from pestle.functions.dates import calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.operators.joins import drill_across
from pestle.plans.facts import FCT_VISIT
from pestle.plans.gold import Gold
from pestle.plans.marts import SET_PRESCRIBING_DOCTORS, SET_VISITED_DOCTORS
from pestle.plans.measures import (
    evaluate_distinct_count,
    evaluate_measures,
    period_label,
)
from pestle.plans.silver import Silver

# 2**14 buckets: a standard error of 0.8 percent in at most 16 KB.
SKETCH_PRECISION = 14
PERIOD_COLUMNS = ("year_num", "year_month")


def build_monthly_sketches(silver: Silver) -> DataFrame:
    """Count visits to known doctors and build an HLL sketch of their golden record keys per product and month."""
    visits_df = silver.select(
        FCT_VISIT,
        "product_id",
        "visit_date",
        "date_key",
        doctor_key="doctor_ref.doctor_key",
    )
    return (
        visits_df.where(
            f"product_id IS NOT NULL AND date_key != {UNKNOWN_KEY} AND doctor_key != {UNKNOWN_KEY}"
        )
        .groupBy("product_id", trunc("visit_date", "month").alias("month_start"))
        .agg(
            count("*").alias("visit_cnt"),
            hll_sketch_agg("doctor_key", SKETCH_PRECISION).alias("doctors"),
        )
    )


def _merged() -> list[Column]:
    estimated_reach = hll_sketch_estimate(hll_union_agg("doctors"))
    return [
        F.sum("visit_cnt").alias("visit_cnt"),
        estimated_reach.alias("doctors_reached"),
    ]


def estimate_reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Return exact visit counts and approximate distinct doctors per product by month, by year and overall."""
    periods_df = sketches_df.select(
        "*", *[calendar_attribute(name, col("month_start")) for name in PERIOD_COLUMNS]
    )
    grouping_sets = [
        ["product_id", *PERIOD_COLUMNS[:depth]]
        for depth in range(len(PERIOD_COLUMNS) + 1)
    ]
    rollup_df = periods_df.groupingSets(
        grouping_sets, "product_id", *PERIOD_COLUMNS
    ).agg(*_merged())
    return rollup_df.select(
        "product_id", period_label(PERIOD_COLUMNS), "visit_cnt", "doctors_reached"
    )


def estimate_reach_between(
    sketches_df: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return exact visit counts and approximate distinct doctors per product for an inclusive range of months."""
    in_range_df = sketches_df.where(
        col("month_start").between(start_month.replace(day=1), end_month)
    )
    return in_range_df.groupBy("product_id").agg(*_merged())


def count_doctors_by_specialty(gold: Gold) -> DataFrame:
    """Return exact distinct counts of visited and prescribing doctors per specialty by month, by year and overall."""
    set_marts = {
        "doctors_visited": SET_VISITED_DOCTORS,
        "doctors_prescribing": SET_PRESCRIBING_DOCTORS,
    }
    count_dfs = [
        evaluate_distinct_count(
            gold, mart, name, ["specialty"], subtotals=PERIOD_COLUMNS
        )
        for name, mart in set_marts.items()
    ]
    labelled_dfs = [
        df.select("specialty", period_label(PERIOD_COLUMNS), name)
        for df, name in zip(count_dfs, set_marts)
    ]
    return drill_across(labelled_dfs, ["specialty", "period"]).fillna(0)


def count_clients_by_manufacturer(gold: Gold) -> DataFrame:
    """Return exact distinct counts of buying clients per manufacturer and region by month, by year and overall."""
    counts_df = evaluate_measures(
        gold, ["buying_clients"], ["manufacturer", "region"], subtotals=PERIOD_COLUMNS
    )
    return counts_df.select(
        "manufacturer", "region", period_label(PERIOD_COLUMNS), "buying_clients"
    )
