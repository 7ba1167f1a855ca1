"""Business reports and models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pestle.plans.marts import (
    SET_BUYING_CLIENTS,
    SET_PRESCRIBING_DOCTORS,
    SET_VISITED_DOCTORS,
)
from pestle.plans.measures import MEASURES, evaluate_measures
from pestle.queries.extract import (
    FIRST_BUSINESS_DAY,
    LAST_COMPLETE_MONTH,
    TODAY,
    on_demand_gold,
    on_demand_silver,
    build_stored_gold,
)
from pestle.reports import (
    models,
    overview,
    planning,
    promotion,
    reach,
    safety,
    sales,
    stock,
)
from pestle.runtime import new_scratch_path
from pestle.sources.readers import FileSource
from pestle.sources.table import Table

SCORECARD_MEASURES = (
    "sales_amount",
    "packs_sold",
    "returns_amount",
    "visit_cnt",
    "prescriptions_cnt",
    "qty_writeoff",
    "case_cnt",
    "sales_per_visit",
)


def top_products_by_sales(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return the top ten product names by sales for the given year."""
    return sales.get_top_products(on_demand_gold(spark, folder), year)


def top_returned_products(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return the top ten product names by returned amount for the given year."""
    return sales.get_top_returned_products(on_demand_gold(spark, folder), year)


def monthly_sales_trend(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return monthly sales for the given year."""
    return sales.get_monthly_trend(on_demand_gold(spark, folder), year)


def sales_by_region(
    spark: SparkSession, folder: str, month: date = LAST_COMPLETE_MONTH
) -> DataFrame:
    """Return sales by client account region for the given month."""
    return sales.get_sales_by_region(on_demand_gold(spark, folder), month)


def rx_otc_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly sales, packs and returns for prescription and over-the-counter products."""
    return sales.rx_otc_by_quarter(on_demand_gold(spark, folder))


def client_measures_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return buying client count, turnover and average discount per day, month, year and overall."""
    return sales.summarize_clients_by_period(on_demand_gold(spark, folder))


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly sales per product name with the same month of the previous year."""
    return sales.year_over_year(on_demand_gold(spark, folder))


def sales_by_month_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return units and amounts by month and current brand."""
    return sales.get_sales_by_month_and_brand(FileSource(spark, folder), TODAY)


def team_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales through every level of the management hierarchy."""
    return sales.compute_team_sales(FileSource(spark, folder))


def manufacturer_scorecard(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = SCORECARD_MEASURES,
    by: Sequence[str] = ("fiscal_year", "manufacturer"),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Evaluate measures across five marts, grouped by fiscal year and manufacturer by default."""
    return evaluate_measures(on_demand_gold(spark, folder), measures, by, where)


def full_measure_catalogue(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("year_month", "rx_otc"),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Evaluate all 35 business measures, grouped and filtered by the marts' conformed month and product attributes."""
    return evaluate_measures(on_demand_gold(spark, folder), list(MEASURES), by, where)


def visits_by_rep(
    spark: SparkSession, folder: str, month: date = LAST_COMPLETE_MONTH
) -> DataFrame:
    """Return visits and samples per rep for the given month."""
    return promotion.visits_by_rep(
        on_demand_gold(spark, folder), month.year, month.month
    )


def samples_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of samples distributed per product name."""
    return promotion.samples_by_product(on_demand_gold(spark, folder))


def promo_vs_sales(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return visits, prescriptions and sales per product name for the given year."""
    return promotion.promotion_vs_sales(on_demand_gold(spark, folder), year)


def high_effort_low_sales(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return the ten product names with the lowest sales per visit among those with high visit counts."""
    return promotion.high_effort_low_sales(on_demand_gold(spark, folder), year)


def prescriptions_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Rank medical specialties by prescription count."""
    return promotion.prescriptions_by_specialty(on_demand_gold(spark, folder))


def doctor_coverage_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits, samples and doctors per product name, omitting non-additive doctor counts that span months."""
    return promotion.doctor_coverage(on_demand_gold(spark, folder))


def target_doctor_coverage(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return the exact share of target doctors visited in the given year, by region and segment."""
    return promotion.target_coverage(on_demand_silver(spark, folder), year)


def visit_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return a breakdown of field activities with completion and average duration metrics."""
    return promotion.visit_mix(FileSource(spark, folder))


def promoted_vs_prescribed(spark: SparkSession, folder: str) -> DataFrame:
    """Find products promoted to a doctor who never prescribes them, and products prescribed without promotion."""
    return promotion.promotion_prescription_mismatches(FileSource(spark, folder))


def approx_doctor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct doctors visited per product by month, year and overall, using stored monthly sketches."""
    sketch_table = Table(spark, new_scratch_path(spark, "doctor-reach"))
    sketch_table.overwrite(
        reach.build_monthly_sketches(on_demand_silver(spark, folder))
    )
    return reach.estimate_reach_by_period(sketch_table.read())


def exact_doctor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct visited and prescribing doctors per specialty by month, year and overall, using stored monthly sets."""
    gold = build_stored_gold(
        spark, folder, SET_VISITED_DOCTORS.name, SET_PRESCRIBING_DOCTORS.name
    )
    return reach.count_doctors_by_specialty(gold)


def buying_clients_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers per manufacturer and region by month, year and overall, using stored monthly sets."""
    return reach.count_clients_by_manufacturer(
        build_stored_gold(spark, folder, SET_BUYING_CLIENTS.name, "gold_dim_product")
    )


def plan_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rep's monthly sales with the sales plan."""
    return planning.sales_plan_attainment(FileSource(spark, folder), TODAY)


def call_plan_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rep's completed visits with the monthly call plan."""
    return planning.call_plan_execution(FileSource(spark, folder), TODAY)


def writeoffs_by_warehouse(
    spark: SparkSession, folder: str, year: int = TODAY.year
) -> DataFrame:
    """Return the write-off quantity per warehouse for the given year."""
    return stock.writeoffs_by_warehouse(on_demand_gold(spark, folder), year)


def latest_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return consignment stock by owner and product as of the latest month end."""
    return stock.get_latest_position(
        stock.build_consignment_snapshots(FileSource(spark, folder), TODAY)
    )


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of movement quantity per warehouse."""
    return stock.compute_movement_quantiles(FileSource(spark, folder))


def serious_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, serious and fatal safety cases per year and overall."""
    return safety.count_cases_by_year(on_demand_gold(spark, folder))


def product_region_month_360(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_BUSINESS_DAY,
    last_day: date = TODAY,
) -> DataFrame:
    """Aggregate all five business areas by month, product and region, directly from the source."""
    return overview.product_region_month(FileSource(spark, folder), first_day, last_day)


def doctor_360(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 (target doctor, rep) pairs by prescriptions per visit."""
    return overview.most_responsive_doctors(FileSource(spark, folder))


def promo_response_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress monthly regional prescriptions and sales on visits for each product, using all complete months."""
    return models.fit_promotion_response(
        on_demand_gold(spark, folder), FIRST_BUSINESS_DAY, LAST_COMPLETE_MONTH
    )


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast this year's complete months from the previous two years and return the forecast with actual sales."""
    year_start = LAST_COMPLETE_MONTH.replace(month=1)
    return models.forecast_demand(
        FileSource(spark, folder), year_start, months=LAST_COMPLETE_MONTH.month
    )
