"""Sales reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, trunc

from pestle.functions.amounts import MONEY_TOTAL_TYPE, coalesce_zero, safe_divide
from pestle.functions.dates import calendar_attribute, calendar_day
from pestle.functions.unknown import UNKNOWN_KEY, coalesce_unknown
from pestle.operators.hierarchy import roll_up_hierarchy
from pestle.operators.ordering import top_k
from pestle.operators.point_in_time import point_in_time_join
from pestle.plans.facts import has_status
from pestle.plans.gold import Gold
from pestle.plans.measures import evaluate_measures, period_label
from pestle.sources.readers import Source


def get_top_products(gold: Gold, year: int, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by sales amount for a year. Products with the same name are grouped together."""
    sales = evaluate_measures(
        gold, ["sales_amount"], ["product_name"], {"year_num": year}
    )
    return top_k(sales, [desc_nulls_last("sales_amount"), "product_name"], k)


def get_top_returned_products(gold: Gold, year: int, k: int = 10) -> DataFrame:
    """Return the top ``k`` product names by returned amount for a year."""
    returns = evaluate_measures(
        gold, ["returns_amount", "packs_returned"], ["product_name"], {"year_num": year}
    )
    renamed_df = returns.toDF("product_name", "return_amount", "return_qty")
    return top_k(renamed_df, [desc_nulls_last("return_amount"), "product_name"], k)


def get_monthly_trend(gold: Gold, year: int) -> DataFrame:
    """Return monthly sales for a year."""
    return evaluate_measures(gold, ["sales_amount"], ["year_month"], {"year_num": year})


def get_sales_by_region(gold: Gold, month: date) -> DataFrame:
    """Return one month's sales by the region of the buying account."""
    return evaluate_measures(
        gold,
        ["sales_amount", "packs_sold"],
        ["region"],
        {"month_start": month.replace(day=1)},
    )


def rx_otc_by_quarter(gold: Gold) -> DataFrame:
    """Aggregate sales and returns of prescription and over-the-counter products by calendar quarter."""
    measures = ["sales_amount", "packs_sold", "returns_amount", "return_share"]
    return evaluate_measures(gold, measures, ["year_num", "quarter_num", "rx_otc"])


def summarize_clients_by_period(gold: Gold) -> DataFrame:
    """Compute buying clients, net sales and average discount per day, month, year and overall, each at its own grain."""
    measures = ["buying_clients", "daily_sales_amount", "average_discount_pct"]
    known_date_filter = {"date_key": lambda key: key != UNKNOWN_KEY}
    periods = ["year_num", "year_month", "calendar_date"]
    return evaluate_measures(
        gold, measures, where=known_date_filter, subtotals=periods
    ).select(
        period_label(periods),
        "buying_clients",
        col("daily_sales_amount").alias("net_amount"),
        "average_discount_pct",
    )


def year_over_year(
    gold: Gold, measure: str = "sales_amount", by: Sequence[str] = ("product_name",)
) -> DataFrame:
    """Return a monthly measure with its value exactly twelve months earlier and the year-over-year growth."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    # Use a range frame on the month index so that months without sales do not shift the comparison.
    yoy_window = Window.partitionBy(*by).orderBy(month_index).rangeBetween(-12, -12)
    yoy_df = evaluate_measures(gold, [measure], ["month_start", *by]).withColumn(
        "prior_amount", F.max(measure).over(yoy_window)
    )
    prior_amount = col("prior_amount")
    return yoy_df.withColumn(
        "growth", safe_divide(col(measure) - prior_amount, prior_amount)
    )


def get_sales_by_month_and_brand(source: Source, today: date) -> DataFrame:
    """Sum order line units and amounts, including returns, by month and current brand. Unknown products are excluded."""
    month = trunc(calendar_day("order_date", today), "month")
    monthly_sales = (
        source.survivors("sales_orders")
        .groupBy(month.alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_amount").alias("amount"))
        .where("month IS NOT NULL")
    )
    brands = source.survivors("products").select(
        "product_id", coalesce_unknown("brand_name").alias("brand_name")
    )
    return (
        monthly_sales.join(brands, "product_id")
        .groupBy(calendar_attribute("year_month", col("month")), "brand_name")
        .agg(
            F.sum("units").alias("total_units"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        )
    )


def join_price_as_of_order_date(
    source: Source, product_versions: DataFrame
) -> DataFrame:
    """Join each order line to the list price of the product version that was valid on its order date."""
    order_lines = source.survivors("sales_orders").select(
        "order_line_id", "product_id", "order_date", "quantity"
    )
    known_versions = product_versions.where(col("product_key") != UNKNOWN_KEY)
    prices = known_versions.select(
        "product_id", "start_date", "end_date", "base_price_uah"
    )
    ordered_at = col("order_date").cast("timestamp_ntz")
    return point_in_time_join(
        order_lines, prices, "product_id", ordered_at, spread_by=["order_line_id"]
    ).select(
        "order_line_id",
        "product_id",
        "order_date",
        col("start_date").alias("version_start"),
        "base_price_uah",
        (col("quantity") * col("base_price_uah"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("list_amount"),
    )


def compute_team_sales(source: Source) -> DataFrame:
    """Compute each employee's own sales and the rollup over all direct and indirect reports, excluding returns."""
    sales = source.survivors("sales_orders").where(~has_status("RETURN"))
    employee_sales = sales.groupBy("employee_id").agg(
        F.sum("line_amount").alias("amount")
    )
    hierarchy = (
        source.survivors("employees")
        .join(employee_sales, "employee_id", "left")
        .select("employee_id", "manager_id", coalesce_zero("amount"))
        .toDF("node", "parent", "amount")
    )
    return roll_up_hierarchy(hierarchy).select(
        col("node").alias("employee_id"),
        col("size").alias("team_size"),
        col("depth").alias("team_depth"),
        col("amount").alias("own_amount"),
        col("total").alias("team_amount"),
    )
