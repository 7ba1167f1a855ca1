"""Cross-functional reports over the five business areas, built directly from the operational tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    rtrim,
    to_date,
    trunc,
)

from pestle.functions.amounts import coalesce_zero, safe_divide_decimal, sum_where
from pestle.functions.flags import QUANTITY_OUTLIER_THRESHOLD
from pestle.functions.text import is_one_of
from pestle.operators.joins import Lookup, drill_across, look_up
from pestle.plans.dictionaries import SERIOUS_GRADES, movement_type_attribute
from pestle.sources.readers import Source
from pestle.sources.schemas import SOURCE_TABLES

PLAUSIBLE_VISIT_MINUTES = (1, 600)
PRODUCT_ATTRIBUTES = ("brand_name", "inn", "atc_code", "rx_otc", "manufacturer")


def _is_serious() -> Column:
    return is_one_of(rtrim("seriousness"), *SERIOUS_GRADES)


def product_region_month(source: Source, start_date: date, end_date: date) -> DataFrame:
    """Aggregate sales, inventory movements, visits, prescriptions and adverse events by month, product and region.

    The sales filter is stricter than in the marts: it keeps only UAH order lines with a positive quantity that were
    neither cancelled nor returned. The region comes from the customer, warehouse, doctor or adverse event.
    """
    grain = ["month_start", "product_id", "region"]

    def totals(
        table: str,
        region_table: str | None,
        row_filter: Column | None = None,
        **agg_exprs: Column,
    ) -> DataFrame:
        table_spec = SOURCE_TABLES[table]
        business_date = to_date(table_spec.business_date)
        in_period = business_date.between(start_date, end_date)
        df = source.survivors(table).where(
            in_period if row_filter is None else in_period & row_filter
        )
        if region_table:
            join_key = SOURCE_TABLES[region_table].business_id
            region_lookup = Lookup.by(
                source.survivors(region_table).select(join_key, "region"), join_key
            )
            df = look_up(df, [region_lookup], spread_by=[table_spec.business_id])
        month = trunc(business_date, "month").alias("month_start")
        region = rtrim("region").alias("region")
        grouped = df.groupBy(month, "product_id", region)
        return grouped.agg(
            *[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()]
        )

    quantity = col("quantity").cast("bigint")
    movement_type = rtrim("movement_type")
    aggregated_dfs = [
        totals(
            "sales_orders",
            "customers",
            (rtrim("currency") == "UAH")
            & (quantity > 0)
            & ~rtrim("status").isin("CANCELLED", "RETURN"),
            order_lines=count("*"),
            customers=count_distinct("customer_id"),
            units_sold=F.sum(quantity),
            revenue_uah=F.sum("line_amount"),
        ),
        totals(
            "inventory_movements",
            "warehouses",
            F.abs(quantity) < QUANTITY_OUTLIER_THRESHOLD,
            net_qty_moved=F.sum(
                quantity * movement_type_attribute("qty_sign", movement_type)
            ),
            writeoff_qty=sum_where(
                movement_type_attribute("code", movement_type) == "WRITEOFF", quantity
            ),
        ),
        totals(
            "doctor_visits",
            "doctors",
            activities=count("*"),
            doctors_covered=count_distinct("doctor_id"),
            samples_given=F.sum("samples_qty"),
        ),
        totals(
            "prescriptions",
            "doctors",
            rx_count=F.sum("prescriptions_count"),
            patients=F.sum("patients_count"),
        ),
        totals(
            "adverse_events",
            None,
            ae_cases=count("*"),
            ae_serious=count_if(_is_serious()),
        ),
    ]
    combined_df = drill_across(aggregated_dfs, grain)
    product_lookup = Lookup.by(
        source.survivors("products").select("product_id", *PRODUCT_ATTRIBUTES),
        "product_id",
    )
    measures = {
        name: coalesce_zero(name) for name in combined_df.columns if name not in grain
    }
    measures |= {
        "revenue_uah": measures["revenue_uah"].cast("decimal(18,2)"),
        "revenue_per_activity": safe_divide_decimal(
            measures["revenue_uah"], measures["activities"], 18, 2
        ),
        "rx_per_covered_doctor": safe_divide_decimal(
            measures["rx_count"], measures["doctors_covered"], 18, 2
        ),
    }
    enriched_df = look_up(
        combined_df, [product_lookup], spread_by=grain, aggregated=True
    )
    return enriched_df.select(
        *grain,
        *PRODUCT_ATTRIBUTES,
        *[measure.alias(name) for name, measure in measures.items()],
    )


def most_responsive_doctors(source: Source, k: int = 50) -> DataFrame:
    """Return the top ``k`` (target doctor, rep) pairs ranked by prescriptions per visit.

    Prescriptions and adverse events are aggregated per doctor, so their totals repeat for each rep who visited.
    """
    visit_stats_df = (
        source.survivors("doctor_visits")
        .where(col("duration_min").between(*PLAUSIBLE_VISIT_MINUTES))
        .groupBy("doctor_id", "employee_id")
        .agg(
            count("*").alias("visits"),
            F.sum("duration_min").alias("minutes_spent"),
            F.sum("samples_qty").alias("samples"),
            F.max("visit_date").alias("last_visit"),
        )
    )
    rx_stats_df = (
        source.survivors("prescriptions")
        .groupBy("doctor_id")
        .agg(
            F.sum("prescriptions_count").alias("rx_total"),
            count_distinct("product_id").alias("products_prescribed"),
        )
    )
    ae_stats_df = (
        source.survivors("adverse_events")
        .groupBy(col("reporter_doctor_id").alias("doctor_id"))
        .agg(
            count("*").alias("ae_reported"), count_if(_is_serious()).alias("ae_serious")
        )
    )
    profile_cols = ["specialty", "segment", "region", "city"]
    metric_cols = ["rx_total", "products_prescribed", "ae_reported", "ae_serious"]
    target_doctors_df = (
        source.survivors("doctors")
        .where("target_flag")
        .join(rx_stats_df, "doctor_id", "left")
        .join(ae_stats_df, "doctor_id", "left")
        .select(
            "doctor_id",
            concat("last_name", lit(" "), "first_name").alias("doctor_name"),
            *profile_cols,
            *[coalesce_zero(name).alias(name) for name in metric_cols],
        )
    )
    sort_keys = [desc("rx_per_visit"), desc("visits"), "doctor_id", "employee_id"]
    top_pairs_df = (
        look_up(
            visit_stats_df,
            [Lookup.by(target_doctors_df, "doctor_id")],
            spread_by=["doctor_id", "employee_id"],
            aggregated=True,
        )
        .where("rx_total IS NOT NULL")
        .withColumn(
            "rx_per_visit", safe_divide_decimal(col("rx_total"), col("visits"), 18, 2)
        )
        .orderBy(*sort_keys)
        .limit(k)
    )
    employees_df = source.survivors("employees")
    reps_df = employees_df.select(
        "employee_id", col("full_name").alias("rep_name"), "territory", "manager_id"
    )
    managers_df = employees_df.select(
        col("employee_id").alias("manager_id"), col("full_name").alias("manager_name")
    )
    enriched_df = top_pairs_df.join(reps_df, "employee_id", "left").join(
        managers_df, "manager_id", "left"
    )
    rep_cols = ["employee_id", "rep_name", "manager_name", "territory"]
    visit_cols = ["visits", "minutes_spent", "samples", "last_visit"]
    output_cols = [
        "doctor_id",
        "doctor_name",
        *profile_cols,
        *rep_cols,
        *visit_cols,
        *metric_cols,
        "rx_per_visit",
    ]
    return enriched_df.select(*output_cols).orderBy(*sort_keys).limit(k)
