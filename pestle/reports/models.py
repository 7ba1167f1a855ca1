"""Simple per-product statistical models. Each is fitted from sums using ordinary aggregations."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    cos,
    count,
    greatest,
    least,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    sin,
    try_divide,
    year,
)

from pestle.functions.amounts import coalesce_zero, sum_where
from pestle.functions.unknown import UNKNOWN_KEY, UNKNOWN_TEXT
from pestle.plans.facts import has_status
from pestle.plans.gold import Gold
from pestle.plans.marts import AGG_PROMO_EFFECT_MONTHLY
from pestle.sources.readers import Source

MIN_OBSERVATIONS = 3

# Prior for a product's annual seasonal amplitude, as a fraction of its mean sales.
TYPICAL_SEASONAL_SWING = 0.3


def fit_promotion_response(
    gold: Gold, first_month: date, last_month: date
) -> DataFrame:
    """Fit OLS regressions of monthly regional prescriptions and sales on visits. They show association, not causation."""
    observations_df = gold.table(AGG_PROMO_EFFECT_MONTHLY.name).where(
        col("month_start").between(first_month, last_month)
        & (col("product_key") != UNKNOWN_KEY)
        & (col("region") != UNKNOWN_TEXT)
    )
    coefficients = [
        regr_func(response, "visit_cnt").alias(f"{prefix}_{coefficient_name}")
        for prefix, response in (("rx", "prescriptions_cnt"), ("sales", "net_amount"))
        for coefficient_name, regr_func in (
            ("slope", regr_slope),
            ("intercept", regr_intercept),
        )
    ]
    has_visit_variance = (F.min("visit_cnt") < F.max("visit_cnt")).alias("visits_vary")
    fitted_df = observations_df.groupBy("product_key").agg(
        count("*").alias("observation_cnt"), *coefficients, has_visit_variance
    )
    return fitted_df.where(
        col("visits_vary") & (col("observation_cnt") >= MIN_OBSERVATIONS)
    ).drop("visits_vary")


def forecast_demand(source: Source, first_month: date, months: int) -> DataFrame:
    """Forecast each product's monthly packs from the 24 months before ``first_month``.

    The result also includes actual packs sold and the previous year's monthly mean as a baseline.

    The model multiplies a level by a sinusoidal annual seasonality. Order lines are treated as a compound Poisson
    process, so the sum of their squared quantities estimates the noise variance. Both the seasonality and the
    year-over-year change are shrunk toward zero accordingly: high-volume products keep their seasonality, while
    low-volume products get a flat forecast.
    """
    quantity = col("quantity")
    offset = col("offset")
    packs = col("packs")
    months_from_start = (
        (year("order_date") - first_month.year) * 12
        + F.month("order_date")
        - first_month.month
    )
    monthly_df = (
        source.survivors("sales_orders")
        .where(
            (quantity > 0)
            & ~has_status("RETURN", "CANCELLED")
            & months_from_start.between(-24, months - 1)
        )
        .groupBy("product_id", months_from_start.alias("offset"))
        .agg(
            F.sum(quantity).alias("packs"),
            F.sum(quantity.cast("double") * quantity).alias("noise"),
        )
    )
    is_history = offset < 0
    product_stats_df = monthly_df.groupBy("product_id").agg(
        sum_where(offset < -12, packs).alias("older"),
        sum_where(offset.between(-12, -1), packs).alias("recent"),
        sum_where(is_history, "noise").alias("noise"),
        sum_where(is_history, packs * cos(_seasonal_angle(offset))).alias("cosine"),
        sum_where(is_history, packs * sin(_seasonal_angle(offset))).alias("sine"),
        array(*[sum_where(offset == month, packs) for month in range(months)]).alias(
            "actuals"
        ),
    )
    older_packs = col("older")
    recent_packs = col("recent")
    noise_variance = col("noise")
    total_packs = (older_packs + recent_packs).cast("double")
    yoy_change = (recent_packs - older_packs).cast("double")
    eligible_df = product_stats_df.where(total_packs > 0).join(
        source.read("products").select("product_id").distinct(), "product_id"
    )

    shrunk_change = yoy_change * greatest(
        coalesce_zero(1 - try_divide(noise_variance, yoy_change**2)), lit(0.0)
    )
    # Cap the level at last year's mean so that an outlier order from two years ago cannot inflate the forecast.
    level = least((total_packs + shrunk_change) / 24, recent_packs / 12)
    prior_variance = TYPICAL_SEASONAL_SWING**2 / 2
    seasonal_weight = prior_variance / (
        prior_variance + 2 * noise_variance / total_packs**2
    )
    seasonality = (
        2
        * (
            col("cosine") * cos(_seasonal_angle(offset))
            + col("sine") * sin(_seasonal_angle(offset))
        )
        / total_packs
    )
    return eligible_df.select(
        "*", posexplode("actuals").alias("offset", "actual_packs")
    ).select(
        "product_id",
        add_months(lit(first_month.replace(day=1)), offset).alias("month_start"),
        "actual_packs",
        (recent_packs / 12).alias("baseline_packs"),
        F.round(
            greatest(level * (1 + seasonal_weight * seasonality), lit(0.0)), 6
        ).alias("forecast_packs"),
    )


def _seasonal_angle(month_offset: Column) -> Column:
    return month_offset * (2 * math.pi / 12)
