"""Data quality flags. Suspect rows are flagged rather than dropped, and flags are never null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim

from pestle.functions.amounts import discounted_cents, abs_as_long
from pestle.functions.text import is_one_of

MIN_VALID_DATE = date(2020, 1, 1)
QUANTITY_OUTLIER_THRESHOLD = 100_000


def is_amount_consistent(
    quantity: Column,
    price: Column,
    percent: Column,
    amount: Column,
    tolerance_cents: int = 1,
) -> Column:
    """Check whether the amount matches the discounted gross, rounded to cents; false if a required input is null."""
    error_cents = amount * 100 - discounted_cents(quantity, price, percent)
    return coalesce(F.abs(error_cents) <= tolerance_cents, lit(False))


def is_out_of_range(
    day: Column, today: date, min_date: date = MIN_VALID_DATE
) -> Column:
    """Check whether the date is null, before ``min_date`` or in the future."""
    return coalesce(~day.between(min_date, today), lit(True))


def is_outlier(quantity: Column, limit: int = QUANTITY_OUTLIER_THRESHOLD) -> Column:
    """Check whether the absolute quantity exceeds the limit."""
    return coalesce(abs_as_long(quantity) > limit, lit(False))


def is_logical_error(seriousness: Column, outcome: Column) -> Column:
    """Check whether a safety report combines critical seriousness with a recovered or recovering outcome."""
    return is_one_of(trim(seriousness), "Critical") & is_one_of(
        trim(outcome), "Recovered", "Recovering"
    )
