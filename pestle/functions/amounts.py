"""Money and quantity arithmetic. Values stay decimal and use HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,4)"
QUANTITY_TYPE = "decimal(18,3)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
QUANTITY_TOTAL_TYPE = "decimal(38,3)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0. The zero is a tinyint to avoid widening the input type."""
    return coalesce(value, lit(0).cast("tinyint"))


def gross_amount(quantity: Column, price: Column) -> Column:
    """Return quantity times price, unrounded. A null price is treated as 0; a null quantity yields null."""
    return quantity * coalesce_zero(price)


def discount_amount(gross: Column, percent: Column) -> Column:
    """Return the unrounded discount on a gross amount. A null percentage is treated as 0."""
    return gross * coalesce_zero(percent) * lit(Decimal("0.01"))


def discounted_cents(quantity: Column, price: Column, percent: Column) -> Column:
    """Return the expected line amount after discount in whole cents, or null if quantity or price is null."""
    return F.round(quantity * price * (100 - coalesce_zero(percent)))


def abs_as_long(quantity: Column) -> Column:
    """Return the absolute value as a bigint, so the minimum 32-bit integer does not overflow."""
    return F.abs(quantity.cast("bigint"))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows that match the condition; other rows contribute 0."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimal_strict(value: Column, decimal_type: str) -> Column:
    """Cast to a narrower decimal type, failing the job on overflow regardless of the session's ANSI mode."""
    overflow_error = raise_error(
        concat(value.cast("string"), lit(f" does not fit {decimal_type}"))
    )
    return coalesce(
        value.try_cast(decimal_type), when(value.isNotNull(), overflow_error)
    )


def safe_divide_decimal(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide and apply :func:`cast_decimal_strict`; null only if the denominator is 0 or either operand is null.

    Spark reduces the scale to 6 when dividing 38-digit totals, so double rounding can leave the last digit off
    by one. Operands that fit in 24 digits are downcast first, which preserves a scale of at least 14.
    """
    precise_quotient = try_divide(
        numerator.try_cast("decimal(24,4)"), denominator.try_cast("decimal(24,4)")
    )
    quotients = precise_quotient, try_divide(
        numerator.cast(MONEY_TOTAL_TYPE), denominator.cast(MONEY_TOTAL_TYPE)
    )
    return coalesce(
        *[
            cast_decimal_strict(quotient, f"decimal({precision},{scale})")
            for quotient in quotients
        ]
    )
