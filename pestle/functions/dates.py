"""Calendar keys and attributes, computed directly from the date so facts never need to join the date dimension."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    exists,
    expr,
    floor,
    lit,
    month,
    quarter,
    to_date,
    trunc,
    upper,
    weekday,
    when,
    year,
)

from pestle.functions.sql import literal
from pestle.functions.unknown import UNKNOWN_KEY, UNKNOWN_TEXT

CALENDAR_START = date(2015, 1, 1)
CALENDAR_YEARS_AHEAD = 10
UNKNOWN_DATE = date(1900, 1, 1)
FISCAL_START_MONTH = 4

# Builds a filter predicate from a date column, in which null represents the unknown date.
DayFilter = Callable[[Column], Column]


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return expr(literal(timestamp))


def calendar_end(today: date) -> date:
    """Return the calendar's end date, ten years after ``today``."""
    day = today - timedelta(days=1) if (today.month, today.day) == (2, 29) else today
    return day.replace(year=day.year + CALENDAR_YEARS_AHEAD)


def calendar_day(
    timestamp: Column | str, today: date, start_date: date = CALENDAR_START
) -> Column:
    """Convert a date or timestamp to a date, returning null if it is outside the calendar range."""
    day = to_date(timestamp)
    return when(day.between(start_date, calendar_end(today)), day)


def _shift_to_fiscal_date(day: Column) -> Column:
    return add_months(day, 1 - FISCAL_START_MONTH)


def _week_of_period(period: str, day: Column) -> Column:
    """Return the non-ISO week number: weeks start on Monday and week 1 contains the period's first day."""
    period_start = trunc(day, period)
    return (floor((datediff(day, period_start) + weekday(period_start)) / 7) + 1).cast(
        "int"
    )


_NUMERIC_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": lambda day: year(day) * 10000 + month(day) * 100 + dayofmonth(day),
    "month_key": lambda day: year(day) * 100 + month(day),
    "day_of_year": dayofyear,
    "day_of_month": dayofmonth,
    "day_of_week": lambda day: weekday(day) + 1,
    "week_of_year": lambda day: _week_of_period("year", day),
    "week_of_month": lambda day: _week_of_period("month", day),
    "month_num": month,
    "quarter_num": quarter,
    "year_num": year,
    "fiscal_year": lambda day: year(_shift_to_fiscal_date(day)),
    "fiscal_quarter": lambda day: quarter(_shift_to_fiscal_date(day)),
    "fiscal_month": lambda day: month(_shift_to_fiscal_date(day)),
}
_LABEL_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "weekday_name": lambda day: date_format(day, "EEEE"),
    "weekday_name_short": lambda day: upper(date_format(day, "EEE")),
    "month_name": lambda day: date_format(day, "MMMM"),
    "month_name_short": lambda day: upper(date_format(day, "MMM")),
    "year_month": lambda day: date_format(day, "yyyy-MM"),
    "mm_yyyy": lambda day: date_format(day, "MM-yyyy"),
    "month_year": lambda day: upper(date_format(day, "MMM-yyyy")),
}
_DATE_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "calendar_date": lambda day: day,
    "month_start": lambda day: trunc(day, "month"),
}
CALENDAR_ATTRIBUTES = (*_NUMERIC_ATTRIBUTES, *_LABEL_ATTRIBUTES, *_DATE_ATTRIBUTES)


def calendar_attribute(name: str, day: Column) -> Column:
    """Compute one of ``CALENDAR_ATTRIBUTES``. A null date maps to the unknown member: -1, 'N/A' or 1900-01-01."""
    for attributes, unknown_value in (
        (_NUMERIC_ATTRIBUTES, UNKNOWN_KEY),
        (_LABEL_ATTRIBUTES, UNKNOWN_TEXT),
        (_DATE_ATTRIBUTES, UNKNOWN_DATE),
    ):
        if name in attributes:
            return coalesce(attributes[name](day), lit(unknown_value)).alias(name)
    raise ValueError(f"the calendar has no attribute {name!r}")


def period_matches_day_filter(period_col: str, day_filter: DayFilter) -> Column:
    """Check whether any day in a ``date_key``, ``month_key`` or ``year_num`` period matches the filter.

    This rewrites an arbitrary date filter as a predicate on the partition column, enabling partition pruning.
    """
    start_date_args, interval_unit = {
        "date_key": (
            "date_key DIV 10000, date_key DIV 100 % 100, date_key % 100",
            "DAY",
        ),
        "month_key": ("month_key DIV 100, month_key % 100, 1", "MONTH"),
        "year_num": ("year_num, 1, 1", "YEAR"),
    }[period_col]
    days_sql = f"sequence(make_date({start_date_args}), date_sub(make_date({start_date_args}) + INTERVAL 1 {interval_unit}, 1))"
    return exists(
        expr(f"IF({period_col} = {UNKNOWN_KEY}, array(date(NULL)), {days_sql})"),
        lambda day: day_filter(day),
    )
