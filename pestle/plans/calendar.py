"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, when

from pestle.functions.dates import CALENDAR_START, calendar_attribute, calendar_end

CALENDAR_TABLE = "dim_date"
CALENDAR_COLUMNS = (
    "date_key",
    "calendar_date",
    "day_of_year",
    "day_of_month",
    "day_of_week",
    "weekday_name",
    "weekday_name_short",
    "week_of_year",
    "week_of_month",
    "month_num",
    "month_name",
    "month_name_short",
    "quarter_num",
    "year_num",
    "year_month",
    "mm_yyyy",
    "month_year",
    "fiscal_year",
    "fiscal_quarter",
    "fiscal_month",
)


def calendar(
    spark: SparkSession, today: date, start_date: date = CALENDAR_START
) -> DataFrame:
    """Build one row per day from ``start_date`` until ten years after ``today``, plus the unknown member."""
    offsets_df = spark.range(
        -1, (calendar_end(today) - start_date).days + 1, numPartitions=1
    )
    offset = col("id").cast("int")
    days_df = offsets_df.select(
        when(offset >= 0, date_add(lit(start_date), offset)).alias("day")
    )
    return days_df.select(
        *[calendar_attribute(name, col("day")) for name in CALENDAR_COLUMNS]
    )
