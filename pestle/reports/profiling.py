"""Data profiling of the operational tables, used to decide what needs cleaning and in which source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    left,
    length,
    lit,
    replace,
    right,
    rtrim,
    to_date,
    when,
)

from pestle.functions import flags
from pestle.functions.amounts import (
    MONEY_TOTAL_TYPE,
    discounted_cents,
    safe_divide,
    sum_where,
)
from pestle.functions.dates import calendar_attribute
from pestle.functions.text import normalize_upper
from pestle.functions.unknown import UNKNOWN_TEXT
from pestle.operators.joins import union_by_name
from pestle.sources.readers import Source
from pestle.sources.schemas import SOURCE_TABLES

# Free-text columns whose values become dimension members, so every spelling variant creates a separate member.
MEMBER_COLUMNS = {
    "products": ["brand_name", "manufacturer"],
    "customers": ["chain_name", "region", "city"],
    "doctors": ["specialty", "lpu_name", "region", "city"],
    "employees": ["territory"],
    "warehouses": ["region", "city"],
}

# Identifiers that are stored as strings but should parse as integers.
NUMERIC_ID_COLUMNS = ("barcode", "edrpou", "tax_id")


def table_sizes(source: Source, since: date) -> DataFrame:
    """Return each table's row count, the number of rows created on or after ``since``, and its maximum ``row_id``."""
    return union_by_name(
        source.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("total_rows"),
            count_if(to_date("created_at") >= since).alias("new_rows"),
            F.max("row_id").alias("max_row_id"),
        )
        for table in SOURCE_TABLES
    )


def missing_values(source: Source) -> DataFrame:
    """Count nulls in every column, and non-numeric values in the numeric identifier columns."""

    def profile_table(table: str) -> DataFrame:
        df = source.read(table)
        count_exprs = []
        for name in df.columns:
            numeric_count = (
                f"count(try_cast({name} AS bigint))"
                if name in NUMERIC_ID_COLUMNS
                else "NULL"
            )
            non_null_count = f"count({name})"
            count_exprs.append(
                f"struct('{table}', '{name}', count(*), count(*) - {non_null_count}, {non_null_count} - {numeric_count})"
            )
        return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
            inline("counts")
        )

    output_cols = [
        "table_name",
        "column_name",
        "total_rows",
        "null_rows",
        "not_numeric_rows",
    ]
    return union_by_name(
        profile_table(table).toDF(*output_cols) for table in SOURCE_TABLES
    )


def spellings(source: Source) -> DataFrame:
    """Profile ``MEMBER_COLUMNS``: blank, padded and placeholder rows, and distinct raw versus normalized values."""
    unpivoted_df = union_by_name(
        source.read(table)
        .withColumn("table_name", lit(table))
        .unpivot("table_name", columns, "column_name", "text")
        for table, columns in MEMBER_COLUMNS.items()
    )
    text, row_count = col("text"), col("count")
    normalized = normalize_upper(replace(text, lit("\t"), lit(" ")))
    is_padded = left(text, lit(1)).isin(" ", "\t") | right(text, lit(1)).isin(" ", "\t")
    return (
        unpivoted_df.where(text.isNotNull())
        .groupBy("table_name", "column_name", "text")
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            sum_where(normalized.isNull(), row_count).alias("blank_rows"),
            sum_where(normalized.isNotNull() & is_padded, row_count).alias(
                "padded_rows"
            ),
            sum_where(normalized == UNKNOWN_TEXT, row_count).alias("placeholder_rows"),
            count("*").alias("spelling_cnt"),
            count_distinct(normalized).alias("value_cnt"),
            F.max(length(rtrim(text))).alias("max_length"),
        )
    )


def amount_discrepancies(source: Source) -> DataFrame:
    """Return order lines whose amount does not match quantity, price and discount, with the difference and ratio."""
    pricing_cols = list(map(col, ["quantity", "unit_price", "discount_pct"]))
    amount = col("line_amount")
    expected = (discounted_cents(*pricing_cols) / 100).cast(MONEY_TOTAL_TYPE)
    return (
        source.survivors("sales_orders")
        .where(
            amount.isNotNull()
            & expected.isNotNull()
            & ~flags.is_amount_consistent(*pricing_cols, amount)
        )
        .select(
            "order_line_id",
            "line_amount",
            expected.alias("expected_amount"),
            (amount - expected).alias("difference"),
            safe_divide(amount, expected).alias("factor"),
        )
    )


def order_timing(source: Source, today: date) -> DataFrame:
    """Summarize delivery lead times and date anomalies by the fiscal quarter and weekday of the order.

    A line counts as entered late if it was created more than a month after its order date. Lines whose order
    date is missing or implausible are counted under the unknown period.
    """
    order_date = col("order_date")
    lead_days = datediff("delivery_date", order_date)
    valid_date = when(~flags.is_out_of_range(order_date, today), order_date)
    return (
        source.survivors("sales_orders")
        .groupBy(
            *[
                calendar_attribute(name, valid_date)
                for name in ("fiscal_year", "fiscal_quarter", "weekday_name")
            ]
        )
        .agg(
            count("*").alias("line_cnt"),
            count_if(order_date.isNull()).alias("missing_date_cnt"),
            count_if(order_date.isNotNull() & valid_date.isNull()).alias(
                "implausible_date_cnt"
            ),
            count(lead_days).alias("delivered_cnt"),
            avg(when(lead_days >= 0, lead_days)).alias("avg_lead_days"),
            count_if(lead_days < 0).alias("delivered_before_order_cnt"),
            count_if(to_date("created_at") > add_months(order_date, 1)).alias(
                "entered_late_cnt"
            ),
        )
    )
