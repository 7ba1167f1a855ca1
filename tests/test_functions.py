from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from pestle.functions import flags
from pestle.functions.amounts import discount_amount, gross_amount, safe_divide_decimal
from pestle.functions.dates import calendar_attribute, calendar_day, calendar_end
from pestle.functions.sql import literal
from pestle.functions.text import clean_text, full_name, map_codes, match_key
from pestle.load import LoadContext
from pestle.runtime import create_local_df

TODAY = date(2026, 8, 14)


def evaluate_expression(spark, schema, records, build_expression):
    df = create_local_df(spark, records, schema)
    return [
        value
        for (value,) in df.select(build_expression(*map(col, df.columns))).collect()
    ]


def test_clean_text_trims_only_spaces(spark):
    texts = [(" a ",), ("\ta",), ("  ",), ("",), (None,)]
    assert evaluate_expression(spark, "text string", texts, clean_text) == [
        "a",
        "\ta",
        None,
        None,
        None,
    ]


def test_missing_name_parts_keep_their_position(spark):
    schema = "a string, b string, c string"
    name_parts = [(" їжак", None, "x "), (None, "їжак", "x")]
    assert evaluate_expression(spark, schema, name_parts, match_key) == [
        "ЇЖАК||X",
        "|ЇЖАК|X",
    ]
    assert evaluate_expression(spark, schema, name_parts, full_name) == [
        "їжак  x",
        "їжак x",
    ]


def test_map_codes_returns_default_for_unmapped_codes(spark):
    codes = [("a",), ("A",), (None,)]
    assert evaluate_expression(
        spark, "code string", codes, lambda code: map_codes(code, {"a": 1, "b": 2}, 0)
    ) == [1, 0, 0]


def test_sql_literals_round_trip_through_parser(spark):
    texts = ["it's", "a\\b\\", "${env:HOME}", "a\nb", "%_\\%"]
    values = [*texts, -5, True, None, TODAY, datetime(2024, 3, 10, 2, 30, 0, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_line_amount_tolerance_and_discounts(spark):
    schema = (
        "quantity int, price decimal(18,4), percent decimal(5,2), amount decimal(18,4)"
    )
    unit_price = Decimal(100)
    discount_pct = Decimal(10)
    order_lines = [
        (3, unit_price, discount_pct, Decimal("270.01")),
        (3, unit_price, discount_pct, Decimal("270.0101")),
        (3, unit_price, discount_pct, None),
        (3, unit_price, None, Decimal(300)),
        (3, None, discount_pct, Decimal(0)),
        (None, unit_price, discount_pct, Decimal(0)),
    ]
    assert evaluate_expression(
        spark, schema, order_lines, flags.is_amount_consistent
    ) == [True, False, False, True, False, False]
    discounts = evaluate_expression(
        spark,
        schema,
        order_lines,
        lambda qty, price, pct, _: discount_amount(gross_amount(qty, price), pct),
    )
    assert discounts == [30, 30, 30, 0, 0, None]


def test_outlier_threshold_is_exclusive(spark):
    quantities = [(100_000,), (100_001,), (-100_001,), (-(2**31),), (None,)]
    assert evaluate_expression(spark, "quantity int", quantities, flags.is_outlier) == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_date_in_calendar_can_be_flagged_out_of_range(spark):
    days = [
        (date(2014, 12, 31),),
        (date(2019, 6, 15),),
        (date(2020, 1, 1),),
        (TODAY + timedelta(1),),
        (None,),
    ]
    date_keys = evaluate_expression(
        spark,
        "day date",
        days,
        lambda day: calendar_attribute("date_key", calendar_day(day, TODAY)),
    )
    assert date_keys == [-1, 20190615, 20200101, 20260815, -1]
    out_of_range_flags = evaluate_expression(
        spark, "day date", days, lambda day: flags.is_out_of_range(day, TODAY)
    )
    assert out_of_range_flags == [True, True, False, True, True]


@pytest.mark.parametrize(
    ("attribute", "expected"),
    [("week_of_year", [1, 13, 14, 53]), ("fiscal_year", [2020, 2023, 2024, 2024])],
)
def test_week_of_year_and_fiscal_year(spark, attribute, expected):
    days = [
        (date(2021, 1, 1),),
        (date(2024, 3, 31),),
        (date(2024, 4, 1),),
        (date(2024, 12, 31),),
    ]
    assert (
        evaluate_expression(
            spark, "day date", days, lambda day: calendar_attribute(attribute, day)
        )
        == expected
    )


def test_calendar_end_handles_leap_day():
    assert calendar_end(date(2028, 2, 29)) == date(2038, 2, 28)


def test_safe_divide_decimal_avoids_double_rounding(spark):
    pairs = [(Decimal(499_999), 10**10), (Decimal(-1), 20_000), (Decimal(1), 0)]
    ratios = evaluate_expression(
        spark,
        "top decimal(38,4), bottom bigint",
        pairs,
        lambda *pair: safe_divide_decimal(*pair, 38, 4),
    )
    assert ratios == [0, Decimal("-0.0001"), None]


def test_load_time_is_normalized_to_utc():
    assert LoadContext(
        "x", datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ).time == datetime(2025, 12, 31, 23)
