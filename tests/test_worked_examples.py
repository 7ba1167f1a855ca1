"""Test reports against a small synthetic dataset with manually calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pestle.functions.amounts import safe_divide_decimal
from pestle.plans.gold import OnDemandGold
from pestle.plans.measures import evaluate_measures
from pestle.plans.silver import OnDemandSilver
from pestle.queries import facts
from pestle.reports import monitoring, overview, profiling, promotion, stock
from pestle.runtime import create_local_df
from tests.support import MemorySource, collect_sorted_tuples, write_tables

TODAY, MAY = date(2026, 8, 14), date(2026, 5, 4)
MAY_NOON = datetime(2026, 5, 4, 12)


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


EXTREME_AMOUNT_ORDERS = make_records(
    "order_line_id order_date quantity unit_price discount_pct line_amount",
    ("huge", MAY, 2_000_000_000, Decimal(60_000), Decimal(10), Decimal(1)),
    ("small", MAY, 1, Decimal(5), Decimal(50), Decimal(5)),
)


@pytest.fixture(scope="module")
def source(spark):
    return MemorySource(
        spark,
        products=make_records(
            "product_id brand_name base_price_uah is_active barcode manufacturer",
            ("P", "Alpha", Decimal(3), True, "123", "Maker"),
            ("Q", "Beta", Decimal(7), None, "12x", " MAKER"),
        ),
        customers=make_records(
            "customer_id name region", ("C", "Corner shop", "North")
        ),
        warehouses=make_records(
            "warehouse_id owner_customer_id region", ("W", "C", "North ")
        ),
        employees=make_records(
            "employee_id full_name manager_id", ("E", "Rep", "M"), ("M", "Boss", None)
        ),
        doctors=make_records(
            "doctor_id last_name first_name region segment target_flag",
            ("D", "One", "Dee", "North", "A", True),
            ("U", "Two", "You", "North", "A", True),
        ),
        sales_orders=make_records(
            "order_line_id order_date customer_id product_id employee_id quantity line_amount currency status",
            ("1", MAY, "C", "P", "E", 2, Decimal(100), "UAH", "SHIPPED"),
            ("1", MAY, "C", "P", "E", 9, Decimal(900), "UAH", "SHIPPED"),
            ("2", MAY, "C", "P", "E", 1, Decimal(30), "UAH", "RETURN"),
            ("3", MAY, "gone", "Q", "E", 1, Decimal(20), "USD", "SHIPPED"),
        ),
        inventory_movements=make_records(
            "movement_id movement_date warehouse_id product_id movement_type quantity",
            ("1", datetime(2026, 4, 1), "W", "P", "IN", 50),
            ("2", datetime(2026, 4, 1), "W", "Q", "IN", 8),
            ("3", MAY_NOON, "W", "P", "Списання", 4),
            ("4", MAY_NOON, "W", "P", "IN", 100_001),
        ),
        doctor_visits=make_records(
            "visit_id visit_date doctor_id employee_id product_id duration_min samples_qty",
            ("1", MAY_NOON, "D", "E", "P", 10, 1),
            ("2", MAY_NOON, "D", "E", "P", 20, None),
            ("3", MAY_NOON, "D", "E", "P", 601, 5),
        ),
        prescriptions=make_records(
            "prescription_id prescription_date doctor_id product_id patients_count prescriptions_count",
            ("1", MAY, "D", "P", 4, 7),
        ),
        adverse_events=make_records(
            "ae_id case_version report_date product_id reporter_doctor_id region seriousness",
            ("A", 2, MAY, "P", "D", "North", "Critical"),
            ("A", 1, MAY, "P", "D", "North", "Non-serious"),
        ),
        rep_plans=make_records(
            "plan_date employee_id planned_amount",
            (MAY, "E", Decimal(400)),
            (MAY, "E", Decimal(50)),
            (TODAY, "E", Decimal(10)),
        ),
    )


def build_gold(source):
    return OnDemandGold(OnDemandSilver(source, TODAY))


def test_product_region_month_combines_all_five_subject_areas(source):
    (row,) = overview.product_region_month(source, date(2026, 5, 1), TODAY).collect()
    assert row[:4] == (date(2026, 5, 1), "P", "North", "Alpha")
    assert row[8:] == (1, 1, 2, 100, -4, 4, 3, 1, 6, 7, 4, 1, 1, Decimal("33.33"), 7)


def test_most_responsive_doctors_includes_rep_and_manager(source):
    columns = "doctor_name rep_name manager_name visits minutes_spent samples rx_total ae_serious rx_per_visit"
    top_doctors = collect_sorted_tuples(
        overview.most_responsive_doctors(source), *columns.split()
    )
    assert top_doctors == [("One Dee", "Rep", "Boss", 2, 30, 1, 7, 1, Decimal("3.5"))]


def test_stock_position_uses_latest_snapshot(source):
    position_df = stock.get_latest_position(
        stock.build_consignment_snapshots(source, TODAY)
    )
    assert collect_sorted_tuples(position_df) == [
        ("C", "P", "Corner shop", "Alpha", date(2026, 5, 31), 46, 138)
    ]


def test_samples_and_target_coverage(source):
    assert collect_sorted_tuples(promotion.samples_by_product(build_gold(source))) == [
        ("Alpha", 6, 3)
    ]
    assert collect_sorted_tuples(
        promotion.target_coverage(OnDemandSilver(source, TODAY), 2026)
    ) == [("North", "A", 2, 1, 3, 0.5)]


def test_unknown_member_counts_distinguish_null_and_unmatched_keys(source):
    summary = collect_sorted_tuples(
        monitoring.unknown_member_counts(OnDemandSilver(source, TODAY))
    )
    assert ("fct_sales", "customer_ref_key", 3, 0, 1) in summary
    assert ("fct_sales", "warehouse_ref_key", 3, 3, 0) in summary


def test_profiling_reports_table_sizes_missing_values_and_spelling_variants(source):
    assert ("sales_orders", 4, 0, 4) in collect_sorted_tuples(
        profiling.table_sizes(source, MAY)
    )
    assert ("products", "barcode", 2, 0, 1) in collect_sorted_tuples(
        profiling.missing_values(source)
    )
    assert ("products", "manufacturer", 0, 1, 0, 2, 1, 6) in collect_sorted_tuples(
        profiling.spellings(source)
    )


def test_subtotal_row_is_distinct_from_null_attribute_group(source):
    result_df = evaluate_measures(
        build_gold(source),
        ["sales_amount", "visit_cnt"],
        subtotals=["product_is_active"],
    )
    assert collect_sorted_tuples(result_df) == [
        (None, 0, 20, 0),
        (None, 1, 120, 3),
        (True, 0, 100, 3),
    ]


def test_order_timing_includes_lines_with_null_or_out_of_range_dates(spark):
    date_pairs = [
        (MAY, date(2026, 5, 7)),
        (None, MAY),
        (date(2001, 1, 1), None),
        (date(2099, 1, 1), MAY),
    ]
    order_lines = make_records(
        "order_line_id order_date delivery_date",
        *[(str(i), *pair) for i, pair in enumerate(date_pairs)],
    )
    assert collect_sorted_tuples(
        profiling.order_timing(MemorySource(spark, sales_orders=order_lines), TODAY)
    ) == [
        (-1, -1, "N/A", 3, 1, 2, 1, None, 1, 1),
        (2026, 1, "Monday", 1, 0, 0, 1, 3.0, 0, 0),
    ]


def test_large_line_amounts_are_calculated_without_overflow(spark):
    source = MemorySource(spark, sales_orders=EXTREME_AMOUNT_ORDERS)
    totals = evaluate_measures(
        build_gold(source), ["gross_amount", "discount_amount", "average_discount_pct"]
    ).first()
    assert tuple(totals) == (
        120_000_000_000_005,
        Decimal("12000000000002.5"),
        pytest.approx(10),
    )
    discrepancies = collect_sorted_tuples(
        profiling.amount_discrepancies(source), "order_line_id", "expected_amount"
    )
    assert discrepancies == [("huge", 108_000_000_000_000), ("small", Decimal("2.5"))]


def test_decimal_amounts_never_overflow_silently(spark, tmp_path):
    with pytest.raises(
        Exception, match=r"120000000000000.0000 does not fit decimal\(18,4\)"
    ):
        facts.fct_sales(
            spark, write_tables(tmp_path, sales_orders=EXTREME_AMOUNT_ORDERS)
        ).collect()
    totals_df = create_local_df(
        spark, [(Decimal(10**25), 4)], "amount decimal(38,4), visits bigint"
    )
    assert (
        totals_df.select(
            safe_divide_decimal(totals_df.amount, totals_df.visits, 38, 4)
        ).first()[0]
        == 25 * 10**23
    )
