"""Compare sketch estimates with exact results, and evaluate the forecast on holdout months."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest

from pestle.plans.silver import OnDemandSilver
from pestle.queries import business
from pestle.queries.statements import SHARED_DEFINITIONS
from pestle.reports import reach
from pestle.reports.models import forecast_demand
from tests.support import MemorySource, assert_same_rows, run_sql, collect_sorted_tuples


def run_exact_query(data_dir, query):
    return run_sql(data_dir, SHARED_DEFINITIONS.read_text(encoding="utf-8") + query)[1]


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root, odd_folder):
    return odd_folder if request.param == "odd" else str(data_root / request.param)


def test_approx_doctor_reach_is_close_to_exact_count(spark, folder):
    counts_sql = """SELECT product_id, period, count(*), count(DISTINCT doctor_key)
        FROM (SELECT *, unnest([year_month, year_num::VARCHAR, 'ALL']) AS period FROM visits)
        JOIN people USING (doctor_id) WHERE day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
    exact_rows = sorted(run_exact_query(folder, counts_sql))
    estimates = collect_sorted_tuples(business.approx_doctor_reach(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert all(
        abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_reach_counts_doctor_once_across_months(spark):
    doctors = [
        {"doctor_id": "A", "last_name": "Їжак"},
        {"doctor_id": "A2", "last_name": "ЇЖАК"},
        {"doctor_id": "B"},
    ]
    visits = [
        {
            "visit_id": str(month),
            "product_id": "P",
            "doctor_id": doctor_id,
            "visit_date": datetime(2026, month, 9),
        }
        for month, doctor_id in enumerate(["A", "A2", "stranger", "B"], start=1)
    ]
    source = MemorySource(spark, doctors=doctors, doctor_visits=visits)
    sketches_df = reach.build_monthly_sketches(
        OnDemandSilver(source, date(2026, 8, 14))
    )
    assert collect_sorted_tuples(
        reach.estimate_reach_between(sketches_df, date(2026, 1, 1), date(2026, 3, 1))
    ) == [("P", 2, 1)]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sizes_sql = """SELECT warehouse_id, list_sort(list(abs(quantity::BIGINT)))
        FROM movements WHERE quantity IS NOT NULL GROUP BY ALL"""
    sizes_by_warehouse = dict(run_exact_query(folder, sizes_sql))
    summary = business.approx_quantity_quantiles(spark, folder).collect()
    assert len(summary) == len(sizes_by_warehouse)
    for row in summary:
        sizes = sizes_by_warehouse[row.warehouse_id]
        assert (row.movement_cnt, row.max_size) == (len(sizes), sizes[-1])
        assert row.outlier_cnt == sum(size > 100_000 for size in sizes)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(sizes, estimate) + 1
            max_rank = bisect_right(sizes, estimate)
            tolerance = 0.001 * len(sizes) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sizes)
                <= max_rank + tolerance
            )


def test_forecast_reports_exact_actuals_and_baselines(spark, folder):
    packs_sql = """, sold AS (
            SELECT * FROM lines SEMI JOIN products USING (product_id)
            WHERE quantity > 0 AND coalesce(rtrim(status, ' '), '') NOT IN ('RETURN', 'CANCELLED'))
        SELECT product_id, month_start, coalesce(sum(quantity), 0), baseline
        FROM (SELECT product_id, coalesce(sum(quantity) FILTER (year_num = 2025), 0) / 12 AS baseline,
                     unnest([make_date(2026, month, 1) FOR month IN range(1, 8)]) AS month_start
              FROM sold WHERE year_num IN (2024, 2025) GROUP BY product_id)
        LEFT JOIN sold USING (product_id, month_start) GROUP BY ALL"""
    forecast_rows = business.sales_forecast(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in forecast_rows], run_exact_query(folder, packs_sql)
    )
    assert all(
        math.isfinite(row.forecast_packs) and row.forecast_packs >= 0
        for row in forecast_rows
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_holdout_error_is_at_most_10_percent_above_baseline(
    spark, data_root, scale
):
    forecast_df = business.sales_forecast(spark, str(data_root / scale))
    error_exprs = [
        f"sum(abs({name}_packs - actual_packs))" for name in ("forecast", "baseline")
    ]
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error <= 1.1 * baseline_error


def test_old_outlier_order_does_not_inflate_forecast(spark):
    order_lines = [
        {
            "order_line_id": str(year),
            "product_id": "P",
            "order_date": date(year, 1, 5),
            "quantity": quantity,
        }
        for year, quantity in ((2024, 2_000_000_000), (2025, 120))
    ]
    source = MemorySource(
        spark, sales_orders=order_lines, products=[{"product_id": "P"}]
    )
    assert forecast_demand(
        source, date(2026, 1, 1), 1
    ).first().forecast_packs == pytest.approx(10, rel=0.1)


def test_forecast_learns_seasonality_without_holdout_leakage(spark):
    def seasonal_packs(month):
        return round(20 + 10 * math.cos((month - 3) * math.pi / 6))

    def run_forecast(holdout_multiplier):
        order_lines = [
            {
                "order_line_id": f"{year}-{month}-{day}",
                "product_id": "P",
                "order_date": date(year, month, day),
                "quantity": seasonal_packs(month)
                * (holdout_multiplier if year == 2026 else 1),
            }
            for year in (2024, 2025, 2026)
            for month in range(1, 13)
            for day in range(1, 26)
        ]
        source = MemorySource(
            spark, sales_orders=order_lines, products=[{"product_id": "P"}]
        )
        return collect_sorted_tuples(
            forecast_demand(source, date(2026, 1, 1), 12),
            "month_start",
            "forecast_packs",
        )

    predictions = run_forecast(1)
    assert [value for _, value in predictions] == pytest.approx(
        [25 * seasonal_packs(month) for month in range(1, 13)], rel=0.1
    )
    assert run_forecast(50) == predictions
