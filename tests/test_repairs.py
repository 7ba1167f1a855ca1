"""Tests for code table and calendar extension, source drift and mart restatements, with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pestle import cli
from pestle.jobs import repair
from pestle.jobs.bronze import AuditMetadata, copy_to_bronze
from pestle.jobs.silver import load_silver
from pestle.jobs.static import add_codes, extend_calendar, refresh_static_table
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.operators.differences import (
    find_changed_partitions,
    drifted_rows,
    compute_partition_digests,
    diff_totals,
)
from pestle.plans.dictionaries import CURRENCY, MAX_CODES
from pestle.plans.facts import FCT_INVENTORY_MOVEMENT, FCT_SALES
from pestle.runtime import create_local_df
from tests.support import (
    ALL_DIMENSION_NAMES,
    DEFAULT_TIMESTAMP,
    MemorySource,
    list_data_files,
    count_shuffled_rows,
    collect_sorted_tuples,
)

FIRST = LoadContext("first", datetime(2026, 8, 14))
SECOND = LoadContext("second", datetime(2026, 8, 15))
SALES_ONLY_OPTIONS = dict(only=["fct_sales"], without=ALL_DIMENSION_NAMES)


def test_added_code_gets_next_key_and_survives_reseeding(spark, warehouse):
    add_codes(
        "dim_currency",
        [("PLN", "zł"), ("USD", "dollar"), ("PLN", "again")],
        warehouse,
        FIRST,
    )
    files_before = list_data_files(warehouse.root)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    refresh_static_table("dim_currency", reopened_warehouse, SECOND)
    add_codes("dim_currency", [("PLN", "zł")], reopened_warehouse, SECOND)
    assert list_data_files(warehouse.root) == files_before
    stored_rows = collect_sorted_tuples(
        reopened_warehouse.silver.static["dim_currency"].read(),
        "currency_key",
        "code",
        "name",
        "load_id",
    )
    assert stored_rows[2:] == [
        (2, "USD", "usd", "seed"),
        (3, "EUR", "eur", "seed"),
        (4, "PLN", "zł", "first"),
    ]


@pytest.mark.parametrize(
    "entries",
    [
        [("PLN",)],
        [(None, "none")],
        [("N/A", "unknown")],
        [(str(n), "many") for n in range(MAX_CODES)],
    ],
)
def test_invalid_code_table_entries_are_rejected(entries):
    with pytest.raises(ValueError, match="dim_currency"):
        CURRENCY.with_entries(entries)


def test_add_code_repairs_affected_fact_rows_and_reports_count(
    spark, warehouse, tmp_path
):
    order_lines = [
        {"order_line_id": status, "status": status}
        for status in ("HELD", " HELD", "held", "NEW")
    ]
    copy_to_bronze(
        MemorySource(spark, sales_orders=order_lines),
        warehouse,
        AuditMetadata(FIRST),
        only="sales_orders",
    )
    load_silver(warehouse.bronze, warehouse, FIRST, **SALES_ONLY_OPTIONS)
    entry = ["HELD", "On hold", "false", "false", "true"]
    report_path = str(tmp_path / "report")
    cli_options = [
        "--warehouse",
        warehouse.root,
        "--csv",
        report_path,
        "--without",
        *ALL_DIMENSION_NAMES,
    ]
    cli.main(["add-code", "dim_order_status", *entry, *cli_options])
    report_rows = collect_sorted_tuples(
        spark.read.csv(report_path, header=True),
        "object_name",
        "row_cnt",
        "repaired_cnt",
    )
    assert report_rows == [("fct_sales", "4", "2")]
    statuses_df = warehouse.silver.select(
        FCT_SALES, "status_key", name="status.name", off="status.is_cancelled"
    )
    assert collect_sorted_tuples(statuses_df) == [
        (-1, "N/A", False),
        (1, "Нове", False),
        (7, "On hold", True),
        (7, "On hold", True),
    ]


def test_added_movement_type_determines_quantity_sign(spark, warehouse):
    add_codes("dim_movement_type", [("LOSS", "Втрата", "OUT", -1)], warehouse, FIRST)
    source = MemorySource(
        spark,
        inventory_movements=[
            {"movement_id": "M", "movement_type": "Втрата", "quantity": 3}
        ],
    )
    load_silver(
        source,
        warehouse,
        FIRST,
        only=["ref_movement_type", "fct_inventory_movement"],
        without=ALL_DIMENSION_NAMES,
    )
    movements_df = warehouse.silver.select(
        FCT_INVENTORY_MOVEMENT, "quantity_signed", code="movement_type.canonical.code"
    )
    assert collect_sorted_tuples(movements_df) == [(Decimal(-3), "LOSS")]


def test_calendar_extends_in_both_directions_and_facts_use_backfilled_dates(
    spark, warehouse
):
    extend_calendar(warehouse, FIRST)
    extend_calendar(warehouse, FIRST, date(2014, 12, 30))
    refresh_static_table("dim_date", warehouse, SECOND)
    date_keys = [
        key for (key,) in collect_sorted_tuples(warehouse.silver.calendar(), "date_key")
    ]
    assert (
        date_keys[:4] == [-1, 20141230, 20141231, 20150101]
        and date_keys[-1] == 20360815
    )
    assert (
        len(date_keys)
        == len(set(date_keys))
        == (date(2036, 8, 15) - date(2014, 12, 30)).days + 2
    )

    order_dates = [date(2014, 12, 29), date(2014, 12, 30)]
    order_lines = [
        {"order_line_id": str(day), "order_date": day, "delivery_date": day}
        for day in order_dates
    ]
    reopened_warehouse = Warehouse(spark, warehouse.root)
    load_silver(
        MemorySource(spark, sales_orders=order_lines),
        reopened_warehouse,
        SECOND,
        **SALES_ONLY_OPTIONS,
    )
    stored_rows = collect_sorted_tuples(
        reopened_warehouse.silver.rows(FCT_SALES),
        "date_key",
        "delivery_date_key",
        "month_key",
    )
    assert stored_rows == [(-1, -1, -1), (20141230, 20141230, 201412)]
    with pytest.raises(ValueError, match="unknown day"):
        extend_calendar(warehouse, SECOND, date(1900, 1, 1))


def test_drift_is_detected_without_writing_and_repaired_by_reload(
    spark, warehouse, monkeypatch
):
    def make_order_line(row_id, order_line_id, month, **overrides):
        return {
            "row_id": row_id,
            "order_line_id": order_line_id,
            "order_date": date(2026, month, 1),
        } | overrides

    unchanged_line = make_order_line(1, "same", 1)
    deleted_line = make_order_line(2, "gone", 2, updated_at=FIRST.time)
    load_silver(
        MemorySource(
            spark,
            sales_orders=[
                unchanged_line,
                deleted_line,
                make_order_line(3, "edited", 1),
            ],
        ),
        warehouse,
        FIRST,
        **SALES_ONLY_OPTIONS,
    )
    source = MemorySource(
        spark,
        sales_orders=[
            unchanged_line,
            make_order_line(3, "edited", 1, quantity=0),
            make_order_line(4, "late", 1),
        ],
    )
    repair_args = (FCT_SALES, source, warehouse, SECOND, (), ALL_DIMENSION_NAMES)
    files_before = list_data_files(warehouse.root)
    drift_columns = "order_line_id", "drift", "stored.quantity", "source.quantity"
    expected = [
        ("edited", "stale", None, 0),
        ("gone", "deleted", None, None),
        ("late", "missing", None, None),
    ]
    assert (
        collect_sorted_tuples(repair.fact_drift(*repair_args), *drift_columns)
        == expected
    )
    assert list_data_files(warehouse.root) == files_before
    with monkeypatch.context() as patch, pytest.raises(
        repair.UnrepairedDriftError, match="3 rows"
    ):
        patch.setattr(repair, "replace_fact", lambda *_: None)
        repair.repair_fact(*repair_args)

    assert (
        collect_sorted_tuples(repair.repair_fact(*repair_args), *drift_columns)
        == expected
    )
    assert collect_sorted_tuples(warehouse.silver.rows(FCT_SALES), "order_line_id") == [
        ("edited",),
        ("late",),
        ("same",),
    ]
    assert warehouse.watermarks.get("fct_sales") == DEFAULT_TIMESTAMP


def test_repair_joins_only_partitions_with_changed_digests_and_builds_fact_once(
    spark, warehouse, monkeypatch
):
    def make_source(moved_to_day):
        day_by_line_id = {
            **{str(day): day for day in range(1, 9)},
            "moved": moved_to_day,
        }
        order_lines = [
            {"order_line_id": line_id, "order_date": date(2026, 1, day)}
            for line_id, day in day_by_line_id.items()
        ]
        return MemorySource(spark, sales_orders=order_lines)

    def spy_drifted_rows(stored_df, rebuilt_df, *args):
        joined_partitions.append(
            [
                sorted(
                    {date_key for (date_key,) in collect_sorted_tuples(df, "date_key")}
                )
                for df in (stored_df, rebuilt_df)
            ]
        )
        return drifted_rows(stored_df, rebuilt_df, *args)

    load_silver(make_source(2), warehouse, FIRST, **SALES_ONLY_OPTIONS)
    joined_partitions = []
    rebuild_calls = []
    original_rebuild = repair.rebuilt_fact
    monkeypatch.setattr(repair, "drifted_rows", spy_drifted_rows)
    monkeypatch.setattr(
        repair,
        "rebuilt_fact",
        lambda *args: rebuild_calls.append(1) or original_rebuild(*args),
    )
    drift_df = repair.repair_fact(
        FCT_SALES, make_source(5), warehouse, SECOND, without=ALL_DIMENSION_NAMES
    )
    assert collect_sorted_tuples(drift_df, "order_line_id", "drift") == [
        ("moved", "stale")
    ]
    assert (
        joined_partitions == [[[20260102, 20260105]] * 2, [[], []]]
        and len(rebuild_calls) == 1
    )
    assert collect_sorted_tuples(
        warehouse.log.read("second"), "object_name", "row_cnt"
    ) == [("fct_sales", 9)]


def test_digests_ignore_row_order_but_detect_changed_duplicates_and_column_shifts(
    spark,
):
    before_rows = [
        (1, "a", "b"),
        (1, None, "c"),
        (2, None, "x"),
        (3, "a", "a"),
        (3, "a", "a"),
        (4, "ab", ""),
        (5, "a", "a"),
    ]
    after_rows = [
        (1, None, "c"),
        (1, "a", "b"),
        (2, "x", None),
        (3, "b", "b"),
        (3, "b", "b"),
        (4, "a", "b"),
        (6, "a", "a"),
    ]
    snapshot_dfs = [
        create_local_df(spark, rows, "part int, a string, b string")
        for rows in (before_rows, after_rows)
    ]
    assert find_changed_partitions(
        *[compute_partition_digests(df, "part", ["a", "b"]) for df in snapshot_dfs]
    ) == [2, 3, 4, 5, 6]


def test_drift_join_is_null_safe_and_distinguishes_null_values_from_missing_rows(spark):
    stored_df, source_df = (
        create_local_df(spark, rows, "id string, version int, value int")
        for rows in (
            [("a", None, None), ("b", None, 1), ("c", 1, None)],
            [("a", None, None), ("b", None, None)],
        )
    )
    drift_df = drifted_rows(stored_df, source_df, ["id", "version"], ["value"])
    assert collect_sorted_tuples(drift_df, "id", "version", "drift") == [
        ("b", None, "stale"),
        ("c", 1, "deleted"),
    ]


def test_missing_group_is_restated_only_if_totals_were_nonzero(spark):
    before_df = create_local_df(
        spark,
        [("west", 5, 1), ("north", 0, None), (None, 2, 2)],
        "region string, a long, b long",
    )
    after_df = create_local_df(
        spark,
        [("east", 5, 0), ("west", 0, 1), (None, 2, 2)],
        "region string, a long, b long",
    )
    restated_df = diff_totals(before_df, after_df, ["region"], ["a", "b"])
    assert restated_df.columns == [
        "region",
        "a_before",
        "a_after",
        "b_before",
        "b_after",
    ]
    assert collect_sorted_tuples(restated_df) == [
        ("east", 0, 5, 0, 0),
        ("west", 5, 0, 1, 1),
    ]


@pytest.mark.parametrize("limit", ["10m", "512"])
def test_drift_joins_full_rows_only_when_hashes_differ(
    spark, set_broadcast_limit, limit
):
    set_broadcast_limit(limit)
    stored_df = spark.range(10_000).selectExpr("id", "id AS value")
    source_df = spark.range(1, 10_001).selectExpr(
        "id", "IF(id % 100 = 7, NULL, id) AS value"
    )
    drift_df = drifted_rows(stored_df, source_df, ["id"], ["value"])
    assert 0 < count_shuffled_rows(spark, drift_df.collect) < 1000
    stale_rows = [(row_id, "stale") for row_id in range(7, 10_000, 100)]
    assert collect_sorted_tuples(drift_df, "id", "drift") == [
        (0, "deleted"),
        *stale_rows,
        (10_000, "missing"),
    ]
