"""Tests for incremental fact loads. Each test loads only the tables it needs."""

import re
from datetime import date, datetime, timedelta

import pytest

from pestle.jobs.control import INITIAL_WATERMARK, Watermarks
from pestle.jobs.silver import MissingDimensionError, load_silver, rebuilt_fact
from pestle.jobs.static import seed_static_tables
from pestle.jobs.warehouse import BY_DAY, BY_MONTH, Warehouse
from pestle.load import LoadContext
from pestle.operators.scd import EmptySnapshotError
from pestle.plans.facts import FCT_ADVERSE_EVENT, FCT_PRESCRIPTION, FCT_SALES
from pestle.reports.monitoring import load_history
from pestle.sources import table as tables
from pestle.sources.fact_table import FactTable
from pestle.sources.table import Table
from tests.support import (
    ALL_DIMENSION_NAMES,
    MemorySource,
    list_data_files,
    get_physical_plan,
    collect_sorted_tuples,
)

NOON = datetime(2026, 3, 1, 12)
ONE_SECOND = timedelta(seconds=1)
JANUARY = date(2026, 1, 15)
FEBRUARY = date(2026, 2, 15)


def make_prescription(row_id, prescription_id, updated_at, prescription_date=JANUARY):
    return {
        "row_id": row_id,
        "prescription_id": prescription_id,
        "updated_at": updated_at,
        "prescription_date": prescription_date,
    }


def load_prescriptions(warehouse, load_id, records, **options):
    source = MemorySource(warehouse.spark, prescriptions=records)
    options = {"only": ["fct_prescription"], "without": ALL_DIMENSION_NAMES} | options
    load_silver(
        source, warehouse, LoadContext(load_id, datetime(2026, 8, 14)), **options
    )
    return dict(
        collect_sorted_tuples(
            warehouse.silver.rows(FCT_PRESCRIPTION), "prescription_id", "load_id"
        )
    )


def test_loads_only_rows_strictly_after_watermark_unless_lookback_is_set(warehouse):
    load_prescriptions(warehouse, "first", [make_prescription(1, "a", NOON)])
    updated_at_by_id = {
        "a": NOON,
        "tie": NOON,
        "new": NOON + ONE_SECOND,
        "old": NOON - 5 * ONE_SECOND,
    }
    records = [
        make_prescription(row_id, *fields)
        for row_id, fields in enumerate(updated_at_by_id.items(), start=1)
    ]
    assert load_prescriptions(warehouse, "second", records) == {
        "a": "first",
        "new": "second",
    }
    with_lookback = load_prescriptions(
        warehouse, "third", records, lookback=2 * ONE_SECOND
    )
    assert with_lookback == {"a": "third", "tie": "third", "new": "third"}
    assert collect_sorted_tuples(
        warehouse.watermarks.read(), "watermark", "last_load_id"
    ) == [(NOON + ONE_SECOND, "second")]


def test_load_without_new_rows_is_logged_but_changes_nothing(warehouse):
    assert load_prescriptions(warehouse, "empty", []) == {}
    assert collect_sorted_tuples(
        warehouse.watermarks.read(), "watermark", "last_load_id"
    ) == [(INITIAL_WATERMARK, None)]
    load_prescriptions(warehouse, "first", [make_prescription(1, "a", NOON)])
    files_before = list_data_files(f"{warehouse.root}/silver")
    load_prescriptions(warehouse, "idle", [make_prescription(1, "a", NOON)])
    assert list_data_files(f"{warehouse.root}/silver") == files_before
    history_df = load_history(warehouse, load_id="idle", object_name="fct_prescription")
    assert collect_sorted_tuples(
        history_df, "status", "row_cnt", "watermark", "last_load_id"
    ) == [("Success", 1, NOON, "first")]


def test_update_moves_row_across_months_and_duplicate_only_flags_original(
    warehouse, no_broadcast
):
    load_prescriptions(
        warehouse,
        "first",
        [
            make_prescription(1, "moved", NOON, JANUARY),
            make_prescription(2, "copied", NOON, FEBRUARY),
        ],
    )
    updated_at = NOON + ONE_SECOND
    updates = [
        make_prescription(1, "moved", updated_at, FEBRUARY),
        make_prescription(2, "copied", NOON, FEBRUARY),
        make_prescription(3, "copied", updated_at, None),
    ]
    load_prescriptions(warehouse, "second", updates)
    fact_df = warehouse.silver.rows(FCT_PRESCRIPTION)
    stored_rows = collect_sorted_tuples(
        fact_df, "prescription_id", "row_key", "month_key", "is_src_duplicate"
    )
    assert stored_rows == [("copied", 2, 202602, True), ("moved", 1, 202602, False)]


def test_insert_rewrites_no_files_and_update_rewrites_only_its_partition(warehouse):
    records = [
        make_prescription(1, "a", NOON, JANUARY),
        make_prescription(2, "b", NOON, date(2026, 1, 16)),
    ]
    load_prescriptions(warehouse, "first", records)
    initial_files = list_data_files(f"{warehouse.root}/silver")
    records.append(make_prescription(3, "c", NOON + ONE_SECOND, JANUARY))
    load_prescriptions(warehouse, "second", records)
    files_after_insert = list_data_files(f"{warehouse.root}/silver")
    records[1] = make_prescription(2, "b", NOON + 2 * ONE_SECOND, date(2026, 1, 16))
    assert load_prescriptions(warehouse, "third", records) == {
        "a": "first",
        "b": "third",
        "c": "second",
    }
    assert initial_files < files_after_insert
    assert {
        path.parent.name
        for path in files_after_insert ^ list_data_files(f"{warehouse.root}/silver")
    } == {"date_key=20260116"}


def test_fact_keeps_existing_partitioning_and_compacts_repeated_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES", 2)
    load_prescriptions(
        Warehouse(spark, warehouse.root, BY_MONTH),
        "first",
        [make_prescription(1, "a", NOON)],
    )
    assert load_prescriptions(
        warehouse, "second", [make_prescription(2, "b", NOON + ONE_SECOND)]
    ) == {"a": "first", "b": "second"}
    assert [
        path.parent.name for path in list_data_files(f"{warehouse.root}/silver")
    ] == ["month_key=202601"]


def test_missing_dimension_fails_load_without_advancing_watermark(warehouse):
    load_prescriptions(warehouse, "first", [make_prescription(1, "a", NOON)])
    with pytest.raises(MissingDimensionError, match=r"needs \['ref_product'\]"):
        load_prescriptions(
            warehouse,
            "second",
            [make_prescription(2, "b", NOON + ONE_SECOND)],
            without=["ref_doctor", "ref_employee"],
        )
    assert collect_sorted_tuples(warehouse.log.read("second"), "status") == [
        ("Failed",)
    ]
    assert warehouse.watermarks.get("fct_prescription") == NOON
    assert warehouse.silver.rows(FCT_PRESCRIPTION).count() == 1


def test_empty_chain_snapshot_is_rejected_only_once_dimension_is_populated(
    spark, warehouse
):
    def load_chains(hour, chain_name):
        source = MemorySource(
            spark, customers=[{"customer_id": "C", "chain_name": chain_name}]
        )
        load_silver(
            source,
            warehouse,
            LoadContext("any", NOON.replace(hour=hour)),
            only=["dim_chain"],
        )
        return warehouse.silver.dimensions["dim_chain"].current().count()

    assert (load_chains(1, None), load_chains(2, "Chain")) == (1, 2)
    with pytest.raises(EmptySnapshotError):
        load_chains(3, None)


def test_full_load_drops_deleted_rows_and_can_rewind_watermark(warehouse):
    load_prescriptions(
        warehouse,
        "first",
        [make_prescription(1, "deleted", datetime(2030, 1, 1), FEBRUARY)],
    )
    assert load_prescriptions(
        warehouse, "full", [make_prescription(2, "hidden", NOON)], force_full=True
    ) == {"hidden": "full"}
    assert warehouse.watermarks.get("fct_prescription") == NOON


def test_retry_after_failure_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("disk unplugged")

    load_prescriptions(warehouse, "first", [make_prescription(1, "a", NOON)])
    records = [
        make_prescription(1, "a", NOON),
        make_prescription(2, "b", NOON + ONE_SECOND),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Watermarks, "save", raise_os_error)
        load_prescriptions(warehouse, "broken", records)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert reopened_warehouse.watermarks.get("fct_prescription") == NOON
    failure_log = collect_sorted_tuples(
        reopened_warehouse.log.read("broken"), "status", "row_cnt", "error_message"
    )
    assert failure_log == [("Failed", None, "OSError: disk unplugged")]
    assert load_prescriptions(reopened_warehouse, "retry", records) == {
        "a": "first",
        "b": "retry",
    }
    assert collect_sorted_tuples(reopened_warehouse.log.read("retry"), "row_cnt") == [
        (2,)
    ]


def test_failure_skips_downstream_dependency_levels(spark, warehouse, tmp_path):
    valid_table = Table(spark, str(tmp_path / "fine"))
    valid_table.overwrite(spark.range(3))

    def load_table(name):
        return {"dim_fine": valid_table, "fct_later": valid_table}[name]

    with pytest.raises(KeyError):
        warehouse.log.run(
            LoadContext("x"),
            "silver",
            {"dim_fine": 1, "dim_broken": 1, "fct_later": 2},
            load_table,
        )
    assert collect_sorted_tuples(warehouse.log.read(), "object_name", "status") == [
        ("dim_broken", "Failed"),
        ("dim_fine", "Success"),
    ]


def test_new_case_version_clears_latest_flag_on_previous_version(spark, warehouse):
    reports = [
        {
            "ae_id": "case",
            "case_version": 1,
            "report_date": JANUARY,
            "updated_at": NOON,
        },
        {
            "ae_id": "case",
            "case_version": 2,
            "report_date": FEBRUARY,
            "updated_at": NOON + ONE_SECOND,
        },
    ]
    for report_count in (1, 2):
        source = MemorySource(spark, adverse_events=reports[:report_count])
        load_silver(
            source,
            warehouse,
            LoadContext(f"load-{report_count}"),
            only=["fct_adverse_event"],
            without=ALL_DIMENSION_NAMES,
        )
    versions_df = warehouse.silver.rows(FCT_ADVERSE_EVENT)
    assert collect_sorted_tuples(versions_df, "case_version", "is_latest_version") == [
        (1, False),
        (2, True),
    ]


def test_customer_merge_leaves_facts_unchanged_and_late_arriving_customer_needs_full_load(
    spark, warehouse
):
    order_lines = [
        {"order_line_id": customer_id, "customer_id": customer_id}
        for customer_id in ("B", "C", "A")
    ]

    def load_sales(hour, edrpou_by_customer, **options):
        customers = [
            {"customer_id": customer_id, "edrpou": edrpou}
            for customer_id, edrpou in edrpou_by_customer.items()
        ]
        source = MemorySource(spark, customers=customers, sales_orders=order_lines)
        table_names = ["dim_client_account", "ref_client_account", "fct_sales"]
        options["without"] = ALL_DIMENSION_NAMES
        load_silver(
            source,
            warehouse,
            LoadContext(f"at-{hour}", NOON.replace(hour=hour)),
            only=table_names,
            **options,
        )
        account_path = "customer_ref.account.customer_id"
        return collect_sorted_tuples(
            warehouse.silver.select(
                FCT_SALES,
                "customer_id",
                "customer_ref_key",
                "load_id",
                account=account_path,
            )
        )

    assert load_sales(1, {"B": "1", "C": "2"}) == [
        ("A", -1, "at-1", "N/A"),
        ("B", 1, "at-1", "B"),
        ("C", 2, "at-1", "C"),
    ]
    merged_customers = {"A": "3", "B": "1", "C": "1"}
    assert load_sales(2, merged_customers) == [
        ("A", -1, "at-1", "N/A"),
        ("B", 1, "at-1", "B"),
        ("C", 2, "at-1", "B"),
    ]
    assert load_sales(3, merged_customers, force_full=True) == [
        ("A", 3, "at-3", "A"),
        ("B", 1, "at-3", "B"),
        ("C", 2, "at-3", "B"),
    ]


def test_static_tables_are_seeded_once_and_calendar_is_extended(warehouse):
    seed_static_tables(warehouse, LoadContext("first", datetime(2026, 8, 14)))
    files_before = list_data_files(warehouse.root)
    seed_static_tables(warehouse, LoadContext("again", datetime(2026, 8, 14, 5)))
    assert list_data_files(warehouse.root) == files_before
    seed_static_tables(warehouse, LoadContext("later", datetime(2026, 8, 16)))
    day_count = (date(2036, 8, 16) - date(2015, 1, 1)).days + 1
    date_keys_df = warehouse.silver.calendar().selectExpr("date_key AS key")
    summary_df = date_keys_df.selectExpr(
        "count(*)", "count(DISTINCT key)", "min(key)", "max(key)"
    )
    assert collect_sorted_tuples(summary_df) == [
        (day_count + 1, day_count + 1, -1, 20360816)
    ]
    currencies_df = warehouse.silver.static["dim_currency"].read()
    assert collect_sorted_tuples(currencies_df, "currency_key", "code") == [
        (-1, "N/A"),
        (1, "UAH"),
        (2, "USD"),
        (3, "EUR"),
    ]


@pytest.mark.parametrize("limit", ["10m", "512", "-1"])
@pytest.mark.parametrize(
    "fact", [FCT_SALES, FCT_ADVERSE_EVENT], ids=lambda fact: fact.name
)
def test_rebuild_ranks_only_duplicate_ids_and_does_not_shuffle_audit_columns(
    spark, warehouse, set_broadcast_limit, fact, limit
):
    set_broadcast_limit(limit)
    business_ids = [
        None,
        None,
        *map(str, range(300)),
        *map(str, range(0, 300, 5)),
        "0",
        "0",
    ]
    records = [
        {fact.source.business_id: business_id, "case_version": i % 3 or None}
        for i, business_id in enumerate(business_ids)
    ]
    source = MemorySource(spark, **{fact.source.name: records})
    load_context = LoadContext("full", NOON)
    rebuilt_df = rebuilt_fact(
        fact, source, warehouse, load_context, ALL_DIMENSION_NAMES
    )
    plan_after_shuffle, _, plan_before_shuffle = get_physical_plan(
        rebuilt_df
    ).partition("REBALANCE")
    assert "Exchange" in plan_after_shuffle and "load_id" not in plan_before_shuffle
    assert bool(re.search("Union.*Window", plan_before_shuffle, re.DOTALL)) == (
        limit != "-1"
    )
    expected_df = fact.build(
        source.read(fact.source.name), load_context.today
    ).withColumnRenamed("row_id", "row_key")
    assert collect_sorted_tuples(
        rebuilt_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("partition", [BY_DAY, BY_MONTH])
def test_rebuild_sorts_by_partition_column_before_adding_audit_columns(
    spark, tmp_path, partition
):
    records = [
        make_prescription(1, "a", NOON, FEBRUARY),
        make_prescription(2, "b", NOON),
        make_prescription(3, "c", NOON, date(1999, 1, 1)),
    ]
    source = MemorySource(spark, prescriptions=records)
    warehouse = Warehouse(spark, str(tmp_path), partition)
    rebuilt_df = rebuilt_fact(
        FCT_PRESCRIPTION,
        source,
        warehouse,
        LoadContext("full", NOON),
        ALL_DIMENSION_NAMES,
    )
    plan_after_sort = get_physical_plan(rebuilt_df).partition("Sort [")[0]
    assert "load_id" in plan_after_sort and "Exchange" not in plan_after_sort
    assert (
        rebuilt_df._jdf.queryExecution()
        .optimizedPlan()
        .outputOrdering()
        .mkString()
        .startswith(f"{partition}#")
    )
    assert collect_sorted_tuples(rebuilt_df, "row_key", BY_DAY, BY_MONTH) == [
        (1, 20260215, 202602),
        (2, 20260115, 202601),
        (3, -1, -1),
    ]


def test_incremental_load_rebalances_once_without_audit_columns(warehouse, monkeypatch):
    columns_per_call = []
    original_gather = FactTable.gather
    load_prescriptions(warehouse, "first", [make_prescription(1, "a", NOON)])
    monkeypatch.setattr(
        FactTable,
        "gather",
        lambda table, df: columns_per_call.append(df.columns)
        or original_gather(table, df),
    )
    records = [
        make_prescription(1, "a", NOON),
        make_prescription(2, "b", NOON + ONE_SECOND, FEBRUARY),
    ]
    assert load_prescriptions(warehouse, "second", records) == {
        "a": "first",
        "b": "second",
    }
    assert ["load_id" in columns for columns in columns_per_call] == [False]
