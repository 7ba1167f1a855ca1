"""Data skipping for key lookups in large tables: key ranges, Bloom filters, sorted runs and the fact table index."""

from datetime import datetime
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import date_format, expr, lit

from pestle.jobs.bronze import AuditMetadata, copy_to_bronze
from pestle.jobs.silver import load_silver
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.operators import key_sets
from pestle.operators.key_sets import KeySet, merge_key_ranges, key_range_predicate
from pestle.plans.facts import FCT_SALES
from pestle.plans.silver import OnDemandSilver
from pestle.runtime import create_local_df, materialize
from pestle.sources import fact_table
from pestle.sources import table as tables
from pestle.sources.fact_table import FactTable, UpsertResult
from pestle.sources.readers import FileSource, FilteredSource
from pestle.sources.sorted_runs import SortedRuns
from pestle.sources.table import PartitionedTable, Table
from tests.support import (
    ALL_DIMENSION_NAMES,
    list_data_files,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
    count_written_rows,
    collect_sorted_tuples,
    unreadable,
)


def make_keyed_df(spark, num_rows, condition="true"):
    return (
        spark.range(num_rows)
        .where(condition)
        .selectExpr("format_string('ID-%07d', id) AS key", "id")
    )


def make_key_set(df, column="key"):
    return KeySet.stored(materialize, df, [column])


def make_monthly_df(spark, *records):
    return create_local_df(spark, records, "id string, value int, month int")


def upsert(table, df):
    return table.upsert(make_key_set(df, "id"), lambda _: df)


@given(st.lists(st.text(max_size=4)), st.integers(1, 5))
def test_merged_key_ranges_respect_limit_and_cover_all_keys(keys, max_ranges):
    merged = merge_key_ranges([(key, key) for key in keys], max_ranges)
    assert len(merged) == min(max_ranges, len(set(keys)))
    assert all(any(low <= key <= high for low, high in merged) for key in keys)


def test_merged_key_ranges_exclude_widest_gaps():
    keys = ["A-100", "A-101", "A-105", "A-900", "A-903", "B-100"]
    assert merge_key_ranges([(key, key) for key in keys], 3) == [
        ("A-100", "A-105"),
        ("A-900", "A-903"),
        ("B-100", "B-100"),
    ]


@pytest.mark.parametrize("count", [0, 1, 7, 32])
def test_key_range_predicate_uses_binary_search_and_matches_only_keys_in_range(
    spark, count
):
    key_ranges = [(f"{10 * i + 3:03}", f"{10 * i + 7:03}") for i in range(count)]
    keys_df = spark.range(340).selectExpr("format_string('%03d', id) AS key", "id")
    predicate = key_range_predicate("key", key_ranges)
    assert collect_sorted_tuples(keys_df.where(predicate), "id") == [
        (n,) for n in range(10 * count) if 3 <= n % 10 <= 7
    ]
    nesting_depth = max(accumulate((char == "(") - (char == ")") for char in predicate))
    assert nesting_depth == max(count - 1, 0).bit_length()


@pytest.mark.parametrize(
    ("limit", "is_shuffled"), [("10m", False), ("8k", True), ("-1", True)]
)
def test_key_set_matches_semi_and_anti_joins_and_shuffles_only_as_fallback(
    spark, set_broadcast_limit, monkeypatch, limit, is_shuffled
):
    set_broadcast_limit(limit)
    monkeypatch.setattr(key_sets, "MAX_SPANS", 64)
    edge_case_keys = None, "", "it's \\ ${x}", "я", "💊", "\uffee"
    edge_case_df = create_local_df(
        spark, [(key, -1) for key in edge_case_keys], "key string, id long"
    )
    table_df = make_keyed_df(spark, 20_000).union(edge_case_df)
    lookup_df = (
        make_keyed_df(spark, 30_000, "id % 37 = 0")
        .union(edge_case_df)
        .union(edge_case_df)
    )
    key_set = make_key_set(lookup_df)
    matched_df = key_set.select_from(table_df, ["id"])
    assert ("hashpartitioning(key" in get_physical_plan(matched_df)) == is_shuffled
    assert collect_sorted_tuples(matched_df) == collect_sorted_tuples(
        table_df.join(lookup_df, "key", "left_semi")
    )
    assert collect_sorted_tuples(
        key_set.remove_from(table_df)
    ) == collect_sorted_tuples(table_df.join(lookup_df, "key", "left_anti"))


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(spark):
    keys_df = make_keyed_df(spark, 100_000, "id % 100 = 0").select("key")
    filtered_df = key_sets._apply_bloom_filter(
        make_keyed_df(spark, 100_000), keys_df, words=250
    )
    assert (
        filtered_df.where("id % 100 = 0").count() == 1000 and filtered_df.count() < 2000
    )


@pytest.mark.parametrize("newest", [100, 6000])
def test_sorted_table_scan_skips_data_outside_key_ranges(spark, tmp_path, newest):
    table = Table(spark, str(tmp_path / "sorted"), ["key"])
    table.overwrite(make_keyed_df(spark, 200_000).repartition(2))
    key_set = make_key_set(
        make_keyed_df(
            spark, 200_000, f"id >= {200_000 - newest} OR id IN (7, 50001, 123456)"
        )
    )
    assert (
        newest + 3
        <= count_scanned_rows(table.read().where(key_set.is_covered))
        < newest + 6000
    )


def test_sorted_runs_compact_files_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WRITES", 2)
    runs = SortedRuns(spark, str(tmp_path), make_keyed_df(spark, 0).schema, "key")
    for row_id in range(9):
        assert collect_sorted_tuples(
            runs.add(make_keyed_df(spark, 9, f"id = {row_id}").coalesce(1)), "id"
        ) == [(row_id,)]
    assert collect_sorted_tuples(runs.read()) == collect_sorted_tuples(
        make_keyed_df(spark, 9)
    )
    assert len(list_data_files(tmp_path)) <= 2 * len(runs.parts()) < 9


def test_upsert_moves_key_across_partitions_and_reads_only_affected_partitions(
    spark, tmp_path
):
    table = FactTable(spark, str(tmp_path), "month", "id")
    table.overwrite(make_monthly_df(spark, ("a", 1, 1), ("b", 1, 2), ("c", 1, 3)))
    unaffected_files = list_data_files(tmp_path / "month=3")
    assert table.row_count() == 3
    with unreadable(unaffected_files):
        assert upsert(
            table, make_monthly_df(spark, ("a", 2, 2), ("d", 2, 4))
        ) == UpsertResult({1}, {2, 4})
        assert table.row_count() == 4
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        ("a", 2, 2),
        ("b", 1, 2),
        ("c", 1, 3),
        ("d", 2, 4),
    ]
    assert list_data_files(tmp_path / "month=3") == unaffected_files


@pytest.mark.parametrize("limit", ["10m", "512"])
def test_upsert_shuffles_few_unchanged_rows(
    spark, tmp_path, set_broadcast_limit, limit
):
    set_broadcast_limit(limit)
    df = make_keyed_df(spark, 20_000).selectExpr(
        "key AS id", "int(id) AS value", "int(id % 3) AS month"
    )
    table = FactTable(spark, str(tmp_path), "month", "id")
    updated_df = df.withColumn("month", lit(1))
    table.overwrite(df)
    assert (
        count_shuffled_rows(
            spark, lambda: upsert(table, updated_df.where("value % 200 = 0"))
        )
        < 4000
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        updated_df.where("value % 200 = 0").union(df.where("value % 200 != 0"))
    )


def test_upsert_writes_each_new_row_once_to_table_and_once_to_index(spark, tmp_path):
    df = make_keyed_df(spark, 3000).selectExpr(
        "key AS id", "int(id) AS value", "int(id % 3) AS month"
    )
    table = FactTable(spark, str(tmp_path), "month", "id")
    key_set = make_key_set(df, "id")
    table.overwrite(df.where("value < 10").withColumn("month", lit(7)))
    assert (
        count_written_rows(spark, lambda: table.upsert(key_set, lambda _: df))
        < 2 * 3000 + 100
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        df
    ) and table.partitions_with(key_set) == {0, 1, 2, 7}


@pytest.mark.parametrize("limit", ["10m", "512", "-1"])
def test_upsert_does_not_sort_unchanged_rows_in_large_partitions(
    spark, tmp_path, monkeypatch, set_broadcast_limit, limit
):
    def spy_writer(output_df):
        sorted_row_counts.append(output_df.count())
        return FactTable._writer(table, output_df)

    set_broadcast_limit(limit)
    df = make_keyed_df(spark, 6000).selectExpr(
        "key AS id", "int(id) AS value", "int(IF(id = 0, 9, id % 3)) AS month"
    )
    table = FactTable(spark, str(tmp_path), "month", "id")
    sorted_row_counts = []
    table.overwrite(df)
    monkeypatch.setattr(fact_table, "OWN_JOB_BYTES", 5000)
    monkeypatch.setattr(table, "_writer", spy_writer)
    for month in (1, 5):
        updated_df = df.where("value % 100 = 0").withColumn("month", lit(month))
        assert upsert(table, updated_df).rewritten == {0, 1, 2, 9}
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path))
        ) == collect_sorted_tuples(updated_df.union(df.where("value % 100 != 0")))
    # Each upsert sorts its incoming rows and the unchanged rows of the only small partition, which has none.
    assert sorted_row_counts == [60, 0, 60, 0]


def test_upsert_compacts_partition_when_file_count_exceeds_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fact_table, "SPARE_FILES", 1)
    table = FactTable(spark, str(tmp_path), "month", "id")
    file_counts = []
    table.overwrite(make_monthly_df(spark, ("a", 0, 1), ("b", 0, 1)))
    for key in "ab":
        upsert(table, make_monthly_df(spark, (key, 1, 1)))
        file_counts.append(len(list_data_files(tmp_path)))
    assert file_counts == [2, 1] and collect_sorted_tuples(table.read()) == [
        ("a", 1, 1),
        ("b", 1, 1),
    ]


def test_index_tracks_all_write_modes_and_backfills_unindexed_table(spark, tmp_path):
    PartitionedTable(spark, str(tmp_path), "month").overwrite(
        make_monthly_df(spark, ("a", 1, 1))
    )
    table = FactTable(spark, str(tmp_path), "month", "id")
    table.append(make_monthly_df(spark, ("b", 1, 2)))
    table.replace_partitions(make_monthly_df(spark, ("c", 1, 3)))
    table.overwrite_partition(make_monthly_df(spark, ("d", 1, 4)).drop("month"), 4)
    moved_df = make_monthly_df(spark, *[(key, 2, 9) for key in "abcd"])
    assert upsert(table, moved_df).rewritten == {1, 2, 3, 4} and collect_sorted_tuples(
        table.read()
    ) == collect_sorted_tuples(moved_df)
    table.overwrite(make_monthly_df(spark, ("a", 3, 5)))
    assert table.partitions_with(make_key_set(moved_df, "id")) == {5}


def test_index_is_built_without_shuffle_and_supports_data_skipping(
    spark, tmp_path, no_broadcast
):
    df = make_keyed_df(spark, 90_000).selectExpr(
        "key AS id", "int(id) AS value", "int(id % 3) AS month"
    )
    table = FactTable(spark, str(tmp_path), "month", "id")
    key_set = make_key_set(df.where("value IN (7, 50001)"), "id")
    assert (
        count_shuffled_rows(
            spark, lambda: table.overwrite(df.coalesce(1), gathered=True)
        )
        == 0
    )
    assert table.partitions_with(key_set) == {0, 1}
    assert 2 <= count_scanned_rows(table._first_ids().where(key_set.is_covered)) < 4000


def test_next_upsert_recovers_from_partially_failed_upsert(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    table = FactTable(spark, str(tmp_path), "month", "id")
    table.overwrite(make_monthly_df(spark, ("a", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FactTable, "_swap_in", raise_disk_full)
        upsert(table, make_monthly_df(spark, ("a", 2, 2)))
    upsert(table, make_monthly_df(spark, ("a", 3, 3)))
    assert collect_sorted_tuples(table.read()) == [("a", 3, 3)]


def test_daily_load_skips_over_90_percent_of_fact_files(spark, data_root, warehouse):
    def run_load(condition, load_id):
        source = FilteredSource(
            FileSource(spark, str(data_root / "sf0.1")),
            {"sales_orders": expr(condition)},
        )
        reopened_warehouse = Warehouse(spark, warehouse.root)
        context = LoadContext(load_id, datetime(2026, 8, 14))
        copy_to_bronze(
            source, reopened_warehouse, AuditMetadata(context), only="sales_orders"
        )
        load_silver(
            reopened_warehouse.bronze,
            reopened_warehouse,
            context,
            only=["fct_sales"],
            without=ALL_DIMENSION_NAMES,
        )
        return (
            OnDemandSilver(source, context.today)
            .rows(FCT_SALES)
            .withColumnRenamed("row_id", "row_key")
        )

    created_this_year = "created_at >= TIMESTAMP_NTZ '2026-01-01'"
    updated_today = "updated_at >= TIMESTAMP_NTZ '2026-08-14'"
    run_load(f"{created_this_year} AND NOT {updated_today}", "history")
    fact = warehouse.silver.facts["fct_sales"]
    changed_df = (
        FileSource(spark, str(data_root / "sf0.1"))
        .read("sales_orders")
        .where(updated_today)
    )
    old_date_keys = collect_sorted_tuples(
        fact.read().join(changed_df, "order_line_id", "left_semi"), "date_key"
    )
    new_date_keys = collect_sorted_tuples(
        changed_df.select(date_format("order_date", "yyyyMMdd").cast("int"))
    )
    affected_partitions = {
        f"date_key={date_key}"
        for (date_key,) in [*old_date_keys, *new_date_keys, (-1,)]
    }
    unaffected_files = {
        path
        for path in list_data_files(fact.path)
        if path.parent.name not in affected_partitions
    }
    assert old_date_keys and len(unaffected_files) > 0.9 * len(
        list_data_files(fact.path)
    )

    with unreadable(unaffected_files):
        expected_df = run_load(created_this_year, "daily")
    assert collect_sorted_tuples(
        fact.read(), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(warehouse.log.read("daily"), "row_cnt") == [
        (expected_df.count(),)
    ]
    recent_df = warehouse.bronze.rows_around("sales_orders", datetime(2026, 8, 14))
    assert (
        count_scanned_rows(recent_df)
        < warehouse.bronze.read("sales_orders").count() / 10
    )
