"""Incremental mart refresh by month, stored member sets and the quality gate, tested on copies of a fully built warehouse."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, collect_set, count_distinct, expr, size, when

from pestle import cli
from pestle.jobs.gold import load_gold
from pestle.jobs.marts import MartRefresher
from pestle.jobs.quality_gate import QualityGate
from pestle.load import LoadContext
from pestle.operators.bitmaps import count_distinct_members, build_member_sets
from pestle.operators.scd import AUDIT_COLUMNS
from pestle.plans.facts import FCT_SALES
from pestle.plans.gold import build_gold_table
from pestle.plans.marts import (
    AGG_PROMO_EFFECT_MONTHLY,
    AGG_SALES_MONTHLY,
    ALL_MARTS,
    SET_BUYING_CLIENTS,
)
from pestle.plans.measures import evaluate_measures
from pestle.queries.statements import read_statements
from pestle.runtime import materialize
from pestle.sources.table import PartitionedTable
from tests.support import (
    assert_matches_sql,
    list_data_files,
    get_physical_plan,
    collect_sorted_tuples,
)

SALES = AGG_SALES_MONTHLY.name
PROMOTION = AGG_PROMO_EFFECT_MONTHLY.name


def at(hour):
    return LoadContext(f"at-{hour}", datetime(2026, 8, 14, hour))


@pytest.fixture(autouse=True)
def no_views(spark, monkeypatch):
    """Disable temp view registration so that warehouse copies do not replace the shared warehouse's views."""
    monkeypatch.setattr(
        type(spark.range(0)), "createOrReplaceTempView", lambda *_: None
    )


@pytest.fixture
def recomputed(monkeypatch):
    """Record the months most recently recomputed for each mart, keyed by mart name."""
    months_by_mart = {}
    original_rows = MartRefresher._rows

    def spy_rows(refresher, months):
        months_by_mart[refresher._mart.name] = set(months)
        return original_rows(refresher, months)

    monkeypatch.setattr(MartRefresher, "_rows", spy_rows)
    return months_by_mart


def refresh(warehouse, hour, *mart_names):
    for mart_name in mart_names:
        MartRefresher(ALL_MARTS[mart_name], warehouse).refresh(at(hour))


def check_months_stamped_by_load(warehouse, mart_name, hour):
    """Assert that the mart matches a full rebuild and return the months written by the load at `hour`."""
    stored_df = warehouse.gold.table(mart_name)
    rebuilt_df = build_gold_table(mart_name, warehouse.silver, warehouse.gold)
    assert collect_sorted_tuples(
        stored_df, *rebuilt_df.columns
    ) == collect_sorted_tuples(rebuilt_df)
    return {
        month
        for (month,) in collect_sorted_tuples(
            stored_df.where(col("load_id") == at(hour).id), "month_key"
        )
    }


def find_least_active_account(warehouse):
    """Return the key of the account with purchases in the fewest months, along with those months."""
    sales_df = warehouse.silver.select(
        FCT_SALES, "month_key", key="customer_ref.account_key"
    ).where("month_key > 0")
    months = (
        sales_df.groupBy("key")
        .agg(collect_set("month_key").alias("months"))
        .where("key > 0")
    )
    account_key, months = months.orderBy(size("months"), "key").first()
    return account_key, set(months)


def update_account(warehouse, account_key, hour, **values):
    table = warehouse.silver.dimensions["dim_client_account"]
    updates = {
        name: when(col(table.key) == account_key, value).otherwise(col(name))
        for name, value in values.items()
    }
    table.merge(
        table.current()
        .where("account_key > 0")
        .withColumns(updates)
        .drop(table.key, *AUDIT_COLUMNS),
        at(hour),
    )


def test_refresh_without_changes_recomputes_nothing_and_logs_every_table(
    copy, recomputed
):
    files_before = {
        name: list_data_files(table.path) for name, table in copy.gold.marts.items()
    }
    cli.main(
        ["gold", "--changed-months", "--load-id", "idle", "--warehouse", copy.root]
    )
    assert not recomputed and files_before == {
        name: list_data_files(table.path) for name, table in copy.gold.marts.items()
    }
    assert collect_sorted_tuples(copy.log.read("idle").groupBy("status").count()) == [
        ("Success", 13)
    ]


def test_refresh_recomputes_only_written_months_and_replaces_only_changed_partitions(
    copy, recomputed
):
    sales_table = copy.silver.facts["fct_sales"]
    deleted_month, updated_month, rewritten_month = [
        month
        for (month,) in collect_sorted_tuples(
            sales_table.read().select("month_key").distinct()
        )
    ][-4:-1]
    date_keys = [
        date_key
        for date_key in sales_table.partitions()
        if date_key // 100 in (deleted_month, updated_month, rewritten_month)
    ]
    updated_amount = expr(
        f"IF(month_key = {updated_month}, coalesce(line_amount, 0) + 1, line_amount)"
    ).cast("decimal(18,4)")
    updated_df = (
        sales_table.read_partitions(date_keys)
        .where(f"month_key != {deleted_month}")
        .withColumn("line_amount", updated_amount)
    )
    sales_table.replace_partitions(updated_df, date_keys)
    files_before = list_data_files(copy.gold.marts[SALES].path)

    refresh(copy, 1, SALES, PROMOTION)
    assert recomputed == {
        SALES: {deleted_month, updated_month, rewritten_month},
        PROMOTION: {deleted_month, updated_month},
    }
    assert check_months_stamped_by_load(copy, SALES, 1) == {
        updated_month
    } and updated_month in check_months_stamped_by_load(copy, PROMOTION, 1)
    changed_partitions = {
        path.parent.name
        for path in files_before ^ list_data_files(copy.gold.marts[SALES].path)
    }
    assert changed_partitions == {
        f"month_key={deleted_month}",
        f"month_key={updated_month}",
    }


def test_dimension_update_restates_only_affected_months_and_ignores_unused_attributes(
    copy, recomputed
):
    account_key, months = find_least_active_account(copy)
    update_account(copy, account_key, 1, address="Another street")
    refresh(copy, 1, SALES)
    assert not recomputed
    update_account(copy, account_key, 2, customer_type="Kiosk")
    refresh(copy, 2, SALES, "agg_sales_daily")
    assert (
        recomputed.keys() == {SALES}
        and recomputed[SALES] - {-1}
        == check_months_stamped_by_load(copy, SALES, 2)
        == months
    )


def test_rerun_completes_failed_refresh_even_if_dimension_update_was_reverted(
    copy, monkeypatch
):
    def write_and_fail(*args):
        original_replace_partitions(*args)
        raise OSError("power cut")

    (account_key, months), original_replace_partitions = (
        find_least_active_account(copy),
        PartitionedTable.replace_partitions,
    )
    (original_customer_type,) = (
        copy.gold.table("gold_dim_client_account")
        .where(f"account_key = {account_key}")
        .select("customer_type")
        .first()
    )
    update_account(copy, account_key, 1, customer_type="Kiosk")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace_partitions", write_and_fail)
        refresh(copy, 1, SALES)
    update_account(copy, account_key, 2, customer_type=original_customer_type)
    refresh(copy, 2, SALES)
    assert check_months_stamped_by_load(copy, SALES, 2) == months


def test_merged_member_sets_match_distinct_count_at_every_grain(spark):
    # Group 0 is dense enough to use bitmaps, and the keys include negative values and span several buckets.
    member_expr = "nullif(IF(id % 5 = 0, id * 7919 % 200000, id % 300 * 650) - 40000, 1000) AS member"
    df = spark.range(60_000).selectExpr(
        "id % 5 AS a", "nullif(id % 3, 0) AS b", member_expr
    )
    df = df.union(
        spark.range(-1, 2).selectExpr(
            "9", "9", "explode(array(id, id + 32768, id - 32768, NULL))"
        )
    )
    sets_df = build_member_sets(df, ["a", "b"], "member")
    assert collect_sorted_tuples(
        sets_df.selectExpr("isnull(bitmap)", "isnull(positions)").distinct()
    ) == [(False, True), (True, False)]
    for group_cols in (["a", "b"], ["b"], []):
        assert collect_sorted_tuples(
            count_distinct_members(sets_df, group_cols, "n")
        ) == collect_sorted_tuples(
            df.groupBy(*group_cols).agg(count_distinct("member"))
        )
    assert collect_sorted_tuples(count_distinct_members(sets_df.limit(0), [], "n")) == [
        (0,)
    ]


def test_dense_and_sparse_sets_merge_by_bitmap_word_without_sorting(spark):
    dense_df = (
        spark.range(1, 32_769)
        .where("id % 3 = 1 OR id > 32700")
        .selectExpr("0 AS part", "id AS member")
    )
    df = dense_df.union(spark.range(1, 200, 2).selectExpr("1", "id"))
    counts_df = count_distinct_members(
        materialize(build_member_sets(df, ["part"], "member")), [], "n"
    )
    assert "Sort" not in get_physical_plan(counts_df)
    assert collect_sorted_tuples(counts_df) == collect_sorted_tuples(
        df.agg(count_distinct("member"))
    )


def test_buying_clients_uses_stored_sets_refreshed_by_later_loads(
    built, copy, monkeypatch, capsys
):
    def assert_same_results(**query_args):
        from_sets_df, from_rows_df = (
            evaluate_measures(gold, ["buying_clients"], **query_args)
            for gold in (copy.gold, built.gold)
        )
        assert all("agg_sales_daily" not in path for path in from_sets_df.inputFiles())
        assert Counter(from_sets_df.collect()) == Counter(from_rows_df.collect())

    monkeypatch.setattr("pestle.jobs.gold.GOLD_LEVELS", {SALES: 1})
    load_gold(copy, at(1), changed_months=True, add_sets=[SET_BUYING_CLIENTS.name])
    assert_same_results()
    assert_same_results(by=["fiscal_year", "territory", "account_type"])
    assert_same_results(
        by=["rx_otc"],
        where={"year_num": [2026, -1]},
        subtotals=["region", "year_month"],
    )

    sales_table = copy.silver.facts["fct_sales"]
    sales_table.overwrite(sales_table.read().where("month_key = 202607"))
    load_gold(copy, at(2), changed_months=True)
    july_df = evaluate_measures(
        built.gold, ["buying_clients"], where={"month_key": 202607}
    )
    assert collect_sorted_tuples(
        evaluate_measures(copy.gold, ["buying_clients"])
    ) == collect_sorted_tuples(july_df)
    cli.main(
        [
            "distinct",
            SET_BUYING_CLIENTS.name,
            "--by",
            "year_month",
            "--warehouse",
            copy.root,
        ]
    )
    assert f"|2026-07|{july_df.first()[0]}|" in capsys.readouterr().out.replace(" ", "")


def test_quality_gate_quarantines_each_row_once_with_all_flags_and_preserves_existing_files(
    copy, odd_folder
):
    files_before = list_data_files(copy.root)
    cli.main(["gate", "--load-id", "gate", "--warehouse", copy.root])
    assert files_before < list_data_files(copy.root)
    assert_matches_sql(
        QualityGate(copy.silver, copy).effect(),
        odd_folder,
        read_statements()["gold_quality_gate"],
    )
    quarantine = copy.gold.quarantine["fct_sales"]
    failed_both_checks_df = copy.silver.rows(FCT_SALES).where(
        "is_period_out_of_range AND NOT is_amount_consistent"
    )
    quarantined_df = quarantine.read().where(
        "rejected_by = array('is_period_out_of_range', 'is_amount_inconsistent')"
    )
    assert (
        collect_sorted_tuples(quarantined_df, "row_key")
        == collect_sorted_tuples(failed_both_checks_df, "row_key")
        != []
    )
    assert collect_sorted_tuples(quarantine.read().select("load_id").distinct()) == [
        ("gate",)
    ]

    QualityGate(copy.silver, copy, flags=[]).publish(at(1), [AGG_SALES_MONTHLY])
    checked_df = copy.gold.checked[SALES].read().drop("load_id", "load_time")
    assert quarantine.read().isEmpty() and collect_sorted_tuples(
        checked_df
    ) == collect_sorted_tuples(copy.gold.table(SALES), *checked_df.columns)
    with pytest.raises(ValueError, match="unknown flags"):
        QualityGate(copy.silver, copy, ["is_return"])
