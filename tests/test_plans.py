"""Tests for the physical plans of the highest-volume queries and their results without broadcast joins."""

import re

import pytest

from pestle.operators import joins
from pestle.operators.scd import with_parent_key
from pestle.plans.entities import DIM_EMPLOYEE, REF_PRODUCT
from pestle.plans.facts import FCT_SALES
from pestle.plans.marts import AGG_SALES_MONTHLY
from pestle.queries import business, dimensions, marts
from pestle.queries.extract import on_demand_silver
from pestle.runtime import estimate_size_bytes, materialize
from tests.support import get_physical_plan, collect_sorted_tuples


def test_report_prunes_unused_columns(spark, odd_folder):
    plan = get_physical_plan(business.top_products_by_sales(spark, odd_folder))
    scanned_columns = {
        frozenset(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    }
    assert scanned_columns == {
        frozenset(
            [
                "row_id",
                "order_line_id",
                "order_date",
                "product_id",
                "line_amount",
                "status",
            ]
        ),
        frozenset(["row_id", "product_id", "brand_name", "updated_at"]),
    }


def test_mart_joins_small_dimensions_without_shuffling_fact(spark, odd_folder):
    plan = get_physical_plan(
        AGG_SALES_MONTHLY.build(on_demand_silver(spark, odd_folder))
    )
    assert not re.search("SortMergeJoin|ShuffledHashJoin|SinglePartition", plan)


@pytest.mark.parametrize("unsalted_bytes", [0, 2**30])
def test_stored_dimension_near_threshold_is_broadcast_only_for_surrogate_key_lookup(
    spark, warehouse, set_broadcast_limit, monkeypatch, unsalted_bytes
):
    monkeypatch.setattr(joins, "UNSALTED_BYTES", unsalted_bytes)
    dim_df = spark.range(500).selectExpr(
        f"id AS {REF_PRODUCT.key}", "string(id) AS product_id", "-id AS product_key"
    )
    dim_df.write.parquet(f"{warehouse.root}/silver/{REF_PRODUCT.name}/closed_in=-1")
    set_broadcast_limit(
        str(2 * estimate_size_bytes(warehouse.silver.rows(REF_PRODUCT)))
    )

    def join_dimension(key_expr, attribute_path):
        fact_df = spark.range(5000).selectExpr("id", key_expr)
        return warehouse.silver.follow(
            fact_df, FCT_SALES, {"found": attribute_path}, ["id"]
        ).select("id", "found")

    joined_df = join_dimension(
        "IF(id < 500, id, 7) AS product_ref_key", "product_ref.product_key"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [
        (row_id, -row_id if row_id < 500 else -7) for row_id in range(5000)
    ]
    assert "Broadcast" in get_physical_plan(
        join_dimension("string(id % 500) AS product_id", "product_ref_key")
    )


def test_large_key_map_is_not_broadcast_for_few_fact_rows(
    spark, warehouse, set_broadcast_limit
):
    dim_df = spark.range(5000).selectExpr(
        f"id AS {REF_PRODUCT.key}", "string(id) AS product_id"
    )
    dim_df.write.parquet(f"{warehouse.root}/silver/{REF_PRODUCT.name}/closed_in=-1")
    set_broadcast_limit(
        str(2 * estimate_size_bytes(warehouse.silver.rows(REF_PRODUCT)))
    )
    fact_df = materialize(
        spark.range(4998, 5001).selectExpr("id", "string(id) AS product_id")
    )
    keyed_df = warehouse.silver.follow(
        fact_df, FCT_SALES, {"found": "product_ref_key"}, ["id"]
    )
    assert "Broadcast" not in get_physical_plan(keyed_df)
    assert collect_sorted_tuples(keyed_df, "id", "found") == [
        (4998, 4998),
        (4999, 4999),
        (5000, -1),
    ]


def test_stored_dimension_is_broadcast_only_when_other_side_is_larger(
    spark, warehouse, set_broadcast_limit
):
    dim_df = spark.range(5000).selectExpr(
        "id AS employee_key", "string(id) AS full_name", "id + 1 AS manager_key"
    )
    dim_df.write.parquet(f"{warehouse.root}/silver/{DIM_EMPLOYEE.name}/closed_in=-1")
    set_broadcast_limit(
        str(16 * estimate_size_bytes(warehouse.silver.rows(DIM_EMPLOYEE)))
    )
    managers_df = warehouse.silver.select(
        DIM_EMPLOYEE, "employee_key", manager="manager.full_name"
    )
    assert "Broadcast" not in get_physical_plan(managers_df)
    assert collect_sorted_tuples(managers_df) == [
        (key, str(key + 1) if key < 4999 else "N/A") for key in range(5000)
    ]
    large_df = spark.range(10**6).selectExpr("id % 5000 AS manager_key")
    assert "Broadcast" in get_physical_plan(
        warehouse.silver.follow(
            large_df, DIM_EMPLOYEE, {"manager": "manager.full_name"}
        )
    )


def test_parent_key_self_join_is_not_broadcast_with_many_parents(
    spark, set_broadcast_limit
):
    set_broadcast_limit("1m")
    dim_df = spark.range(5000).selectExpr(
        "format_string('%04d', id) AS name", "format_string('%04d', id + 1) AS boss"
    )
    keyed_df = with_parent_key(dim_df, None, "key", "name", "boss", "boss_key")
    assert "Broadcast" not in get_physical_plan(keyed_df)
    assert collect_sorted_tuples(keyed_df) == [
        (f"{row_id:04}", row_id + 2 if row_id < 4999 else -1) for row_id in range(5000)
    ]
