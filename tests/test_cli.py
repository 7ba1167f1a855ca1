"""Tests for the single-step CLI commands. The full cycle and read-only commands are covered by the end-to-end tests."""

import pytest

from pestle import cli
from tests.support import (
    ALL_DIMENSION_NAMES,
    collect_sorted_tuples,
    write_file,
    write_tables,
)

WITHOUT_DIMENSIONS_ARGS = ["--without", *ALL_DIMENSION_NAMES]


def run(warehouse, *args):
    cli.main([*args, "--warehouse", warehouse.root])


def test_bronze_silver_and_reload_for_single_table(warehouse, tmp_path):
    source_args = [
        "--source",
        write_tables(tmp_path, prescriptions=[{"prescription_id": "a"}]),
    ]
    run(
        warehouse,
        "bronze",
        *source_args,
        "--table",
        "prescriptions",
        "--mode",
        "staged",
        "--executor-run-id",
        "caller",
    )
    assert collect_sorted_tuples(
        warehouse.bronze.tables["prescriptions"].read(), "executor_run_id"
    ) == [("caller",)]
    run(
        warehouse,
        "silver",
        "--only",
        "fct_prescription",
        "--lookback-days",
        "1.5",
        "--load-id",
        "first",
        *WITHOUT_DIMENSIONS_ARGS,
    )
    write_tables(
        tmp_path, prescriptions=[{"prescription_id": "b"}, {"prescription_id": "c"}]
    )
    run(
        warehouse,
        "reload",
        "prescriptions",
        *source_args,
        "--force-full",
        "--load-id",
        "second",
        *WITHOUT_DIMENSIONS_ARGS,
    )
    assert collect_sorted_tuples(warehouse.log.read(), "load_id", "row_cnt") == [
        ("first", 1),
        ("second", 2),
    ]


def test_gold_without_silver_fails_and_is_logged(warehouse):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(warehouse, "gold")
    assert set(collect_sorted_tuples(warehouse.log.read(), "load_level", "status")) == {
        (1, "Failed")
    }


def test_stream_stops_after_processing_available_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_file(landing_dir / "today.parquet", "doctor_visits", [{"visit_id": "V"}])
    run(
        warehouse,
        "stream",
        "fct_visit",
        "--source",
        str(landing_dir),
        *WITHOUT_DIMENSIONS_ARGS,
    )
    assert collect_sorted_tuples(
        warehouse.silver.facts["fct_visit"].read(), "visit_id"
    ) == [("V",)]


def test_backfill_can_start_before_first_record(spark, warehouse, tmp_path):
    source_dir = write_tables(tmp_path, products=[{"product_id": "P"}])
    run(
        warehouse,
        "backfill",
        "product",
        "--source",
        source_dir,
        "--at",
        "2020-01-01",
        "2026-01-01",
        "--allow-empty",
    )
    versions_df = spark.read.parquet(f"{warehouse.root}/history/product")
    assert collect_sorted_tuples(
        versions_df.selectExpr("product_id", "year(start_date)")
    ) == [("N/A", 2000), ("P", 2026)]
