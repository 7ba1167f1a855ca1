from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from pestle.jobs.bronze import (
    AUDIT_COLUMNS,
    AuditMetadata,
    append_to_bronze,
    copy_to_bronze,
)
from pestle.load import LoadContext
from pestle.reports.monitoring import bronze_growth
from pestle.sources.readers import FileSource, FilteredSource
from tests.support import MemorySource, list_data_files, collect_sorted_tuples


def stamps(run_id):
    return AuditMetadata(LoadContext(run_id, datetime(2026, 7, 1, 21, 0, 59, 999_999)))


def test_audit_columns_default_to_run_id_and_local_time(spark):
    local_time = datetime(2026, 7, 2, 0, 0, 59)
    assert collect_sorted_tuples(stamps("r").apply(spark.range(1))) == [
        ("r", "r", local_time, local_time, 0)
    ]


def test_copy_overwrites_data_and_schema(spark, warehouse):
    table = warehouse.bronze.tables["products"]
    table.overwrite(spark.range(5).toDF("obsolete"))
    source = MemorySource(spark, products=[{"product_id": "P"}, {"product_id": "P"}])
    copy_to_bronze(source, warehouse, stamps("r"), only="products")
    stored_df = spark.read.option("mergeSchema", True).parquet(table.path)
    assert stored_df.columns == [*AUDIT_COLUMNS, *source.read("products").columns]
    assert collect_sorted_tuples(
        warehouse.bronze.read("products")
    ) == collect_sorted_tuples(source.read("products"))
    assert not warehouse.bronze.tables["customers"].exists()


def test_failed_staged_copy_leaves_table_unchanged(spark, warehouse, odd_folder):
    source = FileSource(spark, odd_folder)
    copy_to_bronze(source, warehouse, stamps("good"), only="products", via_staging=True)
    failing_source = FilteredSource(
        source, {"products": expr("assert_true(row_id < 0, 'connection lost') IS NULL")}
    )
    with pytest.raises(Exception, match="connection lost"):
        copy_to_bronze(
            failing_source, warehouse, stamps("bad"), only="products", via_staging=True
        )
    assert collect_sorted_tuples(
        warehouse.bronze.tables["products"].read().groupBy("processor_run_id").count()
    ) == [("good", 60)]


def test_failed_direct_copy_is_not_read_as_empty_table(spark, warehouse, odd_folder):
    failing_source = FilteredSource(
        FileSource(spark, odd_folder),
        {"products": expr("assert_true(row_id < 0) IS NULL")},
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        copy_to_bronze(failing_source, warehouse, stamps("bad"), only="products")
    with pytest.raises(FileNotFoundError, match="no copy of products"):
        warehouse.bronze.read("products")


def test_append_resumes_from_bronze_high_watermark(spark, warehouse):
    def append(run_id, row_ids):
        source = MemorySource(
            spark,
            products=[{"row_id": row_id, "product_id": "P"} for row_id in row_ids],
        )
        append_to_bronze(source, warehouse, stamps(run_id), only="products")
        return list_data_files(warehouse.root)

    assert (
        append("none", [])
        <= append("first", [-3, 0])
        < append("second", [-3, 0, 8])
        == append("again", [-3, 0, 8])
    )
    growth_df = bronze_growth(
        warehouse, {run_id: run_id for run_id in ("first", "second", "again")}
    )
    assert collect_sorted_tuples(growth_df) == [("products", 3, 2, 1, 0, 8)]


def test_unknown_table_raises(spark, warehouse):
    with pytest.raises(ValueError, match="not a source table"):
        copy_to_bronze(MemorySource(spark), warehouse, stamps("r"), only="invoices")


def test_transaction_read_prunes_old_rows_without_dropping_requested_rows(
    spark, warehouse
):
    months = [(2001, 1), (2026, 3), (2026, 5), (2026, 6), (2026, 7), (2099, 1)]
    visits = [{"visit_id": "V", "updated_at": datetime(*month, 15)} for month in months]
    copy_to_bronze(
        MemorySource(spark, doctor_visits=visits),
        warehouse,
        stamps("r"),
        only="doctor_visits",
    )
    row_counts = [
        warehouse.bronze.rows_around("doctor_visits", datetime(*month, 1)).count()
        for month in months
    ]
    assert row_counts == [6, 6, 6, 3, 2, 1]
