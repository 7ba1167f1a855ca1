"""Full-layer loads into a new warehouse, plus CSV export. Each query reports on the data it wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pestle.jobs.bronze import AuditMetadata, copy_to_bronze
from pestle.jobs.gold import load_gold
from pestle.jobs.quality_gate import DEFAULT_REJECTION_FLAGS, QualityGate
from pestle.jobs.silver import load_silver
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.queries.extract import (
    on_demand_silver,
    create_scratch_warehouse,
    create_todays_load,
)
from pestle.reports.monitoring import bronze_ingest_summary
from pestle.runtime import new_scratch_path
from pestle.sources.csv_files import read_csv, write_csv
from pestle.sources.readers import FileSource

NIGHTLY_INGEST_STAMPS = (
    AuditMetadata(LoadContext("run-1", datetime(2026, 8, 13, 21, 30, 15, 750_000))),
    AuditMetadata(LoadContext("run-2", datetime(2026, 8, 14, 21, 30, 15, 750_000))),
)
ORCHESTRATED_INGEST_STAMPS = AuditMetadata(
    LoadContext("run-3", datetime(2026, 1, 14, 22, 10, 5, 900_000)),
    "exec-7",
    datetime(2026, 1, 14),
)
LOG_COLUMNS = (
    "load_id",
    "object_name",
    "object_type",
    "load_level",
    "row_cnt",
    "status",
)


def bronze_ingest_full(
    spark: SparkSession,
    folder: str,
    runs: tuple[AuditMetadata, ...] = NIGHTLY_INGEST_STAMPS,
) -> DataFrame:
    """Ingest all ten tables into bronze once per run and return a summary. Each run overwrites the previous one."""
    warehouse = create_scratch_warehouse(spark)
    for audit_metadata in runs:
        copy_to_bronze(FileSource(spark, folder), warehouse, audit_metadata)
    return bronze_ingest_summary(warehouse)


def bronze_ingest_staged(
    spark: SparkSession,
    folder: str,
    table: str = "inventory_movements",
    audit_metadata: AuditMetadata = ORCHESTRATED_INGEST_STAMPS,
) -> DataFrame:
    """Ingest one table into bronze through the staging area, using the caller's run ID and business time."""
    warehouse = create_scratch_warehouse(spark)
    copy_to_bronze(
        FileSource(spark, folder),
        warehouse,
        audit_metadata,
        only=table,
        via_staging=True,
    )
    return warehouse.bronze.tables[table].read()


def _create_warehouse_with_silver(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse and load silver. The extract is already a copy of the source, so it serves as bronze."""
    warehouse = create_scratch_warehouse(spark)
    load_silver(
        FileSource(spark, folder),
        warehouse,
        create_todays_load("init"),
        force_full=True,
    )
    return warehouse


def silver_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial full load of the silver layer and return its load log."""
    return (
        _create_warehouse_with_silver(spark, folder)
        .log.read("init")
        .select(*LOG_COLUMNS)
    )


def gold_full_load(
    spark: SparkSession, folder: str, load_ids: tuple[str, ...] = ("gold-1", "gold-2")
) -> DataFrame:
    """Build silver, overwrite all gold tables once per load ID, and return the log of the last load."""
    warehouse = _create_warehouse_with_silver(spark, folder)
    for hour, load_id in enumerate(load_ids, start=1):
        load_gold(warehouse, create_todays_load(load_id, hour))
    return warehouse.log.read(load_ids[-1]).select(*LOG_COLUMNS)


def gold_quality_gate(
    spark: SparkSession, folder: str, flags: tuple[str, ...] = DEFAULT_REJECTION_FLAGS
) -> DataFrame:
    """Publish marts excluding flagged fact rows, and return the impact on sales, write-offs and case counts."""
    quality_gate = QualityGate(
        on_demand_silver(spark, folder), create_scratch_warehouse(spark), flags
    )
    quality_gate.publish(create_todays_load("gate"))
    return quality_gate.effect()


def export_csv(
    spark: SparkSession, folder: str, table: str = "doctor_visits"
) -> DataFrame:
    """Export a table to CSV and read the exported files back."""
    df = FileSource(spark, folder).read(table)
    export_path = new_scratch_path(spark, "export")
    write_csv(df, export_path)
    return read_csv(spark, export_path, df.schema)
