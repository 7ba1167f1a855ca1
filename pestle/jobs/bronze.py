"""Ingest source tables into bronze unchanged, adding audit columns for the load time and run id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, lit

from pestle.functions.dates import timestamp_literal
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.runtime import run_concurrently
from pestle.sources.readers import Source
from pestle.sources.schemas import SOURCE_TABLES
from pestle.sources.table import Table

BUSINESS_TIME_ZONE = "Europe/Kyiv"
AUDIT_COLUMNS = (
    "executor_run_id",
    "processor_run_id",
    "processing_time",
    "business_time",
)


@dataclass(frozen=True)
class AuditMetadata:
    """Audit values for bronze rows. The orchestrator run id and business time default to this run's id and time."""

    run: LoadContext
    executor_run_id: str | None = None
    business_time: datetime | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        utc_time = timestamp_literal(self.run.time.replace(microsecond=0))
        local_time = convert_timezone(lit("UTC"), lit(BUSINESS_TIME_ZONE), utc_time)
        business_time = (
            timestamp_literal(self.business_time) if self.business_time else local_time
        )
        audit_values = [
            lit(self.executor_run_id or self.run.id),
            lit(self.run.id),
            local_time,
            business_time,
        ]
        return df.select(
            *[value.alias(name) for name, value in zip(AUDIT_COLUMNS, audit_values)],
            "*",
        )


def copy_to_bronze(
    source: Source,
    warehouse: Warehouse,
    audit_metadata: AuditMetadata,
    only: str | None = None,
    via_staging: bool = False,
) -> None:
    """Overwrite the data and schema of every bronze table, or just the table named by ``only``.

    The copy supersedes streaming batches ingested before it started, so the next full load drops rows that have since
    been deleted from the source. Batches that arrive during or after the copy still apply.

    With ``via_staging``, each table is first written to a staging area and retained for inspection, at the cost of a
    second write. In both modes, bronze is left unchanged if the source fails mid-read.
    """

    def copy_table(name: str) -> None:
        stream_batches = warehouse.bronze.deliveries[name]
        last_superseded_id = stream_batches.last_id()
        df = audit_metadata.apply(source.read(name))
        if via_staging:
            staging_table = Table(warehouse.spark, f"{warehouse.root}/staging/{name}")
            staging_table.overwrite(df)
            df = staging_table.read()
        warehouse.bronze.tables[name].overwrite(df)
        stream_batches.retire(last_superseded_id)

    run_concurrently(
        warehouse.spark, copy_table, _select_tables(only), source.tables_at_once
    )


def append_to_bronze(
    source: Source,
    warehouse: Warehouse,
    audit_metadata: AuditMetadata,
    only: str | None = None,
) -> None:
    """Append rows whose ``row_id`` exceeds the stored maximum. Updates to existing rows are not captured."""

    def append_new_rows(name: str) -> None:
        table = warehouse.bronze.tables[name]
        df = source.read(name)
        max_row_id = (
            table.read().agg(F.max("row_id")).first()[0] if table.exists() else None
        )
        if max_row_id is not None:
            df = df.where(col("row_id") > max_row_id)
            if df.isEmpty():
                return
        table.append(audit_metadata.apply(df))

    run_concurrently(
        warehouse.spark, append_new_rows, _select_tables(only), source.tables_at_once
    )


def _select_tables(only: str | None) -> Sequence[str]:
    if only is not None and only not in SOURCE_TABLES:
        raise ValueError(f"{only!r} is not a source table")
    return [only] if only else list(SOURCE_TABLES)
