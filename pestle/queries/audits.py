"""Data-quality checks and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestle.plans.gold import OnDemandGold
from pestle.queries.extract import TODAY, on_demand_silver
from pestle.reports import lineage, monitoring, profiling, quality
from pestle.runtime import new_scratch_path
from pestle.sources.readers import FileSource
from pestle.sources.table import Table


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and orphaned ids for each foreign key between the source tables."""
    return quality.referential_integrity(FileSource(spark, folder))


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile duplicate business ids and duplicate customer and doctor records."""
    return quality.duplicate_profile(FileSource(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate order lines and their conflicting values, to show what deduplication discards."""
    return quality.conflicting_order_lines(FileSource(spark, folder))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far rows arrive behind the watermark, to help size the lookback window for incremental loads."""
    return quality.late_arrivals(FileSource(spark, folder))


def id_sequence_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report malformed document ids, sequence gaps and the next available number."""
    return quality.check_id_sequences(FileSource(spark, folder))


def audit_sample(
    spark: SparkSession, folder: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a sample of order lines that an auditor can reproduce from the seed."""
    return quality.sample_orders_for_audit(FileSource(spark, folder), size, seed)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source table's total rows and the rows added this month."""
    return profiling.table_sizes(FileSource(spark, folder), since=TODAY.replace(day=1))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls in every source column, and non-numeric registration numbers and barcodes."""
    return profiling.missing_values(FileSource(spark, folder))


def spelling_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile blank, whitespace-padded and inconsistently spelled names and locations in the master data."""
    return profiling.spellings(FileSource(spark, folder))


def amount_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with an incorrect amount, alongside the expected amount."""
    return profiling.amount_discrepancies(FileSource(spark, folder))


def order_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery times and implausible dates by fiscal quarter and weekday."""
    return profiling.order_timing(FileSource(spark, folder), TODAY)


def quality_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data-quality flags of the five fact tables by month."""
    return monitoring.quality_flags_by_month(on_demand_silver(spark, folder))


def unknown_member_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that resolve to the unknown member, by fact table, foreign key and cause."""
    return monitoring.unknown_member_counts(on_demand_silver(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile order line counts and amounts by month across the source, fact table, daily mart and monthly mart."""
    silver = on_demand_silver(spark, folder)
    return monitoring.reconcile_sales(
        silver.source, silver, OnDemandGold(silver), TODAY
    )


def _read_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return FileSource(spark, folder).read("object_dependencies")


def lineage_closure(spark: SparkSession, folder: str) -> DataFrame:
    """List all tables to reload when each table changes. The transitive closure is written only once complete."""
    closure_table = Table(spark, new_scratch_path(spark, "lineage-closure"))
    closure_table.overwrite(lineage.reload_scopes(_read_dependencies(spark, folder)))
    return closure_table.read()


def lineage_impact(
    spark: SparkSession,
    folder: str,
    downstream_of: str = "bronze.core.accounts",
    upstream_of: str = "dwh.AggGroupSummary",
) -> DataFrame:
    """List everything downstream of one source table and everything upstream of one report table."""
    return lineage.impact_analysis(
        _read_dependencies(spark, folder), downstream_of, upstream_of
    )


def lineage_load_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return a topological load order for the lineage graph, and the tables blocked by cycles."""
    return lineage.load_levels(_read_dependencies(spark, folder))
