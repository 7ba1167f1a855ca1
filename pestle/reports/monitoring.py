"""Warehouse monitoring reports: load statistics and reconciliation between layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    trunc,
    when,
)

from pestle.functions.amounts import MONEY_TOTAL_TYPE, coalesce_zero
from pestle.functions.dates import calendar_attribute
from pestle.functions.unknown import UNKNOWN_KEY
from pestle.jobs.bronze import AUDIT_COLUMNS
from pestle.jobs.warehouse import Warehouse
from pestle.operators.differences import diff_totals
from pestle.operators.joins import Lookup, drill_across, look_up, union_by_name
from pestle.plans.facts import FACTS, FCT_SALES, QUALITY_FLAGS
from pestle.plans.flat_dimensions import GOLD_DIM_CLIENT_ACCOUNT, GOLD_DIM_WAREHOUSE
from pestle.plans.gold import Gold
from pestle.plans.marts import (
    AGG_SALES_DAILY,
    AGG_SALES_MONTHLY,
    ALL_MARTS,
    CombinedMart,
    Mart,
)
from pestle.plans.measures import evaluate_measures
from pestle.plans.model import Fact
from pestle.plans.silver import Silver
from pestle.runtime import materialize
from pestle.sources.readers import Source
from pestle.sources.table import PartitionedTable

# A mart's primary metric is the first of these columns that it contains.
PRIMARY_METRICS = (
    "net_amount",
    "visit_cnt",
    "prescriptions_cnt",
    "qty_net",
    "case_cnt",
)


def _aggregate_by_month(df: DataFrame, day: Column, **figures: Column) -> DataFrame:
    """Aggregate metrics by ``year_month``, grouping rows without a date in the calendar under 'N/A'."""
    monthly_df = df.groupBy(trunc(day, "month").alias("month")).agg(
        *[f.alias(name) for name, f in figures.items()]
    )
    return monthly_df.select(calendar_attribute("year_month", col("month")), *figures)


def quality_flags_by_month(silver: Silver) -> DataFrame:
    """Count total and flagged rows per fact, quality flag and month."""
    summaries = []
    for fact in FACTS:
        fact_df = silver.rows(fact)
        flag_counts = {
            flag: count_if(col(column) == failing_value)
            for flag, (column, failing_value) in QUALITY_FLAGS.items()
            if column in fact_df.columns
        }
        counts_df = _aggregate_by_month(
            fact_df, fact.keyed_day(), total_rows=count("*"), **flag_counts
        )
        summaries.append(
            counts_df.unpivot(
                ["year_month", "total_rows"],
                list(flag_counts),
                "flag_name",
                "flagged_rows",
            ).select(
                lit(fact.name).alias("fact_name"),
                "flag_name",
                "year_month",
                "total_rows",
                "flagged_rows",
            )
        )
    return union_by_name(summaries)


def unknown_member_counts(silver: Silver) -> DataFrame:
    """Count rows mapped to the unknown member per fact and foreign key, split into null and unmatched source ids."""
    summaries = []
    for fact in FACTS:
        fact_df = silver.select(
            fact,
            *[column for link in fact.links for column in (link.key, *link.columns)],
        )
        link_counts = [
            struct(
                lit(link.key).alias("key_name"),
                count("*").alias("total_rows"),
                count_if(isnull(link.columns[0])).alias("missing_rows"),
                count_if(
                    isnotnull(link.columns[0]) & (col(link.key) == UNKNOWN_KEY)
                ).alias("unmatched_rows"),
            )
            for link in fact.links
        ]
        counts_df = fact_df.agg(array(*link_counts).alias("links"))
        summaries.append(
            counts_df.select(lit(fact.name).alias("fact_name"), inline("links"))
        )
    return union_by_name(summaries)


def reconcile_sales(
    source: Source, silver: Silver, gold: Gold, today: date
) -> DataFrame:
    """Compare monthly order line counts and amounts across the source, the fact and both sales marts.

    Each layer is aggregated independently. The source exceeds the fact by its duplicate rows. The marts must match
    the fact, except that the monthly mart has no 'N/A' month.
    """
    line_count = count("*")
    amount = F.sum("line_amount")
    mart_line_count = F.sum("order_line_cnt")
    valid_date = when(col("date_key") != UNKNOWN_KEY, col("calendar_date"))
    amount_with_returns = coalesce_zero(F.sum("net_amount")) + coalesce_zero(
        F.sum("return_amount")
    )
    layer_totals = [
        _aggregate_by_month(
            source.read("sales_orders"),
            FCT_SALES.day(today),
            source_rows=line_count,
            source_amount=amount,
        ),
        _aggregate_by_month(
            silver.rows(FCT_SALES),
            FCT_SALES.keyed_day(),
            fact_rows=line_count,
            fact_amount=amount,
        ),
        _aggregate_by_month(
            gold.table(AGG_SALES_DAILY.name),
            valid_date,
            daily_rows=mart_line_count,
            daily_amount=F.sum("net_amount"),
        ),
        _aggregate_by_month(
            gold.table(AGG_SALES_MONTHLY.name),
            col("month_start"),
            monthly_rows=mart_line_count,
            monthly_amount=amount_with_returns,
        ),
    ]
    layer_names = ["source", "fact", "daily", "monthly"]
    return drill_across(layer_totals, ["year_month"]).select(
        "year_month",
        *[coalesce_zero(f"{name}_rows").alias(f"{name}_rows") for name in layer_names],
        *[
            coalesce_zero(f"{name}_amount")
            .cast(MONEY_TOTAL_TYPE)
            .alias(f"{name}_amount")
            for name in layer_names
        ],
    )


def monthly_control_totals(gold: Gold) -> DataFrame:
    """Return control totals per business area for every month present in any monthly mart."""
    measures = "order_line_cnt sales_amount returns_amount movement_cnt visit_cnt prescriptions_cnt case_cnt".split()
    # logical_error_cnt also covers superseded reports, so requesting it retains months that have no other data.
    return evaluate_measures(
        gold, [*measures, "logical_error_cnt"], ["month_start"]
    ).drop("logical_error_cnt")


def sales_fact_by_month(silver: Silver) -> DataFrame:
    """Summarize the sales fact by month: total, duplicate and unknown-customer line counts, and net amount."""
    return _aggregate_by_month(
        silver.select(
            FCT_SALES,
            "order_date",
            "date_key",
            "is_src_duplicate",
            "customer_ref_key",
            "line_amount",
        ),
        FCT_SALES.keyed_day(),
        line_cnt=count("*"),
        duplicate_cnt=count_if("is_src_duplicate"),
        unknown_customer_cnt=count_if(col("customer_ref_key") == UNKNOWN_KEY),
        net_amount=F.sum("line_amount").cast(MONEY_TOTAL_TYPE),
    )


def reload_impact(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare line and unknown-customer counts from :func:`sales_fact_by_month` before and after a reload."""
    snapshots = [
        df.selectExpr(
            "year_month",
            f"line_cnt AS lines_{suffix}",
            f"unknown_customer_cnt AS unknown_{suffix}",
        )
        for suffix, df in (("before", before_df), ("after", after_df))
    ]
    comparison_df = drill_across(snapshots, ["year_month"]).fillna(0)
    return comparison_df.select(
        "year_month", "lines_before", "lines_after", "unknown_before", "unknown_after"
    )


def with_previous_keys(
    current_df: DataFrame, previous_df: DataFrame, fact: Fact
) -> DataFrame:
    """Add a ``<key>_before`` column per foreign key with its value in a previous snapshot, or null for new rows."""
    previous_keys = [col(link.key).alias(f"{link.key}_before") for link in fact.links]
    return current_df.join(
        previous_df.select("row_key", *previous_keys), "row_key", "left"
    )


def find_restatements(
    warehouse: Warehouse, mart: Mart | CombinedMart, figures: Sequence[str]
) -> DataFrame:
    """Return mart rows whose metrics differ from the snapshot saved by a gold load, with old and new values.

    Marts report history using the current golden records, so published months change when dimension members are
    reassigned, merged or split.
    """
    previous_df = warehouse.gold.earlier[mart.name].read()
    current_df = warehouse.gold.table(mart.name)
    return diff_totals(
        previous_df, current_df, [mart.period_columns[0], *mart.grain], figures
    )


def mart_summary_by_month(gold: Gold) -> DataFrame:
    """Return the row count, primary metric total and latest load id per mart, month and region.

    For a mart without a region column, the region comes from the account dimension, falling back to the warehouse
    dimension if the mart has no account key.
    """
    summaries = []
    for mart in ALL_MARTS.values():
        mart_df = gold.table(mart.name)
        metric = next(name for name in PRIMARY_METRICS if name in mart_df.columns)
        region_dims = [
            dim
            for dim in (GOLD_DIM_CLIENT_ACCOUNT, GOLD_DIM_WAREHOUSE)
            if dim.dimension.key in mart.grain
        ]
        location_key = region_dims[0].dimension.key if region_dims else "region"
        day = (
            when(col("date_key") != UNKNOWN_KEY, col("calendar_date"))
            if mart.daily
            else col("month_start")
        )
        by_location = mart_df.groupBy(
            calendar_attribute("year_month", day), "load_id", location_key
        )
        totals_df = by_location.agg(
            count("*").alias("row_cnt"), F.sum(metric).alias("total")
        )
        lookups = [
            Lookup.by(gold.table(dim.name).select(location_key, "region"), location_key)
            for dim in region_dims[:1]
        ]
        by_region = look_up(totals_df, lookups).groupBy(
            lit(mart.name).alias("object_name"), "year_month", "region"
        )
        total = coalesce_zero(F.sum("total")).cast(MONEY_TOTAL_TYPE).alias("total")
        summaries.append(
            by_region.agg(
                F.sum("row_cnt").alias("row_cnt"),
                total,
                F.max("load_id").alias("load_id"),
            )
        )
    return union_by_name(summaries)


def fact_status(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return each stored fact's watermark and row counts: total, last written by ``load_id``, and unknown product."""
    counts_df = union_by_name(
        table.read().agg(
            lit(name).alias("object_name"),
            count("*").alias("row_cnt"),
            count_if(col("load_id") == load_id).alias("written_cnt"),
            count_if(col("product_ref_key") == UNKNOWN_KEY).alias(
                "unknown_product_cnt"
            ),
        )
        for name, table in warehouse.silver.facts.items()
        if table.exists()
    )
    return counts_df.join(
        warehouse.watermarks.read().select("object_name", "watermark"),
        "object_name",
        "left",
    )


def snapshot_partition_files(fact: PartitionedTable) -> DataFrame:
    """Return a materialized list of the fact table's current data files."""
    return materialize(fact.read().select(input_file_name().alias("file")).distinct())


def partition_rewrite_stats(
    fact: PartitionedTable, previous_files_df: DataFrame, load_id: str
) -> DataFrame:
    """Return each partition's row count, the number of rows written by a load, and whether it was rewritten.

    ``previous_files_df`` is the result of :func:`snapshot_partition_files` from before the load. High write
    amplification (many rows rewritten for few written) suggests using smaller partitions.
    """
    by_file = (
        fact.read()
        .withColumn("file", input_file_name())
        .groupBy(fact.partition, "file")
    )
    counts_df = by_file.agg(
        count("*").alias("rows"), count_if(col("load_id") == load_id).alias("written")
    )
    removed_files_df = previous_files_df.join(counts_df, "file", "left_anti")
    partition_value = (
        regexp_extract("file", rf"/{fact.partition}=(-?\d+)/[^/]*$", 1)
        .cast("int")
        .alias(fact.partition)
    )
    by_partition = union_by_name(
        [counts_df, removed_files_df.select(partition_value)]
    ).groupBy(fact.partition)
    sums = F.sum("rows").alias("row_cnt"), F.sum("written").alias("written_cnt")
    return by_partition.agg(*sums, bool_or(isnull("file")).alias("is_rewritten")).where(
        "row_cnt > 0"
    )


def current_row_counts(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Count current rows in the given silver tables. Unlike the load log's counts, this excludes closed versions."""
    silver = warehouse.silver
    tables = {
        name: (
            silver.facts[name].read()
            if name in silver.facts
            else silver.dimensions[name].current()
        )
        for name in table_names
    }
    row_count = count("*").alias("current_cnt")
    return union_by_name(
        df.agg(lit(name).alias("object_name"), row_count) for name, df in tables.items()
    )


def load_history(
    warehouse: Warehouse, load_id: str | None = None, object_name: str | None = None
) -> DataFrame:
    """Return the load log with each fact's current watermark and the load that set it.

    The log can be filtered by load or by table.
    """
    watermarks_df = warehouse.watermarks.read().drop("modified_at")
    return warehouse.log.read(load_id, object_name).join(
        watermarks_df, "object_name", "left"
    )


def bronze_ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize each bronze table by ingestion run."""
    tables = {
        name: table.read()
        for name, table in warehouse.bronze.tables.items()
        if table.exists()
    }
    audit_df = union_by_name(
        df.select(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("width"),
            *AUDIT_COLUMNS,
            "row_id",
            "updated_at",
        )
        for name, df in tables.items()
    )
    return audit_df.groupBy("table_name", *AUDIT_COLUMNS).agg(
        count("*").alias("row_cnt"),
        F.max("width").alias("column_cnt"),
        F.max("row_id").alias("max_row_id"),
        F.max("updated_at").alias("max_updated_at"),
    )


def bronze_growth(warehouse: Warehouse, run_ids: Mapping[str, str]) -> DataFrame:
    """Count each bronze table's rows in total and per run; ``run_ids`` maps output column names to run ids."""
    run_counts = [
        count_if(col("processor_run_id") == run_id).alias(column)
        for column, run_id in run_ids.items()
    ]
    aggregations = [
        count("*").alias("total_rows"),
        *run_counts,
        F.max("row_id").alias("max_row_id"),
    ]
    return union_by_name(
        table.read().agg(lit(name).alias("table_name"), *aggregations)
        for name, table in warehouse.bronze.tables.items()
        if table.exists()
    )
