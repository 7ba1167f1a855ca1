"""Data-quality checks on the operational tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from pestle.functions.amounts import safe_divide_decimal, sum_where
from pestle.operators.joins import Lookup, look_up, union_by_name
from pestle.operators.ordering import with_preceding_max, seeded_sample
from pestle.runtime import create_local_df, materialize
from pestle.sources.readers import Source
from pestle.sources.schemas import PRODUCTS, SOURCE_TABLES, TRANSACTION_TABLES

# Maps each table's foreign key columns to the master tables they reference.
RELATIONSHIPS = {
    "sales_orders": {
        "customer_id": "customers",
        "product_id": "products",
        "warehouse_id": "warehouses",
        "employee_id": "employees",
    },
    "inventory_movements": {"warehouse_id": "warehouses", "product_id": "products"},
    "doctor_visits": {"doctor_id": "doctors", "employee_id": "employees"},
    "prescriptions": {"doctor_id": "doctors"},
    "adverse_events": {"product_id": "products", "reporter_doctor_id": "doctors"},
    "warehouses": {"owner_customer_id": "customers"},
    "employees": {"manager_id": "employees"},
}

DOCUMENT_NUMBER_PATTERN = r"^[0-9]{1,18}\z"


def referential_integrity(
    source: Source, relationships: Mapping[str, Mapping[str, str]] = RELATIONSHIPS
) -> DataFrame:
    """Count null and orphaned foreign keys per relationship.

    Each table is scanned once and pre-aggregated by id, so only distinct ids are joined to the master tables.
    """
    reference_dfs, zero_counts = [], []
    for table, columns in relationships.items():
        labels = {column: f"{table}.{column}" for column in columns}
        foreign_keys = [
            struct(
                lit(labels[column]).alias("relationship"),
                lit(master).alias("master"),
                col(column).alias("id"),
            )
            for column, master in columns.items()
        ]
        reference_dfs.append(source.read(table).select(inline(array(*foreign_keys))))
        zero_counts.extend((label, 0) for label in labels.values())
    counts_df = (
        union_by_name(reference_dfs)
        .groupBy("relationship", "master", "id")
        .agg(count("*").alias("row_cnt"))
    )
    master_ids_df = union_by_name(
        source.read(master).select(
            lit(master).alias("master"),
            col(SOURCE_TABLES[master].business_id).alias("id"),
        )
        for master in sorted(
            {
                master
                for columns in relationships.values()
                for master in columns.values()
            }
        )
    )
    joined_df = counts_df.join(
        master_ids_df.distinct().withColumn("is_known", lit(True)),
        ["master", "id"],
        "left",
    )
    zero_counts_df = create_local_df(
        source.spark, zero_counts, "relationship string, row_cnt bigint"
    )
    return (
        union_by_name([joined_df, zero_counts_df])
        .groupBy("relationship")
        .agg(
            F.sum("row_cnt").alias("total_rows"),
            sum_where(isnull("id"), "row_cnt").alias("null_keys"),
            sum_where(isnotnull("id") & isnull("is_known"), "row_cnt").alias(
                "orphan_rows"
            ),
        )
        .withColumn(
            "orphan_pct",
            safe_divide_decimal(col("orphan_rows") * 100, col("total_rows"), 5, 2),
        )
    )


def duplicate_profile(source: Source) -> DataFrame:
    """Count duplicates per table: business keys with multiple rows, or customers and doctors with multiple ids."""
    group_size = count("*").alias("size")
    group_sizes = {
        table.name: source.read(table.name).groupBy(table.business_id).agg(group_size)
        for table in (PRODUCTS, *TRANSACTION_TABLES)
    }
    by_company = (
        source.read("customers").where("edrpou IS NOT NULL").groupBy(rtrim("edrpou"))
    )
    by_person = source.read("doctors").groupBy(
        *map(rtrim, ["last_name", "first_name", "middle_name", "city"])
    )
    group_sizes["customers"] = by_company.agg(
        count_distinct("customer_id").alias("size")
    )
    group_sizes["doctors"] = by_person.agg(count_distinct("doctor_id").alias("size"))
    return union_by_name(
        sizes_df.where("size > 1").agg(
            lit(table).alias("table_name"),
            count("*").alias("keys_affected"),
            F.sum("size").alias("rows_affected"),
        )
        for table, sizes_df in group_sizes.items()
    )


def conflicting_order_lines(source: Source) -> DataFrame:
    """Return duplicated order lines and the columns in which their duplicates differ."""
    lines_df = source.read("sales_orders")
    key = "order_line_id"
    # Duplicates are rare, so find them from the key column alone and run the wide comparison only on those rows.
    duplicate_keys_df = materialize(
        lines_df.groupBy(key).agg(count("*").alias("row_cnt")).where("row_cnt > 1")
    )
    duplicates_df = look_up(
        lines_df, [Lookup.by(duplicate_keys_df, key)], spread_by=["row_id"]
    ).where("row_cnt IS NOT NULL")

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    compare_cols = sorted(
        set(lines_df.columns) - {key, "row_id", "created_at", "updated_at"}
    )
    return duplicates_df.groupBy(key, "row_cnt").agg(
        F.min("row_id").alias("kept_row_id"),
        concat_ws(
            ",", *[when(has_conflict(column), column) for column in compare_cols]
        ).alias("differing_columns"),
        array_join(sort_array(collect_set("status")), ",").alias("statuses"),
        F.min("line_amount").alias("min_amount"),
        F.max("line_amount").alias("max_amount"),
    )


def late_arrivals(source: Source) -> DataFrame:
    """Count late-arriving rows per table and lag in whole days.

    A row is late if its ``updated_at`` is at or before the maximum of the preceding rows. An incremental load may
    miss such rows; the lags show which lookback window would capture them.
    """
    timestamps_df = union_by_name(
        source.read(table.name).select(
            lit(table.name).alias("table_name"), "row_id", "updated_at"
        )
        for table in TRANSACTION_TABLES
    )
    return (
        with_preceding_max(
            timestamps_df, "row_id", "updated_at", "newest", within=["table_name"]
        )
        .where("updated_at <= newest")
        .groupBy(
            "table_name",
            expr("extract(DAY FROM newest - updated_at)").alias("lag_days"),
        )
        .agg(count("*").alias("late_rows"), F.min("row_id").alias("first_row_id"))
    )


def check_id_sequences(source: Source) -> DataFrame:
    """Report malformed ids, sequence gaps and the next available id per table and id prefix."""
    ids_df = union_by_name(
        source.read(table.name).select(
            lit(table.name).alias("table_name"), col(table.business_id).alias("id")
        )
        for table in TRANSACTION_TABLES
    )
    parsed_df = ids_df.distinct().selectExpr(
        "*", "split_part(id, '-', 1) AS prefix", "split_part(id, '-', 2) AS digits"
    )
    sequence_number = when(
        col("digits").rlike(DOCUMENT_NUMBER_PATTERN), col("digits").cast("bigint")
    )
    return (
        parsed_df.select("table_name", "prefix", sequence_number.alias("number"))
        .groupBy("table_name", "prefix")
        .agg(
            count("*").alias("id_cnt"),
            count_if(isnull("number")).alias("malformed_cnt"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            (F.max("number") - F.min("number") + 1 - count_distinct("number")).alias(
                "unused_cnt"
            ),
        )
        .withColumn(
            "next_id",
            when(
                isnotnull("max_number"),
                format_string("%s-%09d", "prefix", col("max_number") + 1),
            ),
        )
    )


def sample_orders_for_audit(source: Source, size: int, seed: int) -> DataFrame:
    """Return a sample of order lines that an auditor can reproduce from the seed.

    Lines are deduplicated first, so duplicates do not increase a line's probability of being selected.
    """
    columns = [
        "order_line_id",
        "row_id",
        "order_date",
        "customer_id",
        "product_id",
        "line_amount",
    ]
    return seeded_sample(
        source.survivors("sales_orders").select(*columns), "order_line_id", size, seed
    )
