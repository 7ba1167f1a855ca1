"""Tests for source readers, table storage and CSV export."""

import csv
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, expr, lit

from pestle import runtime
from pestle.operators.schema import SchemaMismatchError
from pestle.runtime import create_local_df, get_checkpoint_dir, staged
from pestle.sources.csv_files import CSV_OPTIONS, read_csv, write_csv
from pestle.sources.readers import FileSource, JdbcSource
from pestle.sources.table import PartitionedTable, Table
from tests.support import MemorySource, list_data_files, collect_sorted_tuples


def make_monthly_df(spark, *records):
    return create_local_df(spark, records, "id string, value int, month int")


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(create_local_df(spark, [(1, 2)], "a int, b int"))
    table.append(create_local_df(spark, [(4, 3)], "b int, a int"))
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.append(create_local_df(spark, [(5, 6, 7)], "a int, d int, c int"))
    assert (exc_info.value.missing, exc_info.value.extra) == (["b"], ["c", "d"])
    assert collect_sorted_tuples(table.read()) == [(1, 2), (3, 4)]


def test_add_column_is_idempotent_and_does_not_rewrite_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).overwrite(create_local_df(spark, [(1,)], "a int"))
    files_before = list_data_files(tmp_path)
    Table(spark, str(tmp_path)).add_column("b", "string")
    files_after = list_data_files(tmp_path)
    Table(spark, str(tmp_path)).add_column("b", "string")
    assert files_before < files_after == list_data_files(tmp_path)
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [(1, None)]


def test_failed_overwrite_leaves_partitioned_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "month", rebalance=False)
    table.overwrite(make_monthly_df(spark, ("a", 1, 1), ("b", 0, 2)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            table.read().withColumn("value", expr("CAST(5 DIV value AS int)"))
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1, 1), ("b", 0, 2)]


def test_failed_overwrite_leaves_unpartitioned_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "plain"))
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(table.read().selectExpr("5 DIV id AS id"))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.overwrite(table.read().selectExpr("id + 5 AS moved"))
    assert collect_sorted_tuples(spark.read.parquet(table.path), "moved") == [
        (5,),
        (6,),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["plain"]


def test_read_partitions_returns_requested_partitions_with_added_column(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), "month")
    table.overwrite(make_monthly_df(spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 12)))
    table.add_column("note", "string")
    reopened = PartitionedTable(spark, str(tmp_path), "month")
    assert collect_sorted_tuples(reopened.read_partitions([1, 12, 99])) == [
        ("a", 1, None, 1),
        ("c", 3, None, 12),
    ]
    assert reopened.read_partitions([]).dtypes == reopened.read().dtypes


def test_missing_or_truncated_metadata_file_reads_as_empty(spark, tmp_path):
    metadata_path = tmp_path / "note.json"
    assert runtime.read_metadata_file(spark, str(metadata_path)) == {}
    metadata_path.write_text('{"through": 1')
    assert runtime.read_metadata_file(spark, str(metadata_path)) == {}
    runtime.write_note(spark, str(metadata_path), {"through": 12})
    assert runtime.read_metadata_file(spark, str(metadata_path)) == {"through": 12}


def test_metrics_fall_back_to_checkpointed_rows_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "METRICS_WAIT_SECONDS", 0)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    assert runtime.checkpoint_with_metrics(spark.range(4), total="sum(id)")[1] == {
        "total": 6
    }


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    PartitionedTable(spark, str(tmp_path), "month").overwrite(make_monthly_df(spark))
    reopened = PartitionedTable(spark, str(tmp_path), "month")
    assert (
        reopened.exists()
        and reopened.read().dtypes == make_monthly_df(spark).dtypes
        and reopened.read().isEmpty()
    )


def test_csv_export_is_readable_by_standard_parser_and_overwrites_previous_export(
    spark, tmp_path
):
    texts = [
        'say "hi", twice',
        "a\\",
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        "NULL",
        "💊",
        None,
    ]
    df = create_local_df(spark, enumerate(texts), "n int, text string")
    write_csv(df.withColumn("text", lit("outdated")), str(tmp_path))
    write_csv(df, str(tmp_path), rows_per_file=3)
    actual = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            actual |= {int(row["n"]): row["text"] for row in csv.DictReader(csv_file)}
    assert actual == {n: text or "" for n, text in enumerate(texts)}
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_tuples(df)


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_csv_source_applies_declared_schema(spark, odd_folder, tmp_path):
    visits_df = FileSource(spark, odd_folder).read("doctor_visits")
    write_csv(visits_df, str(tmp_path / "doctor_visits.csv"))
    csv_df = FileSource(
        spark, str(tmp_path), "csv", CSV_OPTIONS | {"multiLine": "true"}
    ).read("doctor_visits")
    assert csv_df.dtypes == visits_df.dtypes
    typed_columns = ["row_id", "visit_date", "duration_min"]
    assert collect_sorted_tuples(csv_df, *typed_columns) == collect_sorted_tuples(
        visits_df, *typed_columns
    )


def test_jdbc_read_is_partitioned_by_row_id(spark, monkeypatch):
    # No real database is used: the mock records each request and returns stub rows.
    requests = []
    expected_df = MemorySource(spark, warehouses=[{"warehouse_id": "W"}]).read(
        "warehouses"
    )

    def mock_load(_, **options):
        requests.append(options)
        if "query" in options:
            return create_local_df(spark, [(5, 900)], "low_id int, high_id int")
        return expected_df.withColumn("row_id", col("row_id").cast("int")).withColumn(
            "internal", lit(1)
        )

    monkeypatch.setattr(JdbcSource, "_load", mock_load)
    actual_df = JdbcSource(
        spark, {"url": "jdbc:example:erp"}, "erp", connections=4
    ).read("warehouses")
    partition_options = {
        "partitionColumn": "row_id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert requests[-1] == {"dbtable": "erp.warehouses", **partition_options}
    assert actual_df.dtypes == expected_df.dtypes


def test_staging_directory_is_removed_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
        assert staged_df.count() == 3 and staging_dir.exists()
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
