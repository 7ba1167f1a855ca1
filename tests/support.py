"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet

from pestle.plans.silver import DIMENSIONS
from pestle.runtime import create_local_df
from pestle.sources.readers import Source
from pestle.sources.schemas import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2025, 1, 1)
ALL_DIMENSION_NAMES = [dimension.name for dimension in DIMENSIONS]
ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "smallint": pyarrow.int16(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(18,4)": pyarrow.decimal128(18, 4),
    "decimal(18,2)": pyarrow.decimal128(18, 2),
    "decimal(5,2)": pyarrow.decimal128(5, 2),
}


def get_column_types(table):
    return dict(column.split() for column in SCHEMAS[table].split(", "))


def fill_record_defaults(table, records):
    """Expand partial records to the table schema, defaulting to sequential row ids, fixed timestamps and nulls."""
    rows = [
        {"row_id": n, "created_at": DEFAULT_TIMESTAMP, "updated_at": DEFAULT_TIMESTAMP}
        | record
        for n, record in enumerate(records, 1)
    ]
    return [{name: row.get(name) for name in get_column_types(table)} for row in rows]


def write_file(path, table, records):
    schema = pyarrow.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in get_column_types(table).items()}
    )
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(fill_record_defaults(table, records), schema), path
    )


def write_tables(folder, **tables):
    for table in SCHEMAS:
        write_file(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


class MemorySource(Source):
    """In-memory source built from lists of partial records. Unspecified tables are empty."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.tables = tables

    def read(self, table):
        records = [
            list(row.values())
            for row in fill_record_defaults(table, self.tables.get(table, []))
        ]
        return create_local_df(self.spark, records, SCHEMAS[table])


def _order(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples, sorted by their non-float values with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_order
    )


def assert_same_rows(actual, expected):
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, wanted):
    both_floats = isinstance(actual, float) and isinstance(wanted, float)
    return (
        math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-7)
        if both_floats
        else actual == wanted
    )


def run_sql(folder, statement):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df, folder, statement):
    columns, expected = run_sql(folder, statement)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def read_column_types(path):
    """Read each query's published schema from a file that lists the columns below the query name."""
    blocks = (
        block.splitlines()
        for block in Path(path).read_text(encoding="utf-8").split("\n\n")
    )
    return {
        name: [tuple(column.split()) for line in lines for column in line.split(";")]
        for name, *lines in blocks
    }


def list_data_files(folder):
    """List the non-hidden Parquet files under a folder. File names are unique per write, so equal sets mean no rewrite."""
    return {
        path
        for path in Path(folder).rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(folder)}"
    }


def count_scanned_rows(df):
    """Execute a shuffle-free plan and return the output row count of its first scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records its jobs wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_written_rows(spark, action):
    """Run an action and return the number of rows its jobs wrote to files."""
    return sum(stage.outputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
