"""Crash recovery tests for table and partition overwrites, with failures injected before and after each operation."""

import shutil
from contextlib import contextmanager
from datetime import datetime
from itertools import count

import pytest

from pestle.jobs.bronze import AuditMetadata, append_to_bronze, copy_to_bronze
from pestle.jobs.silver import load_silver
from pestle.jobs.warehouse import Warehouse
from pestle.load import LoadContext
from pestle.operators.key_sets import KeySet
from pestle.plans.facts import FCT_VISIT
from pestle.runtime import create_local_df, materialize
from pestle.sources import folder
from pestle.sources.dimension_table import DimensionTable
from pestle.sources.fact_table import FactTable
from pestle.sources.table import PartitionedTable, Table
from tests.support import (
    ALL_DIMENSION_NAMES,
    MemorySource,
    list_data_files,
    collect_sorted_tuples,
)

OLD = [("old", 1), ("old", 2)]
NEW = [("new", 2), ("new", 3), ("new", 4)]
TABLE_FACTORIES = {
    "plain": Table,
    "partitioned": lambda spark, path: PartitionedTable(spark, path, "month"),
}
FAILURE_POINTS = [
    (folder, "write_note"),
    (folder, "move_file"),
    (folder.TableDirectory, "_truncate"),
    (folder.TableDirectory, "_truncate_partitions"),
]
# Two marker writes, the truncation and the first file move have completed. Each counts as two steps: before and after.
MID_MOVE_STEP = 7
# A partition overwrite starts with one extra operation: writing the manifest that lists the partitions.
PARTITIONS_COUNT = 3
PARTITIONS_EMPTIED = 5
AMID_THE_PARTITIONS = 9


class InjectedFailure(OSError):
    """Simulated I/O error injected by the tests."""


@contextmanager
def at_each_moment(callback):
    """Call ``callback`` with an incrementing step number before and after each file operation of an overwrite."""
    step_counter = count()

    def instrument(operation):
        def wrapper(*args):
            callback(next(step_counter))
            operation(*args)
            callback(next(step_counter))

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, attr_name in FAILURE_POINTS:
            patch.setattr(target, attr_name, instrument(getattr(target, attr_name)))
        yield


@contextmanager
def failing_at(failure_step):
    def inject_failure(step):
        if step == failure_step:
            raise InjectedFailure

    with pytest.raises(InjectedFailure), at_each_moment(inject_failure):
        yield


def rows(spark, records, column_name="state"):
    return create_local_df(spark, records, f"{column_name} string, month int")


@pytest.mark.parametrize("kind", TABLE_FACTORIES.values(), ids=TABLE_FACTORIES)
def test_overwrite_is_atomic_and_table_stays_writable_after_crash_at_any_step(
    spark, tmp_path, kind
):
    live_dir, crash_snapshots = tmp_path / "live", []
    kind(spark, f"{live_dir}/table").overwrite(rows(spark, OLD, "earlier_name"))
    with at_each_moment(
        lambda step: crash_snapshots.append(
            shutil.copytree(live_dir, tmp_path / str(step))
        )
    ):
        kind(spark, f"{live_dir}/table").overwrite(rows(spark, NEW))
    assert [path.name for path in live_dir.iterdir()] == ["table"] and len(
        crash_snapshots
    ) > MID_MOVE_STEP + 3

    for step, snapshot_dir in enumerate(crash_snapshots):
        table, (expected, column_name) = kind(spark, f"{snapshot_dir}/table"), (
            (NEW, "state") if step else (OLD, "earlier_name")
        )
        assert (
            table.exists()
            and collect_sorted_tuples(table.read(), column_name, "month") == expected
        )
        table.append(rows(spark, [("plus", 2)], column_name))
        assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
            *expected,
            ("plus", 2),
        ]


@pytest.mark.parametrize("kind", TABLE_FACTORIES.values(), ids=TABLE_FACTORIES)
@pytest.mark.parametrize("fatal", [0, 1, 3, MID_MOVE_STEP])
def test_committed_staged_rows_survive_consecutive_failures(
    spark, tmp_path, kind, fatal
):
    table = kind(spark, str(tmp_path / "table"))
    table.overwrite(rows(spark, OLD))
    with failing_at(fatal):
        table.overwrite(rows(spark, NEW))
    expected = NEW if fatal else OLD
    assert collect_sorted_tuples(table.read()) == expected
    with failing_at(0):
        table.overwrite(rows(spark, []))
    assert collect_sorted_tuples(table.read()) == expected
    table.overwrite(table.read().where("month = 2"))
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
        (expected[0][0], 2)
    ]


def test_partially_deleted_old_data_is_never_read(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), "month")
    table.overwrite(rows(spark, OLD))
    with failing_at(2):
        table.overwrite(rows(spark, NEW))
    max(list_data_files(table.path)).unlink()
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read_partitions(range(5)))
        == NEW
    )


def test_partition_overwrite_is_atomic_after_crash_at_any_step(spark, tmp_path):
    initial_rows = [("old", 1), ("old", 2), ("other", 3)]
    incoming_rows = [("new", 2), ("newer", 2), ("new", 4)]
    live_dir, crash_snapshots = tmp_path / "live", []
    table = PartitionedTable(spark, f"{live_dir}/table", "month", rebalance=False)
    table.overwrite(rows(spark, initial_rows))
    untouched_fingerprint = table.fingerprints()[3]
    with at_each_moment(
        lambda step: crash_snapshots.append(
            shutil.copytree(live_dir, tmp_path / str(step))
        )
    ):
        table.replace_partitions(
            rows(spark, incoming_rows[:1]).union(rows(spark, incoming_rows[1:])), [1, 5]
        )
    assert [path.name for path in live_dir.iterdir()] == ["table"] and len(
        crash_snapshots
    ) > AMID_THE_PARTITIONS + 4
    fingerprints = table.fingerprints()
    assert fingerprints[3] == untouched_fingerprint

    for step, snapshot_dir in enumerate(crash_snapshots):
        table = PartitionedTable(spark, f"{snapshot_dir}/table", "month")
        is_committed = step >= PARTITIONS_COUNT
        expected = (
            sorted([*incoming_rows, ("other", 3)]) if is_committed else initial_rows
        )
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(table.read_partitions(range(6)))
            == expected
        )
        assert collect_sorted_tuples(table.read_partition(2)) == [
            (state,) for state, month in expected if month == 2
        ]
        assert sorted(table.partitions()) == (
            [1, 2, 3, 4] if is_committed else [1, 2, 3]
        )
        assert (table.fingerprints() == fingerprints) == is_committed
        table.append(rows(spark, [("plus", 2)]))
        assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
            *expected,
            ("plus", 2),
        ]


def test_partially_deleted_partitions_are_never_read_and_can_be_overwritten(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path / "table"), "month")
    table.overwrite(rows(spark, [*OLD, ("old", 3)]))
    with failing_at(PARTITIONS_COUNT):
        table.replace_partitions(rows(spark, NEW))
    max(list_data_files(table.path)).unlink()
    assert collect_sorted_tuples(table.read()) == [*NEW, ("old", 1)]
    assert collect_sorted_tuples(table.read("month int")) == [(1,), (2,), (3,), (4,)]
    table.overwrite(table.read().where("month < 3"))
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
        ("new", 2),
        ("old", 1),
    ]


@pytest.mark.parametrize(
    "fatal", [PARTITIONS_COUNT - 1, PARTITIONS_EMPTIED, AMID_THE_PARTITIONS]
)
def test_interrupted_merge_preserves_dimension_history(spark, tmp_path, fatal):
    def open_table():
        return DimensionTable(spark, str(tmp_path / "table"), "state_key", ["state"])

    def merge_snapshot(month):
        snapshot_df = rows(spark, [("changing", month), ("steady", 0)])
        return open_table().merge(
            snapshot_df, LoadContext("any", datetime(2026, month, 1))
        )

    def collect_members(versions_df):
        return collect_sorted_tuples(
            versions_df.where("state_key > 0"), "state", "state_key", "month"
        )

    old_version = ("changing", 1, 1)
    new_version = ("changing", 1, 2)
    unchanged_member = ("steady", 2, 0)
    merge_snapshot(1)
    with failing_at(fatal):
        merge_snapshot(2)
    is_committed = fatal >= PARTITIONS_COUNT
    assert collect_members(open_table().current()) == [
        new_version if is_committed else old_version,
        unchanged_member,
    ]
    assert collect_members(open_table().read()) == (
        [old_version, new_version, unchanged_member]
        if is_committed
        else [old_version, unchanged_member]
    )
    assert merge_snapshot(2) != is_committed
    assert collect_members(spark.read.parquet(str(tmp_path / "table"))) == [
        old_version,
        new_version,
        unchanged_member,
    ]


@pytest.mark.parametrize(
    "fatal", [PARTITIONS_COUNT - 1, PARTITIONS_EMPTIED, AMID_THE_PARTITIONS]
)
def test_interrupted_upsert_does_not_lose_or_duplicate_row_that_changes_partition(
    spark, tmp_path, fatal
):
    def open_table():
        return FactTable(spark, str(tmp_path / "table"), "month", "state")

    def upsert_into_month(month):
        updates_df = rows(spark, [("moving", month)])
        open_table().upsert(
            KeySet.stored(materialize, updates_df, ["state"]), lambda _: updates_df
        )

    unchanged_rows = [("staying", 1), ("staying too", 2)]
    open_table().overwrite(rows(spark, unchanged_rows))
    # The first append creates the index of appended IDs, so all steps counted below belong to the partition swap.
    open_table().append(rows(spark, [("moving", 1)]))
    with failing_at(fatal):
        upsert_into_month(2)
    assert collect_sorted_tuples(open_table().read()) == [
        ("moving", 2 if fatal >= PARTITIONS_COUNT else 1),
        *unchanged_rows,
    ]
    assert open_table().row_count() == 3
    upsert_into_month(3)
    assert collect_sorted_tuples(spark.read.parquet(open_table().path)) == [
        ("moving", 3),
        *unchanged_rows,
    ]


def test_loads_recover_from_interrupted_bronze_fact_and_watermark_writes(
    spark, warehouse
):
    def make_visit_source(visit_count):
        visit_dates = [datetime(2026, 1, day) for day in range(1, visit_count + 1)]
        records = [
            {
                "visit_id": str(visit_date.day),
                "visit_date": visit_date,
                "updated_at": visit_date,
            }
            for visit_date in visit_dates
        ]
        return MemorySource(spark, doctor_visits=records)

    def load_and_count_visits(**options):
        reopened_warehouse = Warehouse(spark, warehouse.root)
        load_silver(
            reopened_warehouse.bronze,
            reopened_warehouse,
            load_context,
            only=["fct_visit"],
            without=ALL_DIMENSION_NAMES,
            **options,
        )
        return len(collect_sorted_tuples(reopened_warehouse.silver.rows(FCT_VISIT)))

    load_context = LoadContext("any", datetime(2026, 8, 14))
    copy_to_bronze(
        make_visit_source(2),
        warehouse,
        AuditMetadata(load_context),
        only="doctor_visits",
    )
    with failing_at(MID_MOVE_STEP):
        copy_to_bronze(
            make_visit_source(4),
            warehouse,
            AuditMetadata(load_context),
            only="doctor_visits",
        )
    assert load_and_count_visits(force_full=True) == 4

    fact_table = warehouse.silver.facts["fct_visit"]
    with failing_at(MID_MOVE_STEP):
        fact_table.overwrite(fact_table.read())
    with failing_at(3):
        warehouse.watermarks.save("fct_visit", datetime(2026, 1, 3), load_context)
    assert collect_sorted_tuples(warehouse.watermarks.read(), "watermark") == [
        (datetime(2026, 1, 3),)
    ]
    append_to_bronze(
        make_visit_source(5),
        warehouse,
        AuditMetadata(load_context),
        only="doctor_visits",
    )
    assert load_and_count_visits() == 5
