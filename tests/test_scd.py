from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pestle.load import LoadContext
from pestle.operators.scd import (
    InvalidSnapshotError,
    current_rows,
    merge_snapshot,
    create_dimension,
)
from pestle.operators.schema import SchemaMismatchError
from pestle.runtime import checkpoint, create_local_df
from pestle.sources.dimension_table import DimensionTable
from tests.support import list_data_files, collect_sorted_tuples

T1, T2, T3, T4 = (datetime(2025, month, 1) for month in (1, 2, 3, 4))
INITIAL_START_DATE = datetime(2000, 1, 1)
SNAPSHOTS = {
    T1: {"A": 10, "B": 20, "C": 30},
    T2: {"A": 10, "B": 25, "D": 40},
    T3: {"A": 10, "B": 25, "C": 30, "D": 40},
}
SNAPSHOT_STRATEGY = st.dictionaries(
    st.sampled_from(["a", "b", "", "N/A"]), st.sampled_from([1, 2, None])
)
VERSION_COLUMNS = ("id", "thing_key", "value", "start_date", "end_date", "is_deleted")


def make_snapshot(spark, members):
    return create_local_df(
        spark,
        members.items() if isinstance(members, dict) else members,
        "id string, value int",
    )


def make_load(load_time):
    return LoadContext(f"load-{load_time.month}", load_time)


def build_merged_table(spark, path, load_times=SNAPSHOTS, keep_history=True):
    table = DimensionTable(spark, str(path), "thing_key", ["id"], keep_history)
    for load_time in load_times:
        assert table.merge(
            make_snapshot(spark, SNAPSHOTS[load_time]), make_load(load_time)
        )
    return table


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("things")


@pytest.fixture(scope="module")
def things(spark, folder):
    return build_merged_table(spark, folder)


def test_scd2_tracks_updates_deletes_and_reinserts(things):
    assert collect_sorted_tuples(
        things.read(), *VERSION_COLUMNS, "load_id", "modified_by"
    ) == [
        ("A", 1, 10, T1, None, False, "load-1", None),
        ("B", 2, 20, T1, T2, False, "load-1", "load-2"),
        ("B", 2, 25, T2, None, False, "load-2", None),
        ("C", 3, 30, T1, T2, True, "load-1", "load-2"),
        ("C", 3, 30, T3, None, False, "load-3", None),
        ("D", 4, 40, T2, None, False, "load-2", None),
        ("N/A", -1, 0, INITIAL_START_DATE, None, False, "seed", None),
    ]
    assert things.read().select("row_key").distinct().count() == 7


def test_merging_unchanged_snapshot_writes_nothing(spark, things, folder):
    files_before = list_data_files(folder)
    assert not things.merge(make_snapshot(spark, SNAPSHOTS[T3]), make_load(T3))
    assert not things.merge(make_snapshot(spark, SNAPSHOTS[T3]), make_load(T4))
    assert list_data_files(folder) == files_before


@pytest.mark.parametrize(
    ("members", "time", "complaint"),
    [
        ([], T4, "empty"),
        ([("A", 1), (None, 2)], T4, "1 null"),
        ([("A", 1), ("A", 1)], T4, "1 repeated"),
        (SNAPSHOTS[T3] | {"C": 31}, T3, "already have a version"),
        (SNAPSHOTS[T2], T2, "already have a version"),
    ],
)
def test_rejects_invalid_snapshot_before_writing(
    spark, things, folder, members, time, complaint
):
    files_before = list_data_files(folder)
    with pytest.raises(InvalidSnapshotError, match=complaint):
        things.merge(make_snapshot(spark, members), make_load(time))
    assert list_data_files(folder) == files_before


def test_rejects_snapshot_with_schema_mismatch(spark, things):
    with pytest.raises(
        SchemaMismatchError, match=r"missing \['value'\], extra \['price'\]"
    ):
        things.merge(
            make_snapshot(spark, SNAPSHOTS[T3]).toDF("id", "price"), make_load(T4)
        )


def test_allow_empty_accepts_empty_snapshot(spark, things):
    result = merge_snapshot(
        things.read(),
        make_snapshot(spark, []),
        "thing_key",
        ["id"],
        make_load(T4),
        allow_empty=True,
    )
    assert collect_sorted_tuples(current_rows(result.rows), "thing_key") == [(-1,)]


def test_scd1_soft_deletes_and_restores_members(spark, tmp_path):
    table = build_merged_table(spark, tmp_path, [T1, T2], keep_history=False)
    assert collect_sorted_tuples(
        table.current().where("is_deleted"), "id", "value", "modified_at"
    ) == [("C", 30, T2)]
    assert not table.merge(make_snapshot(spark, SNAPSHOTS[T2]), make_load(T3))
    table.merge(make_snapshot(spark, SNAPSHOTS[T3]), make_load(T3))
    assert collect_sorted_tuples(table.read(), *VERSION_COLUMNS, "modified_at") == [
        ("A", 1, 10, T1, None, False, None),
        ("B", 2, 25, T1, None, False, T2),
        ("C", 3, 30, T1, None, False, T3),
        ("D", 4, 40, T2, None, False, None),
        ("N/A", -1, 0, INITIAL_START_DATE, None, False, None),
    ]


def test_merge_preserves_closed_versions_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    table = build_merged_table(spark, tmp_path, [T1, T2])
    table.merge(
        make_snapshot(spark, {"A": 11, "B": 25, "D": 40}), make_load(T2.replace(day=20))
    )
    february_files = list_data_files(tmp_path / "closed_in=202502")
    table.merge(make_snapshot(spark, {"A": 12, "B": 25, "D": 40}), make_load(T3))
    assert (
        february_files
        and list_data_files(tmp_path / "closed_in=202502") == february_files
    )
    closed_df = table.read().where("end_date IS NOT NULL")
    assert collect_sorted_tuples(closed_df, "id", "value") == [
        ("A", 10),
        ("A", 11),
        ("B", 20),
        ("C", 30),
    ]


def test_collapse_history_preserves_keys_and_is_idempotent(spark, tmp_path):
    table = build_merged_table(spark, tmp_path, [T1, T2])
    table.collapse_history()
    files_before = list_data_files(tmp_path)
    table.collapse_history()
    assert list_data_files(tmp_path) == files_before
    assert collect_sorted_tuples(table.read(), "id", "thing_key") == [
        ("A", 1),
        ("B", 2),
        ("D", 4),
        ("N/A", -1),
    ]


def test_collapse_history_persists_after_reopen_and_does_not_reuse_keys(
    spark, tmp_path
):
    table = build_merged_table(spark, tmp_path, [T1])
    table.merge(make_snapshot(spark, {"A": 10}), make_load(T2))
    table.collapse_history()
    reopened = DimensionTable(spark, str(tmp_path), "thing_key", ["id"])
    reopened.merge(make_snapshot(spark, {"A": 11, "E": 50}), make_load(T3))
    assert collect_sorted_tuples(reopened.read(), "id", "thing_key", "value") == [
        ("A", 1, 11),
        ("E", 4, 50),
        ("N/A", -1, 0),
    ]


@pytest.mark.parametrize("keep_history", [True, False])
def test_rejects_empty_initial_snapshot(spark, tmp_path, keep_history):
    with pytest.raises(InvalidSnapshotError, match="empty"):
        build_merged_table(spark, tmp_path, [], keep_history).merge(
            make_snapshot(spark, []), make_load(T1)
        )
    assert not list_data_files(tmp_path)


def test_added_column_is_tracked_in_subsequent_merges(spark, tmp_path):
    build_merged_table(spark, tmp_path, [T1]).add_column("colour", "string")
    reopened = DimensionTable(spark, str(tmp_path), "thing_key", ["id"])
    snapshot_df = make_snapshot(spark, SNAPSHOTS[T1]).selectExpr(
        "*", "IF(id = 'A', 'red', NULL) AS colour"
    )
    reopened.merge(snapshot_df, make_load(T2))
    versions_df = reopened.read().where("thing_key > 0")
    assert collect_sorted_tuples(versions_df, "id", "colour") == [
        ("A", None),
        ("A", "red"),
        ("B", None),
        ("C", None),
    ]


def test_null_equals_sentinel_value_unless_strict_nulls(spark):
    null_df = make_snapshot(spark, {"A": None})
    sentinel_df = make_snapshot(spark, {"A": -1})
    dimension_df = merge_snapshot(
        create_dimension(null_df, "thing_key"),
        null_df,
        "thing_key",
        ["id"],
        make_load(T1),
    ).rows
    assert not merge_snapshot(
        dimension_df, sentinel_df, "thing_key", ["id"], make_load(T2)
    ).has_changes
    assert (
        merge_snapshot(
            dimension_df,
            sentinel_df,
            "thing_key",
            ["id"],
            make_load(T2),
            strict_nulls=True,
        ).changed
        == 1
    )


def test_self_reference_to_new_parent_resolves_without_extra_version(spark, tmp_path):
    table = DimensionTable(spark, str(tmp_path), "person_key", ["id"])
    snapshots = {
        T1: [("m", "m"), ("x", "gone")],
        T2: [("a", "z"), ("m", "z"), ("x", None), ("z", "m")],
    }
    for load_time, employees in snapshots.items():
        table.merge(
            create_local_df(spark, employees, "id string, boss string"),
            make_load(load_time),
            {"boss_key": "boss"},
        )
    assert collect_sorted_tuples(
        table.read().where("person_key > 0"),
        "id",
        "person_key",
        "start_date",
        "boss_key",
    ) == [
        ("a", 3, T2, 4),
        ("m", 1, T1, 1),
        ("m", 1, T2, 4),
        ("x", 2, T1, -1),
        ("z", 4, T2, 1),
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(SNAPSHOT_STRATEGY, min_size=4, max_size=4))
def test_history_reconstructs_every_snapshot_with_stable_surrogate_keys(
    spark, snapshots
):
    load_times = [T1, T2, T3, T4]
    dimension_df = create_dimension(make_snapshot(spark, []), "thing_key")
    for load_time, snapshot in zip(load_times, snapshots):
        result = merge_snapshot(
            dimension_df,
            make_snapshot(spark, snapshot),
            "thing_key",
            ["id"],
            make_load(load_time),
            allow_empty=True,
        )
        dimension_df = checkpoint(result.rows)
    versions = dimension_df.where("thing_key != -1").collect()
    for load_time, snapshot in zip(load_times, snapshots):
        active_rows = [
            row
            for row in versions
            if row.start_date <= load_time < (row.end_date or datetime.max)
        ]
        assert (
            len(active_rows) == len(snapshot)
            and {row.id: row.value for row in active_rows} == snapshot
        )
    surrogate_keys = sorted(
        key for _, key in {(row.id, row.thing_key) for row in versions}
    )
    assert surrogate_keys == list(range(1, len(set().union(*snapshots)) + 1))
