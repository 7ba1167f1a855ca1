from pestle.operators import dedup
from pestle.operators.dedup import (
    deduplicate_by_key,
    select_golden_records,
    mark_latest_version,
    with_golden_id,
)
from pestle.plans.entities import same_firm
from pestle.plans.value_lists import DIM_FACILITY, DIM_SPECIALTY
from pestle.runtime import create_local_df, materialize
from tests.support import MemorySource, get_physical_plan, collect_sorted_tuples

CUSTOMERS = [
    ("C9", "7", "nine"),
    ("C10", " 7", None),
    ("C2", None, "two"),
    ("C3", " ", "three"),
    ("C4", "C2", "four"),
]


def test_deduplicate_keeps_first_row_and_flags_duplicates(spark):
    df = create_local_df(
        spark,
        [("a", 3), ("a", 1), ("a", 2), ("b", 4), (None, 6), (None, 5)],
        "id string, n int",
    )
    assert collect_sorted_tuples(deduplicate_by_key(df, ["id"], ["n"], "copied")) == [
        (None, 5, True),
        ("a", 1, True),
        ("b", 4, False),
    ]


def test_duplicates_are_dropped_before_single_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS key")
    plan = get_physical_plan(deduplicate_by_key(df, ["key"], ["id"], "copied"))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_null_version_is_never_marked_latest(spark):
    versions_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("a", None), ("b", None)], "id string, version int"
    )
    assert collect_sorted_tuples(
        mark_latest_version(versions_df, "id", "version", "latest").where("latest")
    ) == [("a", 2, True)]


def test_golden_record_takes_all_columns_from_lexicographically_smallest_id(spark):
    customers_df = create_local_df(
        spark, CUSTOMERS, "customer_id string, edrpou string, name string"
    )
    accounts_df = select_golden_records(customers_df, "customer_id", same_firm())
    assert collect_sorted_tuples(
        accounts_df, "customer_id", "name", "duplicate_cnt"
    ) == [
        ("C10", None, 2),
        ("C2", "two", 1),
        ("C3", "three", 1),
        ("C4", "four", 1),
    ]
    golden_ids = dict(
        collect_sorted_tuples(
            with_golden_id(customers_df, "customer_id", same_firm()),
            "customer_id",
            "golden_id",
        )
    )
    assert golden_ids == {"C9": "C10", "C10": "C10", "C2": "C2", "C3": "C3", "C4": "C4"}


def test_golden_id_lookup_contains_only_groups_with_duplicates(spark, monkeypatch):
    lookup_sizes, original_look_up = [], dedup.look_up

    def spy_look_up(df, lookups, **kwargs):
        lookup_sizes.extend(lookup.table.count() for lookup in lookups)
        return original_look_up(df, lookups, **kwargs)

    monkeypatch.setattr(dedup, "look_up", spy_look_up)
    records_df = spark.range(1000).selectExpr("id", "id % 990 AS firm")
    assert collect_sorted_tuples(
        with_golden_id(records_df, "id", records_df.firm), "id", "golden_id"
    ) == [(n, n % 990) for n in range(1000)]
    assert lookup_sizes == [10]


def test_golden_record_uses_single_min_by_for_all_columns(spark):
    records_df = spark.range(6).selectExpr(
        "id", "id % 2 AS firm", "IF(id = 0, NULL, string(id)) AS `trade.name`"
    )
    golden_df = select_golden_records(records_df, "id", records_df.firm)
    assert collect_sorted_tuples(golden_df) == [(0, 0, None, 3), (1, 1, "1", 3)]
    assert (
        get_physical_plan(
            select_golden_records(records_df, "id", records_df.firm)
        ).count("partial_min_by")
        == 1
    )


def test_case_normalization_runs_only_on_distinct_spellings(spark):
    spellings = ["Clinic", " clinic ", "Clinic", "n/a", " ", None]
    source = MemorySource(
        spark, doctors=[{"specialty": text, "lpu_name": text} for text in spellings]
    )
    for dimension in (DIM_SPECIALTY, DIM_FACILITY):
        members_df = dimension.build(materialize(source.read("doctors")))
        assert "upper" not in get_physical_plan(members_df).rpartition("Exchange")[2]
        assert collect_sorted_tuples(members_df, *dimension.natural_key, "name") == [
            ("CLINIC", "Clinic")
        ]
