import random
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from pestle.operators import joins
from pestle.operators.joins import Lookup, drill_across, skew_join, look_up
from pestle.operators.point_in_time import (
    VERSIONS_PER_BUCKET,
    assign_time_buckets,
    point_in_time_join,
)
from pestle.runtime import estimate_size_bytes, create_local_df
from tests.support import get_physical_plan, collect_sorted_tuples


def run_skewed_lookup(spark):
    """Run a lookup on skewed join keys: a third are 7, a third are null, and the rest are unique (some unmatched)."""
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS int) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    return look_up(
        skewed_df,
        [Lookup(lookup_df, {"key": col("key")}, {"value": -1})],
        spread_by=["id"],
    )


def assert_all_rows_joined_correctly(result_df):
    mismatch_count_expr = "count_if(value != IF(key < 20000, key * 2, -1))"
    counts_df = result_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "count(value)", mismatch_count_expr
    )
    assert collect_sorted_tuples(counts_df) == [(30_000, 30_000, 30_000, 0)]


def test_small_lookup_table_is_broadcast(spark):
    result_df = run_skewed_lookup(spark)
    assert "hashpartitioning" not in get_physical_plan(result_df)
    assert_all_rows_joined_correctly(result_df)


def test_hot_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    spark, no_broadcast, no_coalescing
):
    result_df = run_skewed_lookup(spark)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_all_rows_joined_correctly(result_df)
    partition_sizes = [
        size
        for _, size in result_df.groupBy(spark_partition_id())
        .agg(count("value"))
        .collect()
    ]
    assert max(partition_sizes) < 1.2 * 30_000 / 8


def test_all_hot_keys_are_salted_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICES_PER_PARTITION", 500)
    df = spark.range(15_000).selectExpr("id", "id % 1500 AS key")
    hot_keys = joins._detect_hot_keys(
        df, {0: Lookup.by(df.select("key"), "key")}, ["id"]
    )
    assert {salt_count: len(keys) for salt_count, keys in hot_keys[0].items()} == {
        8: 1500
    }


def test_many_hot_keys_are_salted_without_inlining_them_in_plan(spark, no_broadcast):
    df = spark.range(6000).selectExpr("id", "nullif(id % 300, 0) AS key")
    result_df = look_up(
        df,
        [Lookup.by(spark.range(290).selectExpr("id AS key", "-id AS value"), "key")],
        ["id"],
    )
    assert "_salt" in get_physical_plan(result_df) and "INSET" not in get_physical_plan(
        result_df
    )
    assert collect_sorted_tuples(result_df, "id", "value") == [
        (n, -(n % 300) if 0 < n % 300 < 290 else None) for n in range(6000)
    ]


def test_skew_join_balances_partitions_when_key_is_hot_on_both_sides(
    spark, no_broadcast, no_coalescing
):
    inbound_df = spark.range(3000).selectExpr(
        "id AS src", "IF(id < 1000, 0, id) AS via"
    )
    outbound_df = spark.range(1500).selectExpr(
        "IF(id < 500, 0, id + 1000) AS via", "id AS dst"
    )
    paths_df = skew_join(inbound_df, outbound_df, "via", rows_per_cell=20)
    partition_sizes = [
        size for _, size in paths_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == paths_df.distinct().count() == 1000 * 500 + 1000
    assert max(partition_sizes) < 1.25 * sum(partition_sizes) / 8


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_skew_join_on_composite_key_matches_inner_join(
    spark, set_broadcast_limit, limit
):
    set_broadcast_limit(limit)
    left_df = spark.range(200).selectExpr(
        "id % 3 AS a", "nullif(id % 4, 3) AS b", "id AS src"
    )
    right_df = spark.range(90).selectExpr(
        "id % 2 AS a", "nullif(id % 5, 4) AS b", "id AS dst"
    )
    actual_df = skew_join(left_df, right_df, "a", "b", rows_per_cell=4)
    expected_df = left_df.join(right_df, ["a", "b"])
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_lookup_defaults_fill_unmatched_rows_but_preserve_matched_nulls(spark):
    df = create_local_df(spark, [("a", "own"), ("b", "own")], "key string, name string")
    lookup_df = create_local_df(spark, [("a", None)], "key string, name string")
    assert collect_sorted_tuples(
        look_up(df, [Lookup(lookup_df, {"key": col("key")}, {"name": "?"})])
    ) == [("a", None), ("b", "?")]


def test_size_estimate_of_chained_lookups_is_not_multiplicative(spark):
    df = spark.range(10_000).selectExpr("id + 1 AS key", "id AS value")
    joined_df = df.join(df.toDF("key", "second"), "key", "left").join(
        df.toDF("key", "third"), "key", "left"
    )
    assert (
        estimate_size_bytes(df)
        <= estimate_size_bytes(joined_df)
        <= 3 * estimate_size_bytes(df)
    )


def test_version_validity_is_start_inclusive_and_end_exclusive(spark):
    january, march, may, july = (datetime(2025, month, 1) for month in (1, 3, 5, 7))
    versions_df = create_local_df(
        spark,
        [("p", january, march, 10), ("p", march, may, 20), ("p", july, None, 30)],
        "id string, start_date timestamp_ntz, end_date timestamp_ntz, price int",
    )
    timestamps = [datetime(2020, 1, 1), january, march, may, datetime(2030, 1, 1), None]
    records = [(n, "p", timestamp) for n, timestamp in enumerate(timestamps)]
    events_df = create_local_df(spark, records, "n int, id string, at timestamp_ntz")

    def get_prices(**options):
        priced_df = point_in_time_join(
            events_df, versions_df, "id", col("at"), **options
        )
        return [price for _, price in collect_sorted_tuples(priced_df, "n", "price")]

    assert get_prices() == [10, 10, 20, None, 30, None]
    assert get_prices(first_version_covers_past=False) == [None, 10, 20, None, 30, None]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_bucketed_point_in_time_join_matches_linear_search(
    spark, set_broadcast_limit, limit
):
    set_broadcast_limit(limit)
    # Versions start in the session time zone's DST gap and last from a microsecond to weeks.
    rng, first_start, versions, probes = (
        random.Random(4),
        datetime(2025, 3, 9, 2, 59, 59),
        [],
        [],
    )
    for key, version_count in {"busy": 400, "some": 9, "one": 1}.items():
        durations = [
            timedelta(microseconds=int(10 ** rng.uniform(0, min(n / 8, 12))))
            for n in range(version_count - 1)
        ]
        start_times = list(accumulate(durations, initial=first_start))
        versions += [
            (key, *interval)
            for n, interval in enumerate(pairwise([*start_times, None]))
            if n % 7 != 3
        ]
        probes += [
            (key, start + timedelta(microseconds=offset))
            for start in start_times
            for offset in (-1, 0, 1)
        ]
    probes += [
        ("busy", None),
        ("busy", datetime(1, 1, 2)),
        ("busy", datetime(9999, 1, 1)),
        (None, first_start),
    ]

    def find_version_start(key, as_of):
        matching_starts = (
            start
            for version_key, start, end in versions
            if version_key == key and as_of and start <= as_of < (end or datetime.max)
        )
        return next(matching_starts, None)

    joined_df = point_in_time_join(
        create_local_df(
            spark,
            [(n, *probe) for n, probe in enumerate(probes)],
            "n int, id string, at timestamp_ntz",
        ),
        create_local_df(
            spark,
            versions,
            "id string, start_date timestamp_ntz, end_date timestamp_ntz",
        ),
        "id",
        col("at"),
        spread_by=["n"],
        first_version_covers_past=False,
    )
    assert collect_sorted_tuples(joined_df, "n", "start_date") == [
        (n, find_version_start(*probe)) for n, probe in enumerate(probes)
    ]


@pytest.mark.parametrize(
    "start", ["{n} * 1000", "{n} * {n} * {n}", "IF({n} < 9990, {n}, {n} * 1000000000)"]
)
def test_time_buckets_limit_candidate_versions_per_row(spark, start):
    interval_exprs = (
        f"{start.format(n='id')} AS _from",
        f"{start.format(n='(id + 1)')} AS _to",
    )
    versions_df = spark.range(10_000).selectExpr("'key' AS key", *interval_exprs)
    bucketed_events_df, bucketed_versions_df = assign_time_buckets(
        versions_df.selectExpr("key", "_from AS _at"), versions_df, "key"
    )
    candidate_counts_df = (
        bucketed_events_df.join(bucketed_versions_df, ["key", "_bucket"])
        .groupBy("_at")
        .count()
    )
    assert collect_sorted_tuples(
        candidate_counts_df.selectExpr(
            "count(*)", f"max(count) <= {VERSIONS_PER_BUCKET}"
        )
    ) == [(10_000, True)]
    assert bucketed_versions_df.count() <= 3.1 * 10_000


def test_drill_across_is_null_safe(spark):
    sales_df = create_local_df(
        spark, [("north", 1), (None, 2)], "region string, sales int"
    )
    visits_df = create_local_df(
        spark, [("south", 3), (None, 4)], "region string, visits int"
    )
    assert collect_sorted_tuples(drill_across([sales_df, visits_df], ["region"])) == [
        (None, 2, 4),
        ("north", 1, None),
        ("south", None, 3),
    ]
