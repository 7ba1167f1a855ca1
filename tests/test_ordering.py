import hashlib
import random

from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from pestle.operators import ordering
from pestle.operators.ordering import (
    with_row_number,
    with_preceding_max,
    seeded_sample,
    top_k,
)
from pestle.runtime import create_local_df
from tests.support import get_physical_plan, collect_sorted_tuples


def test_range_partitioned_row_numbers_match_global_sort(spark):
    rng = random.Random(1)
    alphabet = ["a", "Z", "я", " ", "'", "\\", "${", "}", "💊", "Ａ", "\n"]
    keys = sorted(
        {
            ("".join(rng.choices(alphabet, k=rng.randrange(4))), rng.randrange(-3, 3))
            for _ in range(3000)
        }
    )
    df = create_local_df(spark, rng.sample(keys, len(keys)), "text string, n bigint")
    numbered_df = with_row_number(
        df, ["text", "n"], "key", after=100, row_count=len(keys), rows_per_range=50
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*key, row_number) for row_number, key in enumerate(keys, start=101)
    ]


def test_input_with_large_size_estimate_is_numbered_across_partitions(
    spark, no_coalescing, monkeypatch
):
    monkeypatch.setattr(ordering, "SINGLE_RANGE_BYTES", 1000)
    numbered_df = with_row_number(
        spark.range(20_000), ["id"], "key", rows_per_range=200
    )
    partition_counts = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(col("key") == col("id") + 1))
        .collect()
    )
    assert sum(correct_count for _, correct_count in partition_counts) == 20_000
    assert max(correct_count for _, correct_count in partition_counts) < 20_000 / 3


def test_preceding_max_propagates_across_blocks_of_all_sizes(spark):
    rng = random.Random(2)
    numbers = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 64)) for _ in range(600)
    }
    ranked_numbers = enumerate(sorted(numbers | {-(2**63), 2**63 - 1}))
    records = sorted(
        (rng.choice("ab"), number, rng.randrange(50) + rank)
        for rank, number in ranked_numbers
    )
    expected = [
        (
            group,
            number,
            value,
            max((v for g, n, v in records if g == group and n < number), default=None),
        )
        for group, number, value in records
    ]
    df = create_local_df(
        spark,
        rng.sample(records, len(records)),
        "part string, number bigint, value int",
    )
    assert (
        collect_sorted_tuples(
            with_preceding_max(df, "number", "value", "highest", within=["part"])
        )
        == expected
    )


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(spark.range(1000), [desc("id")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert collect_sorted_tuples(top_df) == [(1, 999), (2, 998)]


def test_seeded_sample_follows_md5_order_and_smaller_sample_is_prefix(spark):
    ids = [f"замовлення-{number}" for number in range(40)]
    expected = list(
        enumerate(
            sorted(ids, key=lambda key: hashlib.md5(f"9|{key}".encode()).hexdigest()),
            start=1,
        )
    )
    df = create_local_df(spark, [(key,) for key in ids], "id string")
    assert collect_sorted_tuples(seeded_sample(df, "id", 5, seed=9)) == expected[:5]
    assert collect_sorted_tuples(seeded_sample(df, "id", 100, seed=9)) == expected
