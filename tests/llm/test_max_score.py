import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from pestle.llm import queries
from pestle.llm.max_score import IndexSegment, quantise, top_k
from pestle.llm.statements import NEAREST_VECTORS_SQL
from pestle.runtime import create_local_df
from tests.llm.support import assert_matches_statement
from tests.support import collect_sorted_tuples


def dot_product(left, right):
    return sum(weight * right.get(term, 0) for term, weight in left.items())


def generate_random_vectors(count, num_terms, max_weight, seed):
    rng = random.Random(seed)
    term_samples = (
        rng.sample(range(num_terms), rng.randint(0, min(num_terms, 8)))
        for _ in range(count)
    )
    return [
        {term: rng.randint(-max_weight, max_weight) for term in terms}
        for terms in term_samples
    ]


def table(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, vector map<int, long>"
    ).selectExpr("*", "0 AS shard", "'x' AS score")


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        ranked = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_query_matches_reference_sql(spark, large_folder):
    assert_matches_statement(
        queries.find_nearest_vectors(spark, large_folder),
        large_folder,
        NEAREST_VECTORS_SQL,
    )


@pytest.mark.parametrize(
    ("terms", "spread"),
    [(6, 1), (40, 1000), (5000, 9)],
    ids=["ties", "dense", "sparse"],
)
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, terms, spread):
    rows = list(enumerate(generate_random_vectors(5000, terms, spread, seed=terms)))[
        ::-1
    ]
    result_df = top_k(
        table(spark, rows[::100]),
        table(spark, rows),
        k=7,
        shard_rows=2500,
        block_queries=20,
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_top_k(rows[::100], rows, 7)
    )


@pytest.mark.parametrize(
    "common_terms", [0, 4], ids=["rare terms", "rare and common terms"]
)
def test_segment_returns_exactly_the_rows_at_or_above_threshold(common_terms):
    rng = random.Random(0)
    vectors = generate_random_vectors(300, 15, 20, seed=1)
    for vector in rng.sample(vectors, 250):
        vector |= {term: rng.randint(-20, 20) for term in range(common_terms)}
    segment = IndexSegment(
        pa.table(
            {
                "vec_id": range(300),
                "vector": pa.array(vectors, pa.map_(pa.int64(), pa.int64())),
            }
        )
    )
    for query in generate_random_vectors(40, 20, 20, seed=2):
        for threshold in (-500, -1, 0, 1, 100, 400, 10_000):
            ids, scores = segment.reaching(
                np.array(list(query), int),
                np.array(list(query.values()), int),
                threshold,
            )
            scored = [
                (vec_id, dot_product(query, vector))
                for vec_id, vector in enumerate(vectors)
            ]
            assert list(zip(ids, scores)) == [
                pair for pair in scored if pair[1] >= threshold
            ]


def test_handles_nulls_duplicates_and_fewer_than_k_rows(spark):
    rows = [
        (1, {0: 2}),
        (1, {0: 2}),
        (2, {0: -3}),
        (3, {}),
        (4, None),
        (None, {0: 9}),
        (5, {1: 1}),
    ]
    result_df = top_k(table(spark, rows[:3] + rows[4:6]), table(spark, rows), k=5)
    assert collect_sorted_tuples(result_df.where("query_id = 1")) == [
        (1, 1, 3, 0),
        (1, 2, 5, 0),
        (1, 3, 2, -6),
    ]
    assert collect_sorted_tuples(result_df.where("query_id != 1")) == [
        (2, 1, 3, 0),
        (2, 2, 5, 0),
        (2, 3, 1, -6),
        (2, 4, 1, -6),
    ]


def test_empty_tables(spark):
    non_empty_df = table(spark, [(1, {0: 1})])
    empty_df = table(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 3).count()
        == top_k(empty_df, non_empty_df, 3).count()
        == 0
    )


def test_score_overflow_raises(spark):
    large_weights_df = table(spark, [(1, {0: 2**40}), (2, {0: 2**40})])
    with pytest.raises(PythonException, match="too large"):
        top_k(large_weights_df, large_weights_df, 1).collect()


def test_only_finite_vectors_are_quantised(spark):
    dense_vectors = [
        [0.5, -0.001, 0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    quantised_df = create_local_df(spark, zip(dense_vectors), "x array<float>").select(
        quantise(col("x"), 256)
    )
    assert [vector for (vector,) in quantised_df.collect()] == [
        {0: 128, 1: -1},
        {},
        None,
        None,
        None,
        None,
    ]
