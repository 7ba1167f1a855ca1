import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from pestle.llm import jaccard_join, queries
from pestle.llm.arrays import lengths_to_offsets, splitmix64
from pestle.llm.components import _with_min_neighbour, find_connected_components
from pestle.llm.jaccard_join import JaccardJoin
from pestle.llm.parity_sketch import symmetric_difference_lower_bound, build_sketches
from pestle.llm.pigeonhole import PigeonholeScheme
from pestle.llm.shingles import count_exclusive_shingles
from pestle.llm.statements import NEAR_DUPLICATES_SQL
from pestle.llm.steps import store
from pestle.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def make_shingles(text, width):
    words = split_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def are_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows, width=5, percent=75):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if clusters[a] is not clusters[b] and are_similar(
            shingle_sets[a], shingle_sets[b], percent
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        yield doc_id, len(shingles), min(
            (rows[n][0] for n in cluster if rows[n][0] is not None), default=None
        )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = [
            f"w{rng.randrange(10**9)}"
        ] * rng.randrange(3)
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate texts derived from each other by a few edits, so many pairs fall on either side of the threshold."""
    rng, texts = random.Random(seed), []
    for size in (3, 6, 9, 14, 20, 33, 50, 80, 130, 400):
        variants = [generate_text(seed * 1000 + size, size)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 1 + size // 25), rng
                )
            )
        texts += variants
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def components(spark, rows):
    return collect_sorted_tuples(
        JaccardJoin().components(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )


def test_query_matches_reference_sql(spark, small_folder):
    assert_matches_statement(
        queries.find_near_duplicates(spark, small_folder),
        small_folder,
        NEAR_DUPLICATES_SQL,
    )


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
def test_probes_find_all_similar_sets_of_equal_or_smaller_size_regardless_of_cost(
    percent,
):
    rng = random.Random(percent)
    scheme = PigeonholeScheme(percent)
    set_specs = [
        (size, density) for size in range(1, 70) for density in (0.7, 0.9, 1, 1)
    ]
    sets = [
        {n for n in range(size) if rng.random() < density} | {0}
        for size, density in set_specs
    ]
    hashes = splitmix64(np.array([n for elements in sets for n in elements]))
    offsets = lengths_to_offsets(list(map(len, sets)))
    entries = defaultdict(set)
    probes = defaultdict(set)
    for set_id, signature in zip(*scheme.entries(hashes, offsets)):
        entries[set_id].add(signature)
    for set_id, signature in zip(
        *scheme.probes(
            hashes, offsets, np.diff(offsets), lambda s: 10.0 ** (splitmix64(s) % 4)
        )
    ):
        probes[set_id].add(signature)
    pairs = [
        (a, b)
        for a, b in permutations(range(len(sets)), 2)
        if len(sets[a]) >= len(sets[b])
    ]
    similar_pairs = [(a, b) for a, b in pairs if are_similar(sets[a], sets[b], percent)]
    assert similar_pairs and all(probes[a] & entries[b] for a, b in similar_pairs)


def test_probes_avoid_long_posting_lists():
    scheme = PigeonholeScheme(75)
    hashes = splitmix64(np.arange(300))
    offsets = np.array([0, 300])
    hot_signatures = scheme.entries(hashes, offsets)[1][:40]
    _, probes = scheme.probes(
        hashes,
        offsets,
        np.array([300]),
        lambda s: np.where(np.isin(s, hot_signatures), 10**6, 1),
    )
    assert not np.isin(probes, hot_signatures).any()


def test_components_match_brute_force_near_threshold_and_on_edge_cases(
    spark, no_broadcast
):
    long_text = generate_text(1, 60_000)
    boundary_rows = [
        (20, "a b c d e f g"),
        (21, "A b c d e f g h"),
        (22, "k l m n o p"),
        (23, "k l m n o p q"),
    ]
    rows = [
        *generate_near_duplicates(1),
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (30, long_text),
        (31, long_text[50_000:]),
        (32, "ONE\nid "),
    ]
    assert_same_rows(components(spark, rows), brute_force_clusters(rows))


def test_returns_all_edges_between_similar_distinct_texts(spark):
    rows = generate_near_duplicates(2)
    shingle_sets = {
        hashlib.sha256(text.encode()).digest(): make_shingles(text, 2)
        for _, text in rows
    }
    edges, members = JaccardJoin(width=2, percent=60).links(documents(spark, rows))
    expected = [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if are_similar(shingle_sets[a], shingle_sets[b], 60)
    ]
    actual = sorted((*sorted(edge[:2]), *edge[2:]) for edge in edges.collect())
    assert actual == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected
    ]
    assert members.count() == len(rows)


def test_large_clusters_deduplicate_to_one_row_with_linear_work(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text(3, 200)
    shared_prefix = generate_text(4, 120)
    texts = [apply_random_edits(original, 1, rng) for _ in range(1500)] + [
        generate_text(5, 50)
    ] * 1500
    texts += [f"{shared_prefix} {generate_text(10 + n, 100)}" for n in range(500)]
    pair_counts = []
    original_distinct_pairs = jaccard_join._distinct_pairs

    def spy_distinct_pairs(candidates):
        pairs = original_distinct_pairs(candidates)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_distinct_pairs", spy_distinct_pairs)
    docs = documents(spark, enumerate(texts))
    deduped_df = JaccardJoin().drop_near_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        0,
        1500,
        *range(3000, 3500),
    ]
    assert sum(pair_counts) < 10 * 1500


def test_most_pairs_of_templated_texts_are_pruned_before_comparison(spark, monkeypatch):
    def spy_compare(join, pairs):
        pair_counts.append(pairs.count())
        return original_compare(join, pairs)

    rng = random.Random(7)
    pair_counts = []
    original_compare = JaccardJoin._compare
    slots = [
        [f"w{n}"] if n % 15 != 7 else [f"w{n}-{value}" for value in range(4)]
        for n in range(300)
    ]
    rows = [(n, " ".join(map(rng.choice, slots))) for n in range(400)]
    monkeypatch.setattr(JaccardJoin, "_compare", spy_compare)
    assert_same_rows(components(spark, rows), brute_force_clusters(rows))
    assert sum(pair_counts) < 400 * 399 / 2 / 10


def test_sketches_of_any_length_never_overestimate_symmetric_difference(spark):
    spans = [(0, 1), (0, 20), (3, 25), (0, 300), (40, 400), (100, 420), (0, 3000)]
    sets = [set(range(*span)) for span in spans]
    sketches = build_sketches(
        splitmix64(np.concatenate([list(elements) for elements in sets])),
        np.cumsum([0, *map(len, sets)]),
    )
    pairs = create_local_df(
        spark, combinations(sketches.to_pylist(), 2), "a array<long>, b array<long>"
    )
    bounds = pairs.select(
        symmetric_difference_lower_bound(col("a"), col("b")),
        symmetric_difference_lower_bound(col("b"), col("a")),
    ).collect()
    for (left, right), (bound, swapped_bound) in zip(
        combinations(sets, 2), bounds, strict=True
    ):
        assert bound == swapped_bound <= len(left ^ right)
        assert (
            bound > 0.7 * len(left ^ right)
            or not 0.75 < len(left) / len(right) < 1 / 0.75
        )


@pytest.fixture
def fullest_tasks(monkeypatch, no_broadcast, no_coalescing):
    """Record the columns and the largest per-task row fraction of each materialized step with at least 500 rows."""
    skew_stats = []

    def spy_materialize(df):
        materialized_df = store(df)
        file_row_counts = [
            pq.read_metadata(urlparse(uri).path).num_rows
            for uri in materialized_df.inputFiles()
        ]
        if sum(file_row_counts) >= 500:
            skew_stats.append(
                (materialized_df.columns, max(file_row_counts) / sum(file_row_counts))
            )
        return materialized_df

    for module in ("jaccard_join", "components"):
        monkeypatch.setattr(f"pestle.llm.{module}.store", spy_materialize)
    return skew_stats


def test_near_duplicate_cluster_is_spread_across_tasks(spark, fullest_tasks):
    original = generate_text(6, 60)
    docs = documents(
        spark, [(n, f"{original} w{n}") for n in range(800)], clashing=False
    ).repartition(8)
    assert collect_sorted_tuples(
        JaccardJoin().components(docs).groupBy("component_id").count()
    ) == [(0, 800)]
    assert fullest_tasks and [step for step in fullest_tasks if step[1] > 0.6] == []


@pytest.mark.parametrize(
    "end, columns", [("node", ("5000L", "id")), ("root", ("id", "-1L"))]
)
def test_hub_edges_are_spread_across_tasks(
    spark, no_broadcast, no_coalescing, end, columns
):
    edges = _with_min_neighbour(
        spark.range(2000).selectExpr(*columns).toDF("node", "root"), end
    )
    rows_per_task = Counter(
        row.task for row in edges.withColumn("task", spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 2000 and max(rows_per_task.values()) < 500


def test_empty_input_returns_no_rows(spark):
    assert components(spark, []) == []


def test_exclusive_shingles_are_counted_across_buckets_and_duplicates(spark):
    texts = create_local_df(
        spark,
        [(1, "a b c d"), (1, "a b c d"), (2, "c d e"), (3, "e")],
        "owner long, text string",
    )
    assert collect_sorted_tuples(
        count_exclusive_shingles(texts, "owner", width=1, total_shingles=10**7)
    ) == [(1, 2)]


def test_shuffled_chain_and_hub_converge_to_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(100, 400)], (7, 7)]
    components_df = find_connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert collect_sorted_tuples(
        components_df.groupBy("root").agg(count_distinct("node"), count("*"))
    ) == [(0, 59, 59), (100, 300, 300)]


def test_duplicate_and_reversed_edges_yield_one_row_per_node(spark):
    edges = create_local_df(spark, [(2, 1), (2, 1), (1, 2), (4, 3)], "a long, b long")
    assert collect_sorted_tuples(find_connected_components(edges)) == [(2, 1), (4, 3)]


def test_edges_between_components_contract_to_one_edge_between_roots(spark):
    components_df = create_local_df(
        spark, [(2, 1), (3, 1), (11, 10), (12, 10)], "node long, root long"
    )
    edges = create_local_df(
        spark, [(11, 2), (12, 3), (10, 1), (20, 12)], "set long, other long"
    )
    assert collect_sorted_tuples(
        jaccard_join._contract_edges(edges, components_df)
    ) == [(10, 1), (20, 10)]
