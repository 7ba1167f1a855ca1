"""Exact top-k search by integer inner product, with MaxScore pruning.

Vectors are sparse: a ``vector`` column maps integer terms to integer weights, which may be negative. The corpus is
shuffled once into materialized rounds, each 16 times larger than the last. Each bounded block of queries scans the
rounds in order. A task indexes its partition one shard at a time, and the top results of all tasks are merged.

Each round uses the k-th best scores from earlier rounds as its initial thresholds. This enables pruning from the first
row and leaves only a few rows per query to merge, regardless of the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    map_entries,
    map_from_entries,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pestle.llm.arrays import offsets_to_row_indices
from pestle.llm.steps import passing_steps, store, materialize_with_row_ids
from pestle.operators.joins import union_by_name
from pestle.runtime import create_local_df

ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096
FIRST_ROUND_ROWS = 1024
ROUND_GROWTH_FACTOR = 16
NO_THRESHOLD = np.iinfo(np.int64).min

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(dense: Column, scale: int) -> Column:
    """Convert a dense array to a sparse vector of floor(scale * x), or null unless every component is finite."""
    is_finite = forall(dense, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    entries = transform(
        dense,
        lambda x, term: struct(term, floor(x.cast("double") * scale).alias("weight")),
    )
    return when(
        is_finite,
        map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0)),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = ROWS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` and may be empty; other columns are ignored. Ties go to the smaller
    id, and a query never matches its own id. Rows with a null id or vector are dropped, and an empty vector scores
    0. Duplicate corpus rows match separately. Duplicate queries are deduplicated, and different queries with the
    same id share one ranking. The job fails if the weights are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    deduplicated = queries.select(
        "vec_id", sort_array(map_entries("vector")).alias("vector")
    ).distinct()
    with passing_steps(corpus.sparkSession) as retain:
        valid_queries = _number_valid_vectors(
            deduplicated.withColumn("vector", map_from_entries("vector"))
        )
        num_blocks = math.ceil(valid_queries.count() / block_queries)
        rounds = _split_into_rounds(corpus, shard_rows)
        results = [create_local_df(corpus.sparkSession, [], _SEARCH_RESULT_SCHEMA)]
        for block_id in range(num_blocks):
            block = valid_queries.where(
                pmod(F.hash("number"), num_blocks) == block_id
            ).toArrow()
            results.append(_search_rounds(block, rounds, k, shard_rows))
        return retain(_rank_top_k(union_by_name(results), k))


def _number_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and vectors, and add a unique ``number`` to partition by so duplicate ids do not cause skew."""
    valid_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("map<long, long>")
    ).dropna()
    return materialize_with_row_ids(valid_df, "number")


def _split_into_rounds(corpus: DataFrame, shard_rows: int) -> list[DataFrame]:
    """Split the valid rows by hash into one or more materialized DataFrames of geometrically increasing size."""
    valid_df = _number_valid_vectors(corpus)
    rounds = []
    num_rows = max(valid_df.count(), 1)
    start = 0
    size = FIRST_ROUND_ROWS
    max_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while start < num_rows:
        round_df = valid_df.where(
            pmod(xxhash64("number"), num_rows).between(start, start + size - 1)
        )
        num_partitions = min(
            math.ceil(min(size, num_rows - start) / shard_rows), max_partitions
        )
        rounds.append(
            store(round_df.repartition(num_partitions, "number").drop("number"))
        )
        start = start + size
        size = size * ROUND_GROWTH_FACTOR
    return rounds


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_rounds(
    block: pa.Table, rounds: Sequence[DataFrame], k: int, shard_rows: int
) -> DataFrame:
    best = _rank_top_k(
        create_local_df(rounds[0].sparkSession, [], _SEARCH_RESULT_SCHEMA), k
    )
    for round_df in rounds if len(block) else ():
        thresholds = dict(
            best.where(col("rank") == k).select("query_id", "score").collect()
        )
        matches = round_df.mapInArrow(
            partial(_search_partition, block, thresholds, k, shard_rows),
            _SEARCH_RESULT_SCHEMA,
        )
        best = store(_rank_top_k(matches.unionByName(best.drop("rank")), k))
    return best.drop("rank")


def _unpack_vectors(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the ids, flattened terms, flattened weights and per-vector offsets as NumPy arrays."""
    maps = pa.concat_arrays(vectors["vector"].chunks)
    return tuple(
        map(np.asarray, (vectors["vec_id"], maps.keys, maps.items, maps.offsets))
    )


class SparsePostings:
    """Posting list for one term, stored as sorted row indices and their weights."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray):
        self.rows, self.weights = rows, weights

    def add_to(self, scores: np.ndarray, query_weight: int) -> None:
        np.add.at(scores, self.rows, query_weight * self.weights)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.rows[:-1], rows)
        return self.weights[positions] * (self.rows[positions] == rows)


class DensePostings:
    """Posting list with one weight per row. For terms in at least half the rows, it is no larger and avoids a search."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, num_rows: int):
        self.weights = np.zeros(num_rows, np.int64)
        self.weights[rows] = weights

    def add_to(self, scores: np.ndarray, query_weight: int) -> None:
        scores += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        return self.weights.take(rows)


class IndexSegment:
    """Inverted index over one shard, with the minimum and maximum weight of each term."""

    def __init__(self, vectors: pa.Table):
        self.ids, terms, weights, offsets = _unpack_vectors(vectors)
        term_order = np.argsort(terms, kind="stable")
        rows, weights = offsets_to_row_indices(offsets)[term_order], weights[term_order]
        self.terms, starts = np.unique(terms[term_order], return_index=True)
        self.postings = [
            (
                DensePostings(idx, values, len(self.ids))
                if 2 * len(idx) >= len(self.ids)
                else SparsePostings(idx, values)
            )
            for idx, values in zip(
                np.split(rows, starts[1:]), np.split(weights, starts[1:]), strict=True
            )
        ]
        self.extremes = np.array(
            [np.minimum.reduceat(weights, starts), np.maximum.reduceat(weights, starts)]
        )

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of rows that score at least ``threshold``.

        The terms with the lowest upper bounds are non-essential as long as those bounds sum to less than the
        threshold. Only the postings of essential terms are traversed. Non-essential terms are then probed in
        descending order of upper bound, for the rows that are still competitive.
        """
        _, term_idx, query_idx = np.intersect1d(
            self.terms, terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_idx]
        if (
            np.abs(self.extremes[:, term_idx] * weights.astype(float)).max(axis=0).sum()
            >= 2.0**63
        ):
            raise OverflowError("the weights are too large for exact 64-bit scores")
        upper_bounds = (self.extremes[:, term_idx] * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        cum_bounds = np.cumsum(upper_bounds[order])
        first_essential = np.searchsorted(cum_bounds, threshold)
        sorted_terms = list(
            zip(
                term_idx[order].tolist(),
                weights[order].tolist(),
                cum_bounds.tolist(),
                strict=True,
            )
        )

        candidates = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight, _ in sorted_terms[first_essential:]:
            self.postings[term].add_to(scores, weight)
        for term, weight, remaining_bound in reversed(sorted_terms[:first_essential]):
            (competitive,) = (scores >= threshold - remaining_bound).nonzero()
            if len(competitive) < len(candidates):
                candidates = candidates.take(competitive)
                scores = scores.take(competitive)
            if not len(candidates):
                break
            scores += weight * self.postings[term].probe(candidates)
        return self.ids[candidates[scores >= threshold]], scores[scores >= threshold]


def _search_partition(
    block: pa.Table,
    thresholds: dict[int, int],
    k: int,
    shard_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` rows in one partition, among those that meet the query's threshold."""
    query_ids, terms, weights, offsets = _unpack_vectors(block)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(block)
    for shard in (
        batch.slice(start, shard_rows)
        for batch in batches
        for start in range(0, len(batch), shard_rows)
    ):
        segment = IndexSegment(pa.Table.from_batches([shard]))
        for i, (query_id, (ids, scores)) in enumerate(
            zip(query_ids.tolist(), best, strict=True)
        ):
            threshold = (
                int(scores[-1])
                if len(scores) == k
                else thresholds.get(query_id, NO_THRESHOLD)
            )
            query_slice = slice(offsets[i], offsets[i + 1])
            new_ids, new_scores = segment.reaching(
                terms[query_slice], weights[query_slice], threshold
            )
            not_self = new_ids != query_id
            ids = np.append(ids, new_ids[not_self])
            scores = np.append(scores, new_scores[not_self])
            top_idx = np.lexsort((ids, -scores))[:k]
            best[i] = ids[top_idx], scores[top_idx]
    ids, scores = zip(*best, strict=True)
    query_id_col = np.repeat(query_ids, list(map(len, ids)))
    yield pa.record_batch(
        [query_id_col, np.concatenate(ids), np.concatenate(scores)],
        ["query_id", "vec_id", "score"],
    )
