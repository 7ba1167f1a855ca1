"""Exact nearest-neighbour search over a bounded set of sparse vectors, using a block-max inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pestle.llm.arrays import concat_ranges, row_indices_to_offsets, run_start_mask

BLOCK_SIZE = 512
NO_MATCH = -1
# Terms in more than this fraction of a block's examples are scored as dense rows, which is faster than scanning postings.
DENSITY_THRESHOLD = 1 / 24
# Round scores to this many decimals so that floating-point summation order never breaks a tie.
DECIMALS = 10


@dataclass(frozen=True)
class SparseRows:
    """``count`` sparse vectors in COO format: (row, term, weight) entries sorted by row, with positive weights."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def subset(self, indices: np.ndarray) -> SparseRows:
        """Return the vectors at the given row indices, reindexed in that order."""
        starts, ends = np.searchsorted(self.rows, [indices, indices + 1])
        entries = concat_ranges(starts, ends - starts)
        rows = np.repeat(np.arange(len(indices)), ends - starts)
        return SparseRows(
            len(indices), rows, self.terms[entries], self.weights[entries]
        )


class _PostingsBlock:
    """Posting lists for one block of examples (``members``), with the maximum weight of each term."""

    def __init__(self, examples: SparseRows, members: np.ndarray):
        vectors = examples.subset(members)
        order = np.argsort(vectors.terms, kind="stable")
        starts = np.flatnonzero(run_start_mask(vectors.terms[order]))
        self.members = members
        self.terms = vectors.terms[order][starts].astype(np.int32)
        self.slots = vectors.rows[order].astype(np.min_scalar_type(len(members)))
        self.weights = vectors.weights[order]
        self.bounds, self.maxima = np.append(starts, len(order)), np.maximum.reduceat(
            self.weights, starts
        )

    def match(self, queries: SparseRows, term_count: int) -> SparseRows:
        """Return the query entries whose terms occur in this block, remapped to block-local term ids."""
        term_to_local_id = np.full(term_count, NO_MATCH, np.int32)
        term_to_local_id[self.terms] = np.arange(len(self.terms))
        local_ids = term_to_local_id[queries.terms]
        shared = np.flatnonzero(local_ids != NO_MATCH)
        return SparseRows(
            queries.count,
            queries.rows[shared],
            local_ids[shared],
            queries.weights[shared],
        )

    def ceilings(self, matched: SparseRows) -> np.ndarray:
        return np.bincount(
            matched.rows, matched.weights * self.maxima[matched.terms], matched.count
        )

    def products(self, matched: SparseRows) -> np.ndarray:
        """Compute the inner product of each query with each example in the block."""
        size = len(self.members)
        is_frequent = np.diff(self.bounds) > max(
            DENSITY_THRESHOLD * len(self.members), 1
        )
        dense_terms = np.flatnonzero(is_frequent)
        is_dense = is_frequent[matched.terms]
        block_matrix = np.zeros((len(dense_terms), size))
        query_matrix = np.zeros((matched.count, len(dense_terms)))
        term_idx, postings = self._postings(dense_terms)
        block_matrix[term_idx, self.slots[postings]] = self.weights[postings]
        query_matrix[
            matched.rows[is_dense],
            (np.cumsum(is_frequent) - 1)[matched.terms[is_dense]],
        ] = matched.weights[is_dense]

        sparse_idx = np.flatnonzero(~is_dense)
        term_idx, postings = self._postings(matched.terms[sparse_idx])
        flat_idx = (matched.rows[sparse_idx] * size)[term_idx] + self.slots[postings]
        sums = np.bincount(
            flat_idx,
            matched.weights[sparse_idx][term_idx] * self.weights[postings],
            matched.count * size,
        )
        return query_matrix @ block_matrix + sums.reshape(-1, size)

    def _postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``terms`` and the posting index for every posting of the given terms."""
        lengths = self.bounds[terms + 1] - self.bounds[terms]
        return np.repeat(np.arange(len(terms)), lengths), concat_ranges(
            self.bounds[terms], lengths
        )


class BlockMaxIndex:
    """An inverted index partitioned into blocks of examples, storing each term's maximum weight per block.

    Examples are sorted by the term that contributes most to their total similarity with all examples, so similar
    examples share a block and the block maxima give tight upper bounds.
    """

    def __init__(
        self, examples: SparseRows, term_count: int, block_size: int = BLOCK_SIZE
    ):
        affinity = (
            examples.weights
            * np.bincount(examples.terms, examples.weights)[examples.terms]
        )
        offsets = row_indices_to_offsets(examples.rows, examples.count)
        non_empty = np.flatnonzero(np.diff(offsets))
        top_terms = [
            examples.terms[
                offsets[row] + affinity[offsets[row] : offsets[row + 1]].argmax()
            ]
            for row in non_empty
        ]
        members = non_empty[np.argsort(top_terms, kind="stable")]
        self.term_count = term_count
        self.blocks = [
            _PostingsBlock(examples, members[i : i + block_size])
            for i in range(0, len(members), block_size)
        ]

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples and their inner products for each query. Ties go to the lower example index.

        If fewer than ``k`` examples share a term with a query, its results are padded with ``NO_MATCH`` and 0. Each
        query scores the block with the highest upper bound first, then only the blocks whose upper bound is at least
        its current k-th best score.
        """
        top_ids = np.full((queries.count, k), NO_MATCH)
        scores = np.zeros((queries.count, k))
        matches = [block.match(queries, self.term_count) for block in self.blocks]
        upper_bounds = np.array(
            [
                block.ceilings(matched)
                for block, matched in zip(self.blocks, matches, strict=True)
            ]
        )
        for is_first_pass in (True, False) if self.blocks else ():
            for block_idx, (block, upper_bound) in enumerate(
                zip(self.blocks, upper_bounds, strict=True)
            ):
                is_eligible = (
                    (upper_bounds.argmax(axis=0) == block_idx) == is_first_pass
                ) & (upper_bound > 0)
                active = np.flatnonzero(
                    is_eligible & (upper_bound >= scores[:, -1] - 10.0**-DECIMALS)
                )
                if len(active):
                    products = block.products(matches[block_idx].subset(active)).round(
                        DECIMALS
                    )
                    top_ids[active], scores[active] = _merge_top_k(
                        top_ids[active], scores[active], block.members, products
                    )
        return top_ids, scores


def _merge_top_k(
    top_ids: np.ndarray, scores: np.ndarray, members: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's scores into each query's running top k. Only candidates that can make the top k are sorted."""
    k = top_ids.shape[1]
    all_scores = np.hstack([scores, products])
    is_candidate = all_scores >= np.partition(all_scores, -k, axis=1)[:, [-k]]
    is_candidate[:, k:] &= products > 0
    rows, cols = np.nonzero(is_candidate)
    candidate_ids = np.hstack([top_ids, np.broadcast_to(members, products.shape)])[
        rows, cols
    ]
    order = np.lexsort((candidate_ids, -all_scores[rows, cols], rows))
    top_k = order[
        np.searchsorted(rows, np.arange(len(top_ids)))[:, None] + np.arange(k)
    ]
    return candidate_ids[top_k], all_scores[rows, cols][top_k]
