"""Partition-based signatures for an exact Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band hash-partitions the tokens into its own number of segments. A set
is indexed by its subset in each segment, and by every variant of those subsets with one token deleted.

A similar set no larger than the probe set differs from it in at most H tokens. The probe allocates a budget of H + 1
units across its segments. One unit matches sets with an identical subset in that segment; a second also matches
subsets that differ by one token. An unmatched set differs in each segment by at least the units allocated to it, and
so by more than H in total. Any allocation is therefore exact, and the probe picks the one with the shortest postings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pestle.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
)

MAX_SET_SIZE = 2**32
# Distinguishes the signature of a subset with one token deleted from that of a complete subset.
DELETION_FLAG = np.uint64(1 << 63)


class PigeonholeScheme:
    """Size bands and segments for a Jaccard threshold in percent. Sets are passed as distinct hashes plus offsets."""

    def __init__(self, percent: int):
        self.percent = percent
        band_limits = [1]
        while band_limits[-1] < MAX_SET_SIZE:
            # Each band is at least as wide as the range of sizes a set can match, so a probe spans at most two bands.
            band_limits.append(
                max((band_limits[-1] + 1) * 100 // percent, band_limits[-1] * 9 // 8)
            )
        self.tops = np.array(band_limits)
        self.segment_counts = self.tops * (100 - percent) // percent + 1

    def entries(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index entries for the sets as parallel arrays of set indices and signatures."""
        subsets, subset_offsets, segments = self._partition(
            hashes, offsets, np.searchsorted(self.tops, np.diff(offsets))
        )
        set_idx = np.concatenate(
            [offsets_to_row_indices(subset_offsets), offsets_to_row_indices(offsets)]
        )
        return set_idx, np.concatenate(
            [subsets, (subsets[segments] - hashes) ^ DELETION_FLAG]
        )

    def probes(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        max_sizes: np.ndarray,
        cost_fn: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and signatures matching every similar set no larger than the probe or ``max_sizes``."""
        sizes = np.diff(offsets)
        max_sizes = np.minimum(sizes, max_sizes)
        min_band, max_band = np.searchsorted(
            self.tops, [-(-sizes * self.percent // 100), max_sizes]
        )
        band_counts = np.maximum(max_band - min_band + 1, 0)
        probe_sets = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(min_band, band_counts)
        combined_sizes = sizes[probe_sets] + np.minimum(
            max_sizes[probe_sets], self.tops[bands]
        )
        budgets = combined_sizes * (100 - self.percent) // (100 + self.percent) + 1

        hashes = hashes[concat_ranges(offsets[probe_sets], sizes[probe_sets])]
        subsets, subset_offsets, segments = self._partition(
            hashes, lengths_to_offsets(sizes[probe_sets]), bands
        )
        deletion_sigs = subsets[segments] - hashes
        insertion_sigs = subsets ^ DELETION_FLAG
        neighbor_costs = cost_fn(insertion_sigs) + np.bincount(
            segments, cost_fn(deletion_sigs), len(subsets)
        )
        units = _allocate_budget(
            cost_fn(subsets), neighbor_costs, subset_offsets, budgets
        )

        set_idx = probe_sets[offsets_to_row_indices(subset_offsets)]
        has_two_units = units == 2
        return (
            np.concatenate(
                [
                    set_idx[units > 0],
                    set_idx[has_two_units],
                    set_idx[segments][has_two_units[segments]],
                ]
            ),
            np.concatenate(
                [
                    subsets[units > 0],
                    insertion_sigs[has_two_units],
                    deletion_sigs[has_two_units[segments]],
                ]
            ),
        )

    def _partition(
        self, hashes: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return one signature per segment of each set, the per-set offsets into them, and each token's segment index.

        A signature sums the token hashes and a hash of the band and segment, so deleting a token is a subtraction.
        """
        counts = self.segment_counts[bands]
        sizes = np.diff(offsets)
        subset_offsets = lengths_to_offsets(counts)
        local_segments = (hashes % np.repeat(counts, sizes).astype(np.uint64)).astype(
            np.int64
        )
        segments = np.repeat(subset_offsets[:-1], sizes) + local_segments
        subsets = splitmix64(concat_ranges(bands << 48, counts))
        np.add.at(subsets, segments, hashes)
        return subsets, subset_offsets, segments


def _allocate_budget(
    exact_costs: np.ndarray,
    neighbor_costs: np.ndarray,
    offsets: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 units per segment, cheapest first within each set. A second unit requires the first."""
    costs = np.column_stack(
        [exact_costs, np.maximum(exact_costs, neighbor_costs)]
    ).reshape(-1)
    cost_order = np.lexsort((costs, offsets_to_row_indices(2 * offsets)))
    return np.bincount(
        cost_order[concat_ranges(2 * offsets[:-1], budgets)] // 2,
        minlength=len(exact_costs),
    )
