"""Bitmap sketches that give a lower bound on the symmetric difference of two sets (Sandes, Teodoro and Melo, 2020).

Each set element toggles one bit. Shared elements toggle the same bits in both sketches, so the Hamming distance never
exceeds the size of the symmetric difference. With a few bits per element, the bound is nearly tight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    get,
    least,
    lit,
    sequence,
    size,
)

from pestle.llm.arrays import lengths_to_offsets, to_list_array

BITS_PER_MEMBER = 3


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build each set's bitmap as a list of 64-bit words. The number of words is a power of two."""
    sizes = np.diff(offsets)
    widths = 2 ** np.ceil(np.log2(np.maximum(sizes * BITS_PER_MEMBER / 64, 1))).astype(
        np.int64
    )
    word_offsets = lengths_to_offsets(widths)
    word_idx = np.repeat(word_offsets[:-1], sizes) + (hashes >> 6).astype(
        np.int64
    ) % np.repeat(widths, sizes)
    words = np.zeros(word_offsets[-1], np.uint64)
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << (hashes & 63))
    return to_list_array(words.view(np.int64), word_offsets)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size, XOR-folding the longer sketch to the shorter's length."""
    width = least(size(left), size(right))
    total_words = size(left) + size(right)

    def get_word(index: Column) -> Column:
        return coalesce(get(left, index), get(right, index - size(left)))

    def count_differing_bits(index: Column) -> Column:
        fold_indices = sequence(index, total_words - 1, width)
        return bit_count(
            aggregate(
                fold_indices,
                lit(0).cast("long"),
                lambda acc, i: acc.bitwiseXOR(get_word(i)),
            )
        )

    return aggregate(
        sequence(lit(0), width - 1),
        lit(0),
        lambda acc, index: acc + count_differing_bits(index),
    )
