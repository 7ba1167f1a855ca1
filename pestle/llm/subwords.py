"""Hashed subword features: the character n-grams of length 1 to 4 in each word, including its boundary markers.

A word is a lowercased sequence of letters and combining marks in any script. All other characters are separators.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pestle.llm.arrays import lengths_to_offsets

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
# Sentinel bucket for n-grams that cross a word boundary or contain only boundary markers.
NO_SUBWORD = NUM_BUCKETS
STRIDE = 1 << 16

_BOUNDARY = 0
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CodePointBatch:
    """A batch of texts as a flat array of code points. Text ``i`` starts at ``bounds[i]`` with a boundary marker."""

    def __init__(self, texts: pa.Array):
        joined = " ".join(["", *texts.to_pylist(), " " * MAX_NGRAM_LENGTH])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_present = np.zeros(code_points.max() + 1, bool)
        is_present[code_points] = True
        lowercase_map = np.full(len(is_present), _BOUNDARY, np.uint32)
        is_letter = np.zeros(len(is_present), bool)
        for code_point in np.flatnonzero(is_present).tolist():
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                lowercase_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        self.bounds = lengths_to_offsets(np.asarray(pc.utf8_length(texts)) + 1)
        self.has_letter = np.logical_or.reduceat(
            is_letter[code_points], self.bounds[:-1]
        )
        self._points = lowercase_map[code_points]

    def buckets(self, start: int, stop: int) -> np.ndarray:
        """Return the hash buckets for a span, with one row per n-gram length and one column per start position."""
        size = stop - start
        bucket_ids = np.empty((MAX_NGRAM_LENGTH, size), np.intp)
        hashes = np.ones(size, np.uint32)
        is_within_word = np.ones(size, bool)
        has_word_char = np.zeros(size, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            code_points = self._points[start + offset : stop + offset]
            hashes = (hashes ^ (hashes >> 15) ^ (code_points << 8)) * _HASH_MULTIPLIER
            has_word_char |= code_points != _BOUNDARY
            bucket_ids[offset] = np.where(
                is_within_word & has_word_char, hashes >> (32 - BUCKET_BITS), NO_SUBWORD
            )
            if offset:
                is_within_word &= code_points != _BOUNDARY
        return bucket_ids

    def passages(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Split each text into evenly sized spans of at most ``size`` code points, as (text index, start, stop)."""
        for text_index, (start, stop) in enumerate(
            zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True)
        ):
            length = stop - start
            num_spans = -(-length // size)
            yield from (
                (
                    text_index,
                    start + length * i // num_spans,
                    start + length * (i + 1) // num_spans,
                )
                for i in range(num_spans)
            )

    def totals(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, the sum of its subwords' rows in ``table`` (one row per bucket) and its subword count."""
        columns = np.zeros((table.shape[1] + 1, NUM_BUCKETS + 1), np.float32)
        columns[:-1, :NUM_BUCKETS], columns[-1, :NUM_BUCKETS] = table.T, 1
        sums = np.zeros((len(columns), len(self.bounds) - 1))
        for start in range(0, self.bounds[-1], STRIDE):
            stop = min(start + STRIDE, self.bounds[-1])
            bucket_ids = self.buckets(start, stop)
            text_slice = slice(
                np.searchsorted(self.bounds, start, "right") - 1,
                np.searchsorted(self.bounds, stop),
            )
            text_starts = np.maximum(self.bounds[text_slice] - start, 0)
            for total, column in zip(sums, columns, strict=True):
                total[text_slice] += np.add.reduceat(
                    column.take(bucket_ids).sum(axis=0), text_starts, dtype=np.float64
                )
        return sums[:-1].T, sums[-1]
