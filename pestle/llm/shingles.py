"""Word shingle sets, represented as hashes for candidate generation and as words for exact verification.

Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct n-grams of
``width`` words. A shorter text has one shingle made of all its words, and a text without words has none.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pestle.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    run_start_mask,
    splitmix64,
    unpack_string_array,
)
from pestle.llm.texts import map_chunks, split_words

SHINGLES_PER_BUCKET = 1_000_000
MULTIPLE_OWNERS = np.iinfo(np.int64).min

_PACKED_PAIRS_SCHEMA = "bucket long, keys binary, values binary"


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text as a flat array, with per-text offsets."""
    words, word_offsets = split_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(encoded.dictionary)), np.uint64
    )
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    lengths = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = vocab_hashes.take(
        np.asarray(encoded.indices)
    )
    multipliers = splitmix64(np.arange(width)) | np.uint64(1)
    combined = sum(
        padded[i : i + padded_offsets[-1]] * multiplier
        for i, multiplier in enumerate(multipliers)
    )

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    hashes = splitmix64(combined.take(concat_ranges(padded_offsets[:-1], counts)))
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def count_exclusive_shingles(
    texts: DataFrame,
    owner_col: str,
    width: int,
    total_shingles: int,
    sample_fraction: float = 1.0,
) -> DataFrame:
    """Count each owner's shingles that no other owner has, as ``private``. Owners with a count of zero are omitted.

    Only shingles in the lowest ``sample_fraction`` of the hash space are counted. Like a hash collision, sampling can
    only lower a count. Hashes are deduplicated per chunk and shuffled into buckets of bounded size, then the counts are
    shuffled by owner. Both shuffles use packed binary rows, and neither has more entries than there are shingles.
    """
    max_hash = int(sample_fraction * 2**64) - 1
    num_buckets = max(
        math.ceil(total_shingles * sample_fraction / SHINGLES_PER_BUCKET), 1
    )

    def partition_hashes(chunk: pa.RecordBatch) -> list:
        hashes, offsets = shingle_hashes(chunk["text"], width)
        sampled = np.flatnonzero(hashes <= max_hash)
        owners = np.repeat(np.asarray(chunk[owner_col]), np.diff(offsets))
        return _pack_by_bucket(
            *_resolve_owners(hashes[sampled], owners[sampled]), num_buckets
        ).columns

    def count_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owners = _reduce_by_key(batches, _resolve_owners)
        yield _pack_by_bucket(
            *np.unique(owners[owners != MULTIPLE_OWNERS], return_counts=True),
            num_buckets,
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(_reduce_by_key(batches, _sum_by_key)), [owner_col, "private"]
        )

    hashes_by_bucket = map_chunks(
        texts.select(owner_col, "text"), partition_hashes, _PACKED_PAIRS_SCHEMA
    ).groupBy("bucket")
    counts_by_bucket = hashes_by_bucket.applyInArrow(
        count_by_owner, _PACKED_PAIRS_SCHEMA
    ).groupBy("bucket")
    return counts_by_bucket.applyInArrow(sum_counts, f"{owner_col} long, private long")


def _pack_by_bucket(
    keys: np.ndarray, values: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition 64-bit key-value pairs by key and pack them into one row per non-empty bucket."""
    bucket_ids = (splitmix64(keys) % num_buckets).astype(np.int64)
    order, (used_buckets, sizes) = np.argsort(bucket_ids), np.unique(
        bucket_ids, return_counts=True
    )
    packed = (
        to_binary_array(array[order], lengths_to_offsets(sizes) * array.itemsize).cast(
            pa.binary()
        )
        for array in (keys, values)
    )
    return pa.record_batch([used_buckets, *packed], ["bucket", "keys", "values"])


def _reduce_by_key(
    batches: Iterator[pa.RecordBatch], merge_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed key-value pairs one batch at a time, so memory use scales with the number of distinct keys."""
    keys = values = np.empty(0, np.int64)
    for batch in batches:
        batch_keys, batch_values = (
            unpack_string_array(batch[name])[0].view(np.int64)
            for name in ("keys", "values")
        )
        keys, values = merge_fn(
            np.append(keys, batch_keys), np.append(values, batch_values)
        )
    return keys, values


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _resolve_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the owner of each, or ``MULTIPLE_OWNERS`` if it has more than one."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    is_first = run_start_mask(hashes)
    resolved_owners = owners[is_first]
    resolved_owners[np.cumsum(is_first)[run_start_mask(owners) & ~is_first] - 1] = (
        MULTIPLE_OWNERS
    )
    return hashes[is_first], resolved_owners
