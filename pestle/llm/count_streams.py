"""Compute each phrase's prefix, suffix and extension counts using merge joins over sorted count streams.

The counts are kept as two streams. In prefix order, a phrase sorts after all its prefixes and immediately before its
right extensions, so a single pass can merge join all phrase lengths, with one cursor per length. Suffix order, with
the words reversed, gives the suffixes and left extensions. A final merge join combines the two results. There are no
hash lookups: Spark does the sorting, and each task holds only its cursors in memory.

Each stream is range partitioned into segments at sampled split points. A phrase whose extensions cross a split point
is replicated into the following segment, so phrases that start with a frequent word are spread over many tasks, at
the cost of a few extra rows per split point.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    lit,
    reverse,
    split,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PHRASES_PER_SEGMENT = 50_000
MAX_SEGMENTS = 20_000
SAMPLES_PER_SEGMENT = 16
SPLIT_POINT_BYTES = 256
BATCH_ROWS = 10_000
# This byte never occurs in UTF-8, so a key with it appended sorts after all of that key's extensions.
MAX_KEY_SENTINEL = b"\xff"

_PARTIAL_CONTEXT_SCHEMA = (
    "key binary, reversed boolean, count long, parts array<long>, extension long"
)
_CONTEXT_SCHEMA = "lang string, phrase string, count long, total long, lefts array<long>, rights array<long>, extension long"


def compute_phrase_contexts(
    counts: DataFrame, segment_phrases: int = PHRASES_PER_SEGMENT
) -> DataFrame:
    """Return each phrase of two or more words with its prefix, suffix and extension counts.

    ``counts`` is a materialised DataFrame of ``lang``, ``phrase`` and ``count``. It must contain every subphrase of its
    phrases, including the empty phrase, whose count becomes ``total``. For a split after k words, ``lefts`` and
    ``rights`` hold the prefix and suffix counts at index k - 1. ``extension`` is the highest count of any one-word
    extension on either side, or 0 if there is none.
    """
    row_count = counts.count()
    num_segments = min(math.ceil(row_count / segment_phrases), MAX_SEGMENTS)
    by_prefix, by_suffix = (
        counts.select(_key(backwards), "count") for backwards in (False, True)
    )
    prefix_split_points = _sample_split_points(by_prefix, row_count, num_segments)
    prefixes = _merge_join_lengths(by_prefix, prefix_split_points, backwards=False)
    suffixes = _merge_join_lengths(
        by_suffix,
        _sample_split_points(by_suffix, row_count, num_segments),
        backwards=True,
    )
    partial_contexts = _partition_and_sort(
        prefixes.unionByName(suffixes), prefix_split_points, repeat_stems=False
    )
    return _map_partitions(partial_contexts, _merge_directions, _CONTEXT_SCHEMA)


def _key(backwards: bool) -> Column:
    """Build the sort key: the hex-encoded language, then the words, each followed by a space.

    A phrase's key is a prefix of its extensions' keys.
    """
    words = array_remove(split("phrase", " "), "")
    ordered_words = reverse(words) if backwards else words
    return (
        concat_ws(" ", F.hex("lang"), ordered_words, lit(""))
        .cast("binary")
        .alias("key")
    )


def _reverse_key(key: bytes) -> bytes:
    lang, *words, end = key.split(b" ")
    return b" ".join([lang, *reversed(words), end])


def _sample_split_points(
    df: DataFrame, row_count: int, num_segments: int
) -> list[bytes]:
    """Sample keys that split a stream into roughly equal segments. The choice of keys does not affect the result."""
    if num_segments < 2:
        return []
    sample = df.sample(min(num_segments * SAMPLES_PER_SEGMENT / row_count, 1.0), seed=1)
    keys = sorted(
        sample.select(substring("key", 1, SPLIT_POINT_BYTES)).toArrow()[0].to_pylist()
    )
    step = max(math.ceil(len(keys) / num_segments), 1)
    return keys[step::step]


def _partition_and_sort(
    df: DataFrame, split_points: Sequence[bytes], repeat_stems: bool
) -> DataFrame:
    """Prepend a ``segment`` id, partition by it and sort each partition by ``key``, which must be the first column."""

    def assign_segments(records: Iterable[tuple]) -> Iterator[tuple]:
        for record in records:
            first = bisect_right(split_points, record[0])
            last = (
                bisect_right(split_points, record[0] + MAX_KEY_SENTINEL, first)
                if repeat_stems
                else first
            )
            yield from ((segment, *record) for segment in range(first, last + 1))

    segmented = _map_partitions(
        df, assign_segments, f"segment int, {', '.join(map(' '.join, df.dtypes))}"
    )
    return segmented.repartitionById(
        len(split_points) + 1, "segment"
    ).sortWithinPartitions("key")


@dataclass(slots=True)
class _StreamCursor:
    """The current phrase of one length, with the highest extension count seen for it so far."""

    key: bytes
    count: int
    extension: int = 0


def _merge_join_lengths(
    df: DataFrame, split_points: Sequence[bytes], backwards: bool
) -> DataFrame:
    """Emit each phrase's forward key with the counts of its ``parts`` (0, 1, 2... words) and most frequent extension."""

    def merge_partition(records: Iterable[tuple]) -> Iterator[tuple]:
        cursors: list[_StreamCursor] = []

        def advance_to(key: bytes) -> Iterator[tuple]:
            while cursors and not key.startswith(cursors[-1].key):
                cursor = cursors.pop()
                if len(cursors) > 1:
                    parts = [prefix.count for prefix in cursors]
                    yield (
                        _reverse_key(cursor.key) if backwards else cursor.key
                    ), backwards, cursor.count, parts, cursor.extension

        for _, key, count in records:
            yield from advance_to(key)
            if cursors:
                cursors[-1].extension = max(cursors[-1].extension, count)
            cursors.append(_StreamCursor(key, count))
        yield from advance_to(MAX_KEY_SENTINEL)

    return _map_partitions(
        _partition_and_sort(df, split_points, repeat_stems=True),
        merge_partition,
        _PARTIAL_CONTEXT_SCHEMA,
    )


def _merge_directions(records: Iterable[tuple]) -> Iterator[tuple]:
    """Merge each phrase's partial results from both sort orders and from every segment its extensions span."""
    for key, partials in groupby(records, itemgetter(1)):
        parts_by_direction, max_extension = {}, 0
        for _, _, backwards, count, parts, extension in partials:
            parts_by_direction[backwards], max_extension = parts, max(
                max_extension, extension
            )
        lang, _, phrase = key[:-1].decode().partition(" ")
        total, *lefts = parts_by_direction[False]
        yield bytes.fromhex(
            lang
        ).decode(), phrase, count, total, lefts, parts_by_direction[True][
            :0:-1
        ], max_extension


def _map_partitions(
    df: DataFrame, transform: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition, passing its rows in order as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in batched(transform(records), BATCH_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)
