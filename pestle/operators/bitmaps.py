"""Exact sets of integer keys that can be stored per group and rolled up to any coarser grain.

Each key is split into a ``bucket`` and one of 32,768 positions within it. A set has one row per bucket, so it never
has to fit in a single task. Each row holds a 4 KB ``bitmap``, or a ``positions`` array if the bucket is sparse. Durable
keys are dense, which keeps the number of buckets low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
)

from pestle.runtime import estimate_size_bytes

SET_COLUMNS = ("bucket", "positions", "bitmap")
# Above this many members, merging a bitmap is cheaper than setting each bit individually.
MAX_POSITIONS = 256
WORDS_PER_BUCKET = 512
# Stored sets take a few bytes per member, but hundreds of times more while being merged at several grains.
STORED_BYTES_PER_TASK = 512 * 1024
MAX_TASKS = 4096


def build_member_sets(
    df: DataFrame, grain: Sequence[str], member_col: str
) -> DataFrame:
    """Build the set of ``member_col`` keys for each group, encoded as ``SET_COLUMNS``. Nulls are ignored."""
    bucket = bitmap_bucket_number(member_col)
    position = bitmap_bit_position(member_col).cast("smallint")
    buckets = df.where(col(member_col).isNotNull()).groupBy(
        *grain, bucket.alias("bucket")
    )
    positions_df = buckets.agg(sort_array(collect_set(position)).alias("positions"))
    is_dense = size("positions") > MAX_POSITIONS
    bitmaps_df = _to_bitmaps(positions_df.where(is_dense), grain)
    return positions_df.where(~is_dense).unionByName(
        bitmaps_df, allowMissingColumns=True
    )


def count_distinct_members(
    sets: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the exact cardinality of the union of each group's sets.

    Bitmaps are merged as 64-bit words, so a sparse set never expands to 4 KB. The words are repartitioned before any
    aggregation, with a partition count that scales with the size of the sets.
    """
    min_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min_partitions,
        min(estimate_size_bytes(sets) // STORED_BYTES_PER_TASK, MAX_TASKS),
    )
    word_keys = [*group_cols, "bucket", "_word"]
    merged = (
        _to_bitmap_words(sets, group_cols)
        .repartition(num_partitions, *word_keys)
        .groupBy(*word_keys)
        .agg(bit_or("_bits").alias("_bits"))
    )
    return merged.groupBy(*group_cols).agg(
        coalesce(F.sum(bit_count("_bits")), lit(0)).alias(output_col)
    )


def _to_bitmap_words(sets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``_bits`` of each non-empty ``_word``. Words are big-endian, hence the XOR with 56."""
    sparse_words = sets.select(
        *group_cols, "bucket", explode("positions").alias("_position")
    ).withColumns(
        {
            "_word": expr("int(_position DIV 64)"),
            "_bits": expr("shiftleft(1L, (_position % 64) ^ 56)"),
        }
    )
    word_index = explode(sequence(lit(0), lit(WORDS_PER_BUCKET - 1)))
    bits = expr("bigint(conv(hex(substring(bitmap, 8 * _word + 1, 8)), 16, -10))")
    dense_words = (
        sets.where("bitmap IS NOT NULL")
        .withColumn("_word", word_index)
        .withColumn("_bits", bits)
    )
    columns = *group_cols, "bucket", "_word", "_bits"
    return sparse_words.select(*columns).union(
        dense_words.select(*columns).where("_bits != 0")
    )


def _to_bitmaps(sets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    members = sets.select(*group_cols, "bucket", explode("positions").alias("position"))
    return members.groupBy(*group_cols, "bucket").agg(
        bitmap_construct_agg("position").alias("bitmap")
    )
