"""Exact deduplication by deterministic block naming, using only built-in DataFrame functions.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the ``name`` column).
Adjacent ids are paired and the pairs are assigned ids in the same way, level by level, until each text is reduced to
one id. Two texts end at the same level with the same id if and only if they are equal: the comparison does not rely
on a hash.

The text is shuffled once. Each later level shuffles a few integers per pair and is half the size of the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from pestle.llm.expressions import bind_once
from pestle.llm.steps import (
    join_lookup,
    deduplicate_by_group,
    store,
    materialize_with_cleanup,
)
from pestle.llm.texts import row_key, sanitized_text
from pestle.operators.joins import union_by_name
from pestle.runtime import create_local_df

BLOCK_BYTES = 1024
NO_PARTNER = 0
SAMPLING_INTERVAL = 50
HOT_VALUES_PER_PARTITION = 2


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips runs that are already a single space."""
    return regexp_replace(text, r"[\x09-\x0D]\s*|\x20\s+", " ")


def group_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each row of ``docs`` to a group of rows with identical text after whitespace normalisation.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text), the content id as ``level`` and ``name``, and ``row_key``. Content ids
    are only comparable within one call.

    Null and empty texts form one group. Duplicate rows each count towards the group size and get the same result. A
    null id is kept only if its group has no non-null id. Long texts are compared in full. Other columns do not affect
    the grouping, and empty input returns no rows.
    """
    content_ids = materialize_with_cleanup(
        lambda df: _assign_content_ids(df, block_bytes), docs
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    with_groups = join_lookup(
        content_ids, groups, "level", "name", spread_by=["row_key"]
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return with_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        "text_sha256",
        "level",
        "name",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one unchanged row per :func:`group_exact_duplicates` group, even if several share the smallest id."""
    return deduplicate_by_group(
        docs, group_exact_duplicates(docs, block_bytes), "level", "name"
    )


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    sample = docs.sample(1 / SAMPLING_INTERVAL, seed=1)
    ids = store(
        _assign_value_ids(
            _split_into_blocks(docs, block_bytes),
            _split_into_blocks(sample, block_bytes),
            ["block"],
        )
    )
    doc_metadata = ids.where("position = 0").select("row_key", "doc_id", "text_sha256")
    max_width = ids.agg(F.max("width")).first()[0] or 1
    content_ids_by_level = [_select_fully_reduced(ids, 0).distinct()]
    for level in range(1, (max_width - 1).bit_length() + 1):
        pairs = _pairs(ids.where("width > 1"))
        ids = store(
            _assign_value_ids(
                pairs,
                pairs.where(F.hash("row_key") % SAMPLING_INTERVAL == 0),
                ["left", "right"],
            )
        )
        content_ids_by_level.append(_select_fully_reduced(ids, level))
    return doc_metadata.join(union_by_name(content_ids_by_level), "row_key")


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` rows of ``block`` and ``position``. An empty text yields one block."""

    def split_content(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(content, start, block_bytes))

    normalized = docs.select(
        row_key(),
        "doc_id",
        normalize_whitespace(sanitized_text()).cast("binary").alias("content"),
    )
    block_count = greatest(ceil(length("content") / block_bytes), lit(1))
    enriched = normalized.withColumns(
        {"width": block_count, "text_sha256": sha2("content", 256)}
    )
    blocks = enriched.select(
        "*",
        posexplode(bind_once(col("content"), split_content)).alias("position", "block"),
    ).drop("content")
    return blocks.withColumn(
        "text_sha256", when(col("position") == 0, col("text_sha256"))
    )


def _pairs(ids: DataFrame) -> DataFrame:
    """Group each text's adjacent ids into ``left`` and ``right`` pairs."""
    with_pair_position = ids.selectExpr(
        "row_key",
        "(width + 1) DIV 2 AS width",
        "position DIV 2 AS position",
        "position % 2 AS side",
        "name",
    )
    left, right = (F.max(when(col("side") == side, col("name"))) for side in (0, 1))
    pair_aggs = left.alias("left"), coalesce(right, lit(NO_PARTNER)).alias("right")
    return with_pair_position.groupBy("row_key", "width", "position").agg(*pair_aggs)


def _select_fully_reduced(ids: DataFrame, level: int) -> DataFrame:
    return ids.where("width = 1").select("row_key", lit(level).alias("level"), "name")


def _assign_value_ids(
    df: DataFrame, sample: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Replace ``value_cols`` with a non-zero id, ``name``, that two rows share if and only if their values are equal.

    Values are hashed into 2^32 buckets, and an id combines the bucket with the value's rank within it. Hot values
    (those frequent in the sample) get negative ids from a broadcast lookup table instead, so their rows can be spread
    across buckets to avoid skew.
    """
    with_hot_ids = df.join(
        broadcast(_assign_hot_value_ids(sample, value_cols)), value_cols, "left"
    )
    is_rare = col("name").isNull()
    bucket_hash = when(is_rare, xxhash64(*value_cols)).otherwise(
        xxhash64("row_key", "position")
    )
    rare_values = {column: when(is_rare, col(column)) for column in value_cols}
    bucketed = with_hot_ids.withColumns(
        {"bucket": shiftrightunsigned(bucket_hash, 32), **rare_values}
    )
    rank = (
        dense_rank()
        .over(Window.partitionBy("bucket").orderBy(*value_cols))
        .cast("long")
    )
    return bucketed.withColumn(
        "name", coalesce("name", shiftleft(rank, 32) + col("bucket"))
    ).drop("bucket", *value_cols)


def _assign_hot_value_ids(sample: DataFrame, value_cols: list[str]) -> DataFrame:
    """Assign ids to at most two hot values per shuffle partition. Any other value fills less than half a partition."""
    spark = sample.sparkSession
    limit = HOT_VALUES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    repeated_values = sample.groupBy(*value_cols).count().where("count > 1")
    hot_values = (
        repeated_values.orderBy(desc("count"), *value_cols)
        .limit(limit)
        .select(*value_cols)
    )
    id_rows = [(*row, -rank) for rank, row in enumerate(hot_values.collect(), 1)]
    return create_local_df(spark, id_rows, f"{hot_values.schema.toDDL()}, name long")
