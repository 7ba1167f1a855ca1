"""Deduplicate rows and resolve matching records to a golden record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from pestle.functions.sql import quoted
from pestle.operators.joins import Lookup, look_up, union_by_name
from pestle.operators.key_sets import KeySet
from pestle.runtime import Materializer, checkpoint


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    duplicate_flag: str | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order``. ``duplicate_flag`` names a column marking keys that had duplicates.

    Filtering on the rank lets Spark drop duplicates before the shuffle, so each task sends at most two rows even for
    a heavily skewed key. This is why the flag checks for a second row instead of counting.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", row_number().over(window))
    if duplicate_flag:
        ranked = ranked.where("_rank <= 2").withColumn(
            duplicate_flag, lead("_rank").over(window).isNotNull()
        )
    return ranked.where("_rank = 1").drop("_rank")


def split_duplicate_candidates(
    df: DataFrame,
    *columns: str,
    among: DataFrame | None = None,
    store: Materializer = checkpoint,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have a duplicate value in any of ``columns`` and rows that are known unique.

    Only hashes of the values are shuffled, so deduplication can avoid shuffling most rows. Nulls compare equal.
    ``df`` is read several times and must be deterministic. If ``among`` is given, values are counted there instead;
    it must be a superset of ``df``.
    """
    candidate_dfs, unique_df, reference_df = [], df, df if among is None else among
    for column in columns:
        value_hash = xxhash64(quoted(column)).alias("_hash")
        duplicate_hashes = KeySet.stored(
            store,
            reference_df.groupBy(value_hash).count().where("count > 1").select("_hash"),
            ["_hash"],
        )
        matched_df, unique_df = (
            part.drop("_hash")
            for part in duplicate_hashes.sift(unique_df.select("*", value_hash))
        )
        candidate_dfs.append(matched_df)
    return union_by_name(candidate_dfs), unique_df


def mark_latest_version(
    df: DataFrame, key: str, version: str, flag_col: str
) -> DataFrame:
    """Flag each key's highest version, given one row per key and version. A null version is never the latest."""
    max_version = F.max(version).over(Window.partitionBy(key))
    return df.withColumn(flag_col, coalesce(col(version) == max_version, lit(False)))


def select_golden_records(
    records: DataFrame, id_col: str, match: Column, size: str = "duplicate_cnt"
) -> DataFrame:
    """Return the record with the smallest id for each ``match`` value, along with the size of its group."""
    golden_record = min_by(struct(*map(quoted, records.columns)), quoted(id_col)).alias(
        "_winner"
    )
    groups = records.groupBy(match.alias("_match")).agg(
        golden_record, count("*").cast("int").alias(size)
    )
    return groups.select("_winner.*", quoted(size))


def with_golden_id(
    records: DataFrame, id_col: str, match: Column, name: str = "golden_id"
) -> DataFrame:
    """Add the id of each record's golden record, as in :func:`select_golden_records`. ``match`` must not be null.

    A record with no duplicates is its own golden record, so the lookup only contains groups of two or more.
    """
    keyed = records.withColumn("_match", match)
    groups = keyed.groupBy("_match").agg(
        F.min(id_col).alias("_winner"), count("*").alias("_size")
    )
    golden_ids = Lookup.by(groups.where("_size > 1").drop("_size"), "_match")
    joined = look_up(keyed, [golden_ids], spread_by=[id_col])
    return joined.withColumn(name, coalesce("_winner", id_col)).drop(
        "_match", "_winner"
    )
