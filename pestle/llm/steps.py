"""Steps shared by several operators: materializing results, selecting frequent values and deduplicating by group."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    length,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
)

from pestle.functions.sql import quoted
from pestle.llm.texts import row_key
from pestle.operators.joins import Lookup, look_up
from pestle.runtime import (
    get_broadcast_threshold,
    fits_size_limit,
    create_local_df,
    get_checkpoint_dir,
    temporary_folder,
)

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Broadcast join keys up to this size to avoid shuffling the texts, even if the session's broadcast threshold is lower.
MAX_BROADCAST_KEY_BYTES = 16 * 1024 * 1024
# monotonically_increasing_id() puts the index within a partition in this many low bits, and the partition id above.
ROW_BITS = 33

_checkpoint_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)
_writers_lock = threading.Lock()
# Per-session stack of the settings saved by in-progress writes. The first entry is the session's original value.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends. The last thread to exit restores the original setting."""
    with _writers_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory to survive executor loss, and clean up their shuffle files."""
    return _materialize_to(_checkpoint_dir.get(), rows)


def _materialize_to(folder: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder or get_checkpoint_dir(spark)}/pestle-step-{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit, except results written with the yielded function."""
    materialize_output = partial(_materialize_to, _checkpoint_dir.get())
    with temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        token = _checkpoint_dir.set(temp_dir)
        try:
            yield materialize_output
        finally:
            _checkpoint_dir.reset(token)


def materialize_with_cleanup(
    transform: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> DataFrame:
    """Materialize ``transform(docs)`` and delete its intermediate results."""
    with passing_steps(docs.sparkSession) as materialize_output:
        return materialize_output(transform(docs))


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Broadcast materialized keys for a join with full texts if they fit ``MAX_BROADCAST_KEY_BYTES``, else shuffle."""
    can_broadcast = get_broadcast_threshold(keys.sparkSession) > 0 and fits_size_limit(
        keys, MAX_BROADCAST_KEY_BYTES
    )
    return broadcast(keys) if can_broadcast else keys


def materialize_with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Materialize ``rows`` with an id that is unique, even across duplicate rows, and stable across reads."""
    return store(rows.withColumn(id_col, monotonically_increasing_id()))


def with_global_row_number(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global row ``number``. The ``order_by`` columns must define an order without ties.

    Rows are materialized in sorted range partitions along with their index in the partition, so both stay stable if
    an executor is lost. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize_with_row_ids(rows.orderBy(*order_by), "place").withColumn(
        "range", shiftright("place", ROW_BITS)
    )
    offsets, preceding_rows = [], 0
    for partition_id, size in sorted(sorted_df.groupBy("range").count().collect()):
        offsets.append((partition_id, preceding_rows - (partition_id << ROW_BITS)))
        preceding_rows += size
    with_offsets = sorted_df.join(
        broadcast(
            create_local_df(rows.sparkSession, offsets, "range long, shift long")
        ),
        "range",
    )
    return with_offsets.withColumn("number", col("place") + col("shift")).drop(
        "range", "place", "shift"
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, *on: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Join a lookup table with unique keys, broadcasting it if it fits and salting hot keys otherwise."""
    return look_up(rows, [Lookup.by(lookup_df, *on)], spread_by)


def select_most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest positive counts, using a power-of-two cutoff to avoid a sort."""
    bit_length = length(F.bin(count_col))
    total = 0
    for bits, num_rows in sorted(
        df.groupBy(bit_length).count().collect(), reverse=True
    ):
        total += num_rows
        if total > limit:
            return df.where(bit_length > bits)
    return df


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, *group_cols: str
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each group.

    ``members`` gives every row's ``doc_id``, ``row_key`` and group. Null ids sort last. Ties are broken by ``row_key``
    and then by the remaining columns, so exactly one row is kept. Only the keys of dropped or repeated rows are joined
    to the texts, so the texts are not shuffled as long as those keys can be broadcast.
    """
    key_counts = store(
        members.groupBy(*group_cols, "doc_id", "row_key").agg(
            count("*").alias("repeats")
        )
    )
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))[
        "row_key"
    ].alias("winner")
    with_canonical = join_lookup(
        key_counts,
        key_counts.groupBy(*group_cols).agg(canonical_key),
        *group_cols,
        spread_by=["row_key"],
    )
    duplicates = with_canonical.where("row_key != winner OR repeats > 1")
    duplicate_keys = store(duplicates.selectExpr("row_key", "row_key = winner AS won"))

    keyed_docs = docs.select(
        row_key(), struct(*map(quoted, docs.columns)).alias("document")
    )
    deduplicated = keyed_docs.join(
        prepare_join_keys(duplicate_keys), "row_key", "left_anti"
    )
    tied_keys = duplicate_keys.where("won")
    if not tied_keys.isEmpty():
        tied_groups = keyed_docs.join(
            prepare_join_keys(tied_keys), "row_key", "left_semi"
        ).groupBy("row_key")
        deduplicated = deduplicated.unionByName(
            tied_groups.agg(min_by("document", to_json("document")).alias("document"))
        )
    return deduplicated.select("document.*")
