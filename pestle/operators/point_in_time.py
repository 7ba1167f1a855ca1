"""Point-in-time (as-of) joins against versioned rows, implemented as an equi-join on time buckets.

All versions of a key start in one bucket. An oversized bucket is split into roughly one equal-width time slot per
version, and each version is replicated to the slots it overlaps, which at most doubles the row count. Slots that are
still oversized after a burst of versions are split again. Input rows compute their bucket from the same splits, so
each is compared with only a few versions, however many its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_part,
    expr,
    hour,
    lit,
    minute,
    unix_date,
    when,
)

from pestle.operators.joins import Lookup, look_up
from pestle.runtime import materialize

VERSIONS_PER_BUCKET = 4
# Sentinels for unbounded intervals, in epoch microseconds. Both are outside the range of any real timestamp.
ALWAYS, FOR_EVER = -(2**62), 2**62

_SLOT_COLUMNS = ("_low", "_high", "_width", "_slot")


def point_in_time_join(
    df: DataFrame,
    versions_df: DataFrame,
    on: str,
    event_time: Column,
    spread_by: Sequence[str] = (),
    first_version_covers_past: bool = True,
) -> DataFrame:
    """Add the columns of the version valid at each row's event time: ``start_date <= event_time < end_date``.

    Versions of a key must not overlap, and a null ``end_date`` is open-ended. ``start_date`` is the load time rather
    than the business effective time, so by default the first version also matches all earlier events.
    """
    start = _wall_clock_micros(col("start_date"))
    if first_version_covers_past:
        start = when(start > F.min(start).over(Window.partitionBy(on)), start)
    end = _wall_clock_micros(col("end_date"))
    intervals_df = versions_df.withColumns(
        {"_from": coalesce(start, lit(ALWAYS)), "_to": coalesce(end, lit(FOR_EVER))}
    )
    df, intervals_df = assign_time_buckets(
        df.withColumn("_at", _wall_clock_micros(event_time)),
        intervals_df,
        on,
        spread_by,
    )
    version_lookup = Lookup(
        intervals_df,
        {on: col(on), "_bucket": col("_bucket")},
        condition=lambda version_col: (version_col("_from") <= col("_at"))
        & (col("_at") < version_col("_to")),
    )
    return look_up(df, [version_lookup], spread_by).drop(
        "_at", "_bucket", "_from", "_to"
    )


def assign_time_buckets(
    df: DataFrame, intervals_df: DataFrame, on: str, spread_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_bucket`` column to rows with an ``_at`` timestamp and to ``[_from, _to)`` intervals.

    A bucket is identified by its start time and holds at most ``VERSIONS_PER_BUCKET`` intervals per key.
    """
    df, intervals_df = (
        side.withColumn("_bucket", lit(ALWAYS))
        for side in (df, intervals_df.where("_from < _to"))
    )
    while not (splits_df := _compute_bucket_splits(intervals_df, on)).isEmpty():
        split_lookups = [Lookup.by(materialize(splits_df), on, "_bucket")]
        overlapping_slots = (
            f"explode(sequence({_slot_expr('_from')}, {_slot_expr('_to - 1')}))"
        )
        intervals_df = materialize(
            _rebucket_by_slot(
                look_up(intervals_df, split_lookups, ["_from"]), overlapping_slots
            )
        )
        df = _rebucket_by_slot(look_up(df, split_lookups, spread_by), _slot_expr("_at"))
    return df, intervals_df


def _compute_bucket_splits(intervals_df: DataFrame, on: str) -> DataFrame:
    """Compute equal-``_width`` slots for each oversized bucket, from its earliest interval end to its latest start."""
    aggs = (
        count("*").alias("_spans"),
        F.min("_to").alias("_low"),
        F.max("_from").alias("_high"),
    )
    oversized_df = (
        intervals_df.groupBy(on, "_bucket")
        .agg(*aggs)
        .where(f"_spans > {VERSIONS_PER_BUCKET} AND _low <= _high")
    )
    return oversized_df.withColumn(
        "_width", expr("(_high - _low) DIV _spans + 1")
    ).drop("_spans")


def _slot_expr(time_expr: str) -> str:
    """Build SQL for a timestamp's slot. Slot -1 keeps the bucket ID, for times before ``_low`` and unsplit buckets."""
    return f"IF({time_expr} >= _low, (least({time_expr}, _high) - _low) DIV _width, -1)"


def _rebucket_by_slot(df: DataFrame, slot_sql: str) -> DataFrame:
    slots_df = df.withColumn("_slot", expr(slot_sql))
    return slots_df.withColumn(
        "_bucket", expr("IF(_slot < 0, _bucket, _low + _slot * _width)")
    ).drop(*_SLOT_COLUMNS)


def _wall_clock_micros(timestamp: Column) -> Column:
    """Convert wall-clock time to epoch microseconds, independent of the session time zone and daylight saving."""
    local_ts = timestamp.cast("timestamp_ntz")
    minutes = (
        unix_date(local_ts.cast("date")).cast("bigint") * 24 + hour(local_ts)
    ) * 60 + minute(local_ts)
    return minutes * 60_000_000 + (date_part(lit("SECOND"), local_ts) * 1_000_000).cast(
        "bigint"
    )
