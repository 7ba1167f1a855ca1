"""Filter a large table by a small set of keys while minimizing the data scanned and shuffled.

Three filters are applied in order. Range predicates covering the keys are pushed down to the scan, which skips Parquet
files and pages outside them. If the keys are too large to broadcast, a broadcast Bloom filter drops most non-matching
rows before the shuffle. An exact join then determines the result, so the first two are only optimizations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from pestle.functions.sql import literal, quoted
from pestle.operators.joins import semi_join
from pestle.runtime import (
    Materializer,
    get_broadcast_threshold,
    key_bytes,
    store_with_metrics,
)

# Kept low so the generated code for the scan filter stays small.
MAX_RANGES = 32
# Maximum number of narrow ranges collected to the driver for merging.
MAX_SPANS = 4096
BLOOM_ROW_BYTES = 16
BLOOM_BITS_PER_KEY = 4
# Keys per 64-bit word at which a Bloom filter is saturated and would pass most rows.
BLOOM_FULL = 32

KeyRange = tuple[str, str]


@dataclass(frozen=True)
class KeySet:
    """The keys in ``columns`` of the materialized ``rows``, with the metrics collected on write in ``measured``.

    Duplicate keys are allowed, and null keys never match. If the first column is a string, it provides the range
    predicates, which prune best when the table's files are sorted by it. The keys may use up to ``broadcast_share`` of
    the broadcast threshold.
    """

    rows: DataFrame
    columns: Sequence[str]
    measured: Mapping[str, Any]
    broadcast_share: float = 1

    @classmethod
    def stored(
        cls, store: Materializer, df: DataFrame, columns: Sequence[str], **metrics: str
    ) -> KeySet:
        """Materialize ``df``, collecting key size metrics and any extra SQL aggregates in the same pass."""
        stored_df, measured = store_with_metrics(
            store, df, _key_size_metrics(columns) | metrics
        )
        return cls(stored_df, columns, measured)

    def __len__(self) -> int:
        return self.measured["key_rows"]

    def split_by(self, value: Column) -> dict[Any, KeySet]:
        """Split into one key set per distinct ``value`` (low cardinality), sharing this set's broadcast budget."""
        metrics = _key_size_metrics(self.columns)
        subsets = {}
        for group_value, *sizes in (
            self.rows.groupBy(value).agg(*map(expr, metrics.values())).collect()
        ):
            measured = dict(zip(metrics, sizes))
            share = (
                self.broadcast_share
                * measured["key_bytes"]
                / max(self.measured["key_bytes"], 1)
            )
            subsets[group_value] = KeySet(
                self.rows.where(value.eqNullSafe(group_value)),
                self.columns,
                measured,
                share,
            )
        return subsets

    def select_from(
        self,
        table: DataFrame,
        spread_by: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of ``table`` that match a key, optionally restricted to the subset of keys in ``only``.

        ``spread_by`` lists the columns that distinguish rows sharing a key, used to salt hot keys.
        """
        return self.match(table.where(self.is_covered), spread_by, only)

    def match(
        self,
        table: DataFrame,
        spread_by: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`select_from`, but without the range predicates, which prune little of an unsorted table."""
        keys_df = (self.rows if only is None else only).select(*self.columns)
        if self.fits_broadcast():
            return table.join(
                broadcast(keys_df), list(self.columns), "left_semi"
            ).select(*map(quoted, table.columns))
        if words := self._bloom_words():
            table = _apply_bloom_filter(table, keys_df, words)
        return semi_join(
            table, keys_df.distinct(), spread_by, self.measured["key_bytes"]
        )

    def remove_from(self, table: DataFrame) -> DataFrame:
        """Anti-join ``table`` against the keys. Assumes the table has no hot keys."""
        keys_df = self.rows.select(*self.columns)
        # Without a hint, Spark would auto-broadcast up to the full threshold.
        distinct_df = (
            keys_df.distinct().hint("merge")
            if self.broadcast_share < 1
            else keys_df.distinct()
        )
        return table.join(
            broadcast(keys_df) if self.fits_broadcast() else distinct_df,
            keys_df.columns,
            "left_anti",
        )

    def remove_in_place(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the result of :meth:`remove_from` in two parts: the unshuffled rows and the shuffled rows."""
        candidates_df, unmatched_df = self.sift(table)
        return unmatched_df, (
            table.limit(0) if self.fits_broadcast() else self.remove_from(candidates_df)
        )

    def sift(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table``, without shuffling it, into rows that may match a key and rows that definitely do not."""
        keys_df = self.rows.select(*self.columns)
        columns = list(map(quoted, table.columns))
        if self.fits_broadcast():
            dfs = (
                table.join(broadcast(keys_df), keys_df.columns, how)
                for how in ("left_semi", "left_anti")
            )
            return tuple(df.select(*columns) for df in dfs)
        if words := self._bloom_words():
            return _apply_bloom_filter(table, keys_df, words), _apply_bloom_filter(
                table, keys_df, words, passing=False
            )
        return table, table.limit(0)

    @cached_property
    def is_covered(self) -> Column:
        """A predicate that covers every key with at most ``MAX_RANGES`` ranges."""
        column = quoted(self.columns[0])
        if dict(self.rows.dtypes)[self.columns[0]] != "string":
            return lit(True)
        return expr(
            key_range_predicate(column, merge_key_ranges(self._spans(), MAX_RANGES))
        )

    def fits_broadcast(self) -> bool:
        return self.measured["key_bytes"] <= self._broadcast_limit()

    def _broadcast_limit(self) -> int:
        return math.floor(
            self.broadcast_share * get_broadcast_threshold(self.rows.sparkSession)
        )

    def _bloom_words(self) -> int:
        """Return the size in words of a broadcastable Bloom filter, or 0 if the keys would saturate it."""
        words = min(self._broadcast_limit() // BLOOM_ROW_BYTES, len(self))
        return words if len(self) < BLOOM_FULL * words else 0

    def _spans(self) -> list[KeyRange]:
        """Collect one range per key or, if there are too many keys, one (min, max) range per key prefix."""
        keys_df = self.rows.select(col(quoted(self.columns[0])).alias("key")).where(
            "key IS NOT NULL"
        )
        ranges = [
            (key, key)
            for (key,) in keys_df.orderBy(xxhash64("key")).take(MAX_SPANS + 1)
        ]
        while len(ranges) > MAX_SPANS:
            prefix_length = _choose_prefix_length([low for low, _ in ranges])
            bounds_df = keys_df.groupBy(substring("key", 1, prefix_length)).agg(
                F.min("key"), F.max("key")
            )
            ranges = [(low, high) for _, low, high in bounds_df.take(MAX_SPANS + 1)]
        return ranges


def _key_size_metrics(columns: Sequence[str]) -> dict[str, str]:
    return {
        "key_rows": "count(*)",
        "key_bytes": " + ".join(key_bytes(quoted(name)) for name in columns),
    }


def _choose_prefix_length(keys: Sequence[str]) -> int:
    """Return the longest prefix length that yields at most ``MAX_SPANS // 4`` distinct prefixes."""
    max_length = max(map(len, keys))
    return next(
        (
            n
            for n in range(max_length)
            if len({key[: n + 1] for key in keys}) > MAX_SPANS // 4
        ),
        max_length,
    )


def merge_key_ranges(ranges: Sequence[KeyRange], limit: int) -> list[KeyRange]:
    """Merge disjoint ranges into at most ``limit`` covering ranges, splitting at the widest gaps."""
    ranges = sorted(set(ranges))
    max_bytes = max(
        (len(bound.encode()) for key_range in ranges for bound in key_range), default=0
    )

    def gap_before(i: int) -> int:
        low, high = (
            int.from_bytes(key.encode().ljust(max_bytes, b"\0"))
            for key in (ranges[i - 1][1], ranges[i][0])
        )
        return high - low

    splits = sorted(
        sorted(range(1, len(ranges)), key=gap_before, reverse=True)[: limit - 1]
    )
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise([0, *splits, len(ranges)])
        if ranges
    ]


def key_range_predicate(column: str, ranges: Sequence[KeyRange]) -> str:
    """Build a SQL predicate that tests by binary search whether ``column`` is in one of the sorted, disjoint ranges."""

    def exclude_gaps(subranges: Sequence[KeyRange]) -> str:
        if len(subranges) == 1:
            return "true"
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        below_gap = f"{column} <= {literal(lower[-1][1])}"
        above_gap = f"{column} >= {literal(upper[0][0])}"
        return f"({below_gap} AND {exclude_gaps(lower)} OR {above_gap} AND {exclude_gaps(upper)})"

    if not ranges:
        return "false"
    return f"{column} >= {literal(ranges[0][0])} AND {column} <= {literal(ranges[-1][1])} AND {exclude_gaps(ranges)}"


def _apply_bloom_filter(
    table: DataFrame, keys_df: DataFrame, words: int, passing: bool = True
) -> DataFrame:
    """Return all rows that match a key plus a few false positives, or the remaining rows if ``passing`` is false.

    The Bloom filter is a broadcast table of at most ``words`` 64-bit words.
    """
    key_hash = xxhash64(
        *[col(quoted(name)).cast(dtype) for name, dtype in keys_df.dtypes]
    )
    word_index = pmod(shiftright(key_hash, 6 * BLOOM_BITS_PER_KEY), words).alias(
        "_word"
    )
    mask = lit(0).cast("bigint")
    for i in range(BLOOM_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_df = broadcast(keys_df.groupBy(word_index).agg(bit_or(mask).alias("_filled")))
    probe_df = table.select("*", word_index).join(bloom_df, "_word", "left")
    might_contain = mask.bitwiseAND(col("_filled")).eqNullSafe(mask)
    return probe_df.where(might_contain if passing else ~might_contain).drop(
        "_word", "_filled"
    )
