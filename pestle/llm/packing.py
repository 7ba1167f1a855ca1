"""Pack document pieces into training sequences using best-fit decreasing bin packing over the whole corpus.

A piece's placement depends only on its length and on how many pieces precede it. The packing plan is therefore built
from a histogram of piece lengths, grouping consecutive bins with equal free space. The plan's size depends on the
capacity, not the corpus size. Spark then ranks each piece among those of the same length and computes its bin and
offset from the plan. At any scale, the result is identical to placing the pieces sequentially.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    shiftright,
    sort_array,
    struct,
)

from pestle.llm.steps import ROW_BITS, join_lookup, store, materialize_with_row_ids
from pestle.runtime import create_local_df


class PlacementRun(NamedTuple):
    """Placement of equal-length pieces with ranks from ``start`` (inclusive) to ``stop`` (exclusive).

    The pieces fill consecutive bins from ``first_bin``, ``per_bin`` in each, after the ``offset`` tokens already there.
    """

    start: int
    stop: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Open bins indexed by free space, with a segment tree that finds the best fit in O(log capacity).

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, else 0. Inner nodes hold their subtree's max.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[range]] = defaultdict(list)

    def place(self, length: int, count: int = 1) -> list[PlacementRun]:
        """Place ``count`` pieces of ``length`` in order, each in the fullest bin it fits, opening new bins as needed.

        A bin that just received a piece remains the best fit, so it also receives subsequent pieces while they fit.
        """
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        runs, placed = [], 0
        while placed < count:
            space = (
                self._tightest(length)
                if self._most_room[1] >= length
                else self.capacity
            )
            per_bin = min(space // length, count - placed)
            bins = self._take(space, (count - placed) // per_bin)
            if remaining_space := space - per_bin * length:
                self._with_room[remaining_space].append(bins)
                self._refresh(remaining_space)
            runs.append(
                PlacementRun(
                    placed,
                    placed + per_bin * len(bins),
                    bins.start,
                    per_bin,
                    self.capacity - space,
                )
            )
            placed = runs[-1].stop
        return runs

    def _take(self, space: int, max_bins: int) -> range:
        """Pop up to ``max_bins`` consecutive bins with ``space`` free. Opens new bins if ``space`` is the capacity."""
        if space == self.capacity:
            self.opened += max_bins
            return range(self.opened - max_bins, self.opened)
        bins = self._with_room[space].pop()
        if remaining_bins := bins[max_bins:]:
            self._with_room[space].append(remaining_bins)
        self._refresh(space)
        return bins[:max_bins]

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + space
        tree[node] = space if self._with_room[space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Every row, including duplicates, gets its own position, and pieces of equal length are placed in storage order.
    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all other columns are preserved. An empty input returns no rows.

    Partitions are sorted by length, so each (length, partition) group has consecutive row ids and only the groups
    need ranking. Pieces are shuffled only if there are too many groups to broadcast, and then by group key.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), col("length").cast("long")
    )
    numbered = materialize_with_row_ids(
        wrapped.sortWithinPartitions("length"), "number"
    )
    numbered = numbered.withColumn("task", shiftright("number", ROW_BITS))
    groups = store(
        numbered.groupBy("length", "task").agg(
            F.min("number").alias("first"), F.count("*").alias("size")
        )
    )

    # Collecting capacity + 1 distinct lengths is enough: with that many, at least one must fail validation.
    bins = OpenBins(capacity)
    counts = (
        groups.groupBy("length").sum("size").orderBy(desc("length")).take(capacity + 1)
    )
    plan_schema = f"length long, runs array<struct<{', '.join(f'{name}: long' for name in PlacementRun._fields)}>>"
    plan = create_local_df(
        pieces.sparkSession,
        [(length, bins.place(length, n)) for length, n in counts],
        plan_schema,
    )

    ranked = groups.withColumn(
        "rank",
        F.sum("size").over(Window.partitionBy("length").orderBy("task")) - col("size"),
    )
    runs_expr = (
        "filter(runs, run -> run.start < rank + size AND rank < run.stop) AS runs"
    )
    planned = store(
        join_lookup(ranked, plan, "length").selectExpr(
            "length", "task", "rank - first AS shift", runs_expr
        )
    )
    assigned = join_lookup(numbered, planned, "length", "task").selectExpr(
        "piece",
        "length",
        "number + shift AS rank",
        "filter(runs, run -> number + shift < run.stop)[0] AS run",
    )
    return assigned.selectExpr(
        "piece.*",
        "run.first_bin + (rank - run.start) DIV run.per_bin AS sequence_id",
        "run.offset + (rank - run.start) % run.per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
