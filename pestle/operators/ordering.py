"""Operators over the order of a whole table that never gather a large table in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    md5,
    row_number,
    shiftright,
)

from pestle.functions.sql import literal, quoted
from pestle.runtime import fits_size_limit, materialize

ROWS_PER_RANGE = 500_000
SINGLE_RANGE_BYTES = 8 * 1024 * 1024
MAX_RANGES = 10_000
SAMPLES_PER_RANGE = 20
BLOCK_BITS = 16


def _sample_range_bounds(
    rows: DataFrame, order: Sequence[str], row_count: int, rows_per_range: int
) -> list[tuple]:
    ranges = min(math.ceil(row_count / rows_per_range), MAX_RANGES)
    if ranges < 2:
        return []
    share = min(1.0, ranges * SAMPLES_PER_RANGE / row_count)
    sample = sorted(map(tuple, rows.select(*order).sample(share, seed=1).collect()))
    step = max(1, math.ceil(len(sample) / ranges))
    return sample[step::step]


def _with_range_id(
    rows: DataFrame, order: Sequence[str], fences: list[tuple]
) -> DataFrame:
    """Add ``_range``: how many fences lie at or below the row, found by binary search."""
    types = {quoted(name): rows.schema[name].dataType.simpleString() for name in order}
    fields = ", ".join(f"{name}: {kind}" for name, kind in types.items())
    fence_type = f"struct<{fields}>" if len(order) > 1 else types[quoted(order[0])]
    # Parentheses make a struct of several values and leave a single one as it is, which compares much faster.
    posts = ", ".join(f"({', '.join(map(literal, fence))})" for fence in fences)
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(len(fences), 1).bit_length()))
    )
    is_past = f"get(CAST(array({posts}) AS array<{fence_type}>), below + stride - 1) <= ({', '.join(types)})"
    search = f"aggregate(array({strides}), 0, (below, stride) -> IF({is_past}, below + stride, below))"
    return rows.selectExpr("*", f"{search} AS _range")


def with_row_number(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    *,
    after: int = 0,
    row_count: int | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number the rows without gaps from ``after + 1``, ascending by columns that are unique and never null.

    The order is cut into ranges at sampled fence values, each range is numbered by a window of its own, and the
    sizes of the ranges before it are added. Fences and sizes are constants in the plan, so a task that is run again
    after a failure gives every row the same number.

    Pass ``row_count`` when the rows are already stored and counted. Otherwise rows that may be too many for
    one range are stored first, because they are read several times.
    """
    if row_count is None and not fits_size_limit(rows, SINGLE_RANGE_BYTES):
        rows = materialize(rows)
        row_count = rows.count()
    fences = _sample_range_bounds(rows, order, row_count or 0, rows_per_range)
    ranged = _with_range_id(rows, order, fences)
    sizes = dict(ranged.groupBy("_range").count().collect()) if fences else {}
    offsets = accumulate(
        (sizes.get(number, 0) for number in range(len(fences))), initial=after
    )
    before = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    within = f"row_number() OVER (PARTITION BY _range ORDER BY {', '.join(map(quoted, order))})"
    return ranged.selectExpr(
        "* EXCEPT (_range)", f"{before} + {within} AS {quoted(name)}"
    )


def with_preceding_max(
    rows: DataFrame,
    sequence: str,
    value: str,
    name: str,
    within: Sequence[str] = (),
    bits: int = 64,
) -> DataFrame:
    """Add the highest value among all rows of the same ``within`` that have a lower, unique ``sequence`` number.

    A window handles each block of 65,536 consecutive numbers. What precedes a block is the same question asked of
    the blocks' maxima, so four levels cover all 64 bits, and no window ever holds more than one block.
    Numbers that are known to need fewer ``bits`` take fewer levels.
    """

    def add_preceding(members: DataFrame, number: str, bits: int) -> DataFrame:
        is_top = bits <= BLOCK_BITS
        blocks = members.withColumn(
            "_block", lit(0) if is_top else shiftright(number, BLOCK_BITS)
        )
        earlier = (
            Window.partitionBy(*within, "_block")
            .orderBy(number)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        inside = blocks.withColumn(name, F.max(value).over(earlier))
        if is_top:
            return inside.drop("_block")
        peaks = blocks.groupBy(*within, col("_block").alias("_number")).agg(
            F.max(value).alias(value)
        )
        carried = add_preceding(peaks, "_number", bits - BLOCK_BITS).select(
            *within, "_number", name
        )
        joined = inside.join(
            carried.toDF(*within, "_block", "_carried"), [*within, "_block"], "left"
        )
        return joined.withColumn(name, greatest(name, "_carried")).drop(
            "_block", "_carried"
        )

    return add_preceding(rows, sequence, bits).select(*rows.columns, name)


def top_k(
    rows: DataFrame, order: Sequence[Column | str], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows with their 1-based position. Each task keeps its own best ``k``; nothing is fully sorted."""
    best = rows.orderBy(*order).limit(k)
    return best.select(row_number().over(Window.orderBy(*order)).alias(position), "*")


def seeded_sample(
    rows: DataFrame, key: str, size: int, seed: int, position: str = "draw_no"
) -> DataFrame:
    """Exactly ``size`` pseudo-random rows: those with the lowest MD5 of '<seed>|<key>', which any tool can redo."""
    ticket = md5(concat(lit(f"{seed}|"), col(key)))
    return top_k(
        rows.withColumn("_ticket", ticket), ["_ticket", key], size, position
    ).drop("_ticket")
