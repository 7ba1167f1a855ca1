"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), with the tree stored as DataFrames.

Each byte is modelled as eight binary decisions. Each ``decision`` (the preceding bits of the byte, prefixed with a 1)
has its own context tree over the preceding bytes. A node's weighted probability is the average of its own
Krichevsky-Trofimov (KT) estimate of the training bits and the product of its children's weighted probabilities. The
next bit's probability is then a mixture of the estimates at every depth along its context, each weighted by the
posterior probability that the source's memory ends at that depth.

The bottom-up pass runs one aggregation per depth, and the top-down pass one join per depth. A node has at most 256
children, so there are no hot keys, and the tree is never collected onto one machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, log10, when

from pestle.llm.arrays import lengths_to_offsets, concat_ranges
from pestle.llm.steps import store

MAX_DEPTH = 6
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = b"\xff"
STIRLING_SHIFT = 8


def extract_byte_ngrams(
    texts: Sequence[bytes], depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each byte and end marker packed into an integer with its ``depth`` preceding bytes, plus per-text offsets."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be 0 to {MAX_DEPTH} bytes")
    padded = (BOUNDARY * 8).join([b"", *texts, b""])
    sliding_windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ngrams = sliding_windows.astype(np.int64).take(
        concat_ranges(lengths_to_offsets(lengths + 8)[:-1], lengths + 1)
    )
    return pa.array(ngrams & (256 ** (depth + 1) - 1)), lengths_to_offsets(lengths + 1)


def compute_log10_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``unit``, ``occurrences`` and last-byte ``log10_probability``, given ``trained`` counts."""
    bits = ngrams.selectExpr("*", "explode(sequence(0, 7)) AS later_bits").selectExpr(
        "*",
        "shiftright(unit, 8) AS context",
        "int(shiftright(256 + unit % 256, later_bits + 1)) AS decision",
        "bit_get(unit, later_bits) = 1 AS is_one",
    )
    counts = bits.selectExpr(
        "context",
        "decision",
        "IF(is_one, 0, trained) AS zeros",
        "IF(is_one, trained, 0) AS ones",
    )
    leaf_probabilities = _mix_leaf_probabilities(_compute_node_weights(counts, depth))
    bit_probability = when(col("is_one"), col("one")).otherwise(col("zero"))
    by_ngram = bits.join(leaf_probabilities, ["context", "decision"]).groupBy(
        "unit", "occurrences"
    )
    return by_ngram.agg(F.sum(log10(bit_probability)).alias("log10_probability"))


def _compute_node_weights(counts: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, root first. ``own`` is the KT estimate's share of a node's weighted probability."""
    count_aggs = F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")
    log_estimate = _log_kt_estimate(col("zeros"), col("ones"))
    leaves = counts.groupBy("context", "decision").agg(*count_aggs)
    levels = [
        store(leaves.withColumns({"log_weighted": log_estimate, "own": lit(1.0)}))
    ]
    for level in reversed(range(depth)):
        by_parent = levels[0].groupBy(
            (col("context") % 256**level).alias("context"), "decision"
        )
        nodes = by_parent.agg(
            *count_aggs, F.sum("log_weighted").alias("log_split")
        ).withColumn("log_own", log_estimate)
        weighted_nodes = nodes.selectExpr(
            "* EXCEPT (log_own, log_split)",
            "greatest(log_own, log_split) + log1p(exp(-abs(log_own - log_split))) - ln(2) AS log_weighted",
            "1 / (1 + exp(log_split - log_own)) AS own",
        )
        levels.insert(0, store(weighted_nodes))
    return levels


def _mix_leaf_probabilities(levels: Sequence[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities. Each node takes its ``own`` share of the remaining weight."""
    mixture = None
    for level, nodes in enumerate(levels):
        if mixture is None:
            inherited = nodes.selectExpr(
                "*", "0d AS zero", "0d AS one", "1d AS remaining"
            )
        else:
            with_parent = nodes.withColumn(
                "parent", col("context") % 256 ** (level - 1)
            )
            inherited = with_parent.join(
                mixture.withColumnRenamed("context", "parent"), ["parent", "decision"]
            )
        mixture = inherited.selectExpr(
            "context",
            "decision",
            "zero + remaining * own * (zeros + 0.5d) / (zeros + ones + 1) AS zero",
            "one + remaining * own * (ones + 0.5d) / (zeros + ones + 1) AS one",
            "remaining * (1 - own) AS remaining",
        )
    return mixture


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of any bit sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up to keep the error below 1e-9."""
    shifted = x + STIRLING_SHIFT
    squared = shifted * shifted
    series = (1 / 12 - (1 / 360 - 1 / 1260 / squared) / squared) / shifted
    shift_correction = log(math.prod(x + i for i in range(STIRLING_SHIFT)))
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - shift_correction
    )
