"""Collocation mining: find word n-grams that occur far more often than their parts would co-occur by chance.

Text is lowercased (A-Z only), split into fragments at ``.,;:!?`` and line breaks, and tokenised on spaces and tabs.
All counts are per language, cover the full text, and include overlapping occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    get,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from pestle.llm.count_streams import PHRASES_PER_SEGMENT, compute_phrase_contexts
from pestle.llm.phrase_counts import count_frequent_phrases
from pestle.llm.steps import materialize_with_cleanup
from pestle.llm.texts import UNDETERMINED

SCORE_SCALE = 1000
RANKING_BUCKETS = 256


@dataclass(frozen=True)
class CollocationMiner:
    """Mines candidate phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A candidate is dropped if a longer one containing it accounts for at least ``absorbed_percent`` of its occurrences.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    segment_phrases: int = PHRASES_PER_SEGMENT

    def mine(self, docs: DataFrame) -> DataFrame:
        """Return a materialised DataFrame of collocations, each with its lowest-scoring split.

        Rows hold ``lang``, ``phrase``, ``count`` and ``total`` (the language's word count). Splitting a phrase after
        ``cut`` words gives two parts that occur ``left`` and ``right`` times. The split's ``score`` is exactly
        floor(1000 * count * total / (left * right)). Ties go to the earliest split.

        Only ``lang`` and ``text`` are read, so ids and other columns do not affect the result. A null language is
        treated as 'und', and null or empty text has no words. Long texts are not truncated, and duplicate rows are
        each counted. Empty input returns no rows.
        """
        return materialize_with_cleanup(self._scored, docs)

    def _scored(self, docs: DataFrame) -> DataFrame:
        lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
        counts = count_frequent_phrases(
            docs.select(lang.alias("lang"), "text"), self.min_count, self.max_words
        )
        contexts = compute_phrase_contexts(counts, self.segment_phrases)
        # Counts never increase as a phrase grows, so it is enough to check the most frequent one-word extension.
        unabsorbed = contexts.where(
            f"extension = 0 OR 100 * extension < {self.absorbed_percent} * count"
        )
        weakest_split = array_min(transform("lefts", _score_split)).alias("weakest")
        scored = unabsorbed.select("lang", "phrase", "count", "total", weakest_split)
        return scored.select("lang", "phrase", "count", "total", "weakest.*")


def _score_split(left: Column, index: Column) -> Column:
    """Score a split as a struct with fields in sort order. Decimals keep the products exact, and ``div`` rounds down."""

    def exact_product(a: Column, b: Column) -> Column:
        return a.cast("decimal(19,0)") * b.cast("decimal(18,0)")

    right = get("rights", index)
    score = call_function(
        "div",
        exact_product(col("count") * SCORE_SCALE, col("total")),
        exact_product(left, right),
    )
    return struct(
        score.alias("score"),
        (index + 1).alias("cut"),
        left.alias("left"),
        right.alias("right"),
    )


def get_top_phrases(phrases: DataFrame, per_language: int) -> DataFrame:
    """Return the top phrases per language with a 1-based ``rank``, ordered by score, count, then phrase (UTF-8 bytes).

    Phrases are first ranked within hash buckets, so the task that ranks a language only receives each bucket's top rows.
    """

    def top_n_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).where(
            col("rank") <= per_language
        )

    top_per_bucket = top_n_per_group(
        phrases, "lang", pmod(xxhash64("phrase"), RANKING_BUCKETS)
    )
    return top_n_per_group(top_per_bucket, "lang").withColumn(
        "rank", col("rank").cast("long")
    )
