"""Text scoring with language models trained on the corpus: byte-level context-tree weighting and a unigram baseline.

Both models split a text into words on ASCII whitespace, lowercase A-Z, and append an end-of-text marker. For the byte
model, the words are joined by single spaces.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10, rint

from pestle.llm.arrays import to_list_array
from pestle.llm.context_tree import extract_byte_ngrams, compute_log10_probabilities
from pestle.llm.steps import store
from pestle.llm.texts import split_words
from pestle.llm.unit_sums import (
    MAX_FREQUENT_UNITS,
    UnitValueTable,
    count_units,
    sum_unit_values_by_doc,
)

CONTEXT_DEPTH = 4
SMOOTHING = 0.1
# Words are never empty, so the empty string can serve as the end-of-text marker.
END_TOKEN = ""
# Log probabilities are rounded to multiples of this, making their sums exact and order-independent down to -131,072.
LOG_ROUNDING_STEP = 2.0**-36


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_DEPTH,
    max_frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row, including those with null or duplicate IDs.

    Alongside ``doc_id``, the byte model with contexts of up to ``depth`` bytes produces ``score`` (log10 probability),
    ``n_bytes`` and ``bits_per_byte``. The baseline produces ``base_score``, ``n_tokens``, ``n_known`` (tokens seen in
    training) and ``train_tokens``. The end-of-text marker counts as one byte and one token, and is the only content of
    a null or empty text. Without training rows, each byte costs 8 bits and the base score is 0. Long texts are not
    truncated, and training rows are not deduplicated. Other columns are ignored, and empty input gives an empty result.
    """
    baseline, num_train_tokens = _fit_unigram_model(docs, is_training)
    doc_totals = sum_unit_values_by_doc(
        docs, [baseline, _fit_byte_model(docs, is_training, depth)], max_frequent_units
    )
    bits_per_byte = -col("score") / math.log10(2) / col("n_bytes")
    return doc_totals.withColumns(
        {
            "train_tokens": lit(num_train_tokens).cast("long"),
            "bits_per_byte": bits_per_byte,
        }
    )


def _fit_unigram_model(
    docs: DataFrame, is_training: Column
) -> tuple[UnitValueTable, int]:
    """Return a unigram model with additive smoothing and one out-of-vocabulary token, and the training token count."""

    def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, offsets = split_words(texts)
        with_end_token = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
        return with_end_token.take(
            np.insert(np.arange(len(words)), offsets[1:], len(words))
        ), offsets + np.arange(len(offsets))

    counts = count_units(docs, is_training, tokenize, "string")
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    probability = (col("trained") + SMOOTHING) / (
        num_tokens + SMOOTHING * (vocab_size + 1)
    )
    values = counts.withColumns(
        {"n_tokens": lit(1).cast("long"), "n_known": (col("trained") > 0).cast("long")}
    )
    return (
        UnitValueTable(
            tokenize,
            values.withColumn(
                "base_score", _round_log_probability(log10(probability))
            ).drop("trained"),
        ),
        num_tokens,
    )


def _fit_byte_model(docs: DataFrame, is_training: Column, depth: int) -> UnitValueTable:
    def extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, offsets = split_words(texts)
        normalized_texts = pc.binary_join(
            to_list_array(words, offsets), pa.scalar(" ", words.type)
        )
        return extract_byte_ngrams(
            normalized_texts.cast(pa.large_binary()).to_pylist(), depth
        )

    log_probabilities = compute_log10_probabilities(
        count_units(docs, is_training, extract_ngrams, "long"), depth
    )
    score = _round_log_probability(col("log10_probability")).alias("score")
    return UnitValueTable(
        extract_ngrams,
        store(
            log_probabilities.select(
                "unit", "occurrences", lit(1).cast("long").alias("n_bytes"), score
            )
        ),
    )


def _round_log_probability(log_probability: Column) -> Column:
    return rint(log_probability / LOG_ROUNDING_STEP) * LOG_ROUNDING_STEP
