"""Compression-based text quality classifier.

One Zstandard dictionary is trained on text labelled good and one on text labelled bad. A text's margin is the number
of bytes saved by the good dictionary relative to the bad one, divided by the text's size. Highly repetitive text
compresses well with both and has no margin, so calibration also uses the compression ratio: the compressed size with
the good dictionary divided by the text's size, capped at 1.

Texts are compressed in windows; otherwise a long text would act as its own dictionary and the margin would shrink.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from pestle.llm.supervision import MAX_EXAMPLES, PlattCalibrator, sample_labelled_docs
from pestle.llm.texts import sanitized_text

WINDOW_BYTES = 2048
DICTIONARY_BYTES = 110 * 1024
DICTIONARY_WINDOWS = 4096
SEGMENT_BYTES = 200
COMPRESSION_LEVEL = 3
CALIBRATION_INTERVAL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries of at most ``DICTIONARY_BYTES`` each, and a calibrator from margin and ratio to probability."""

    good: bytes
    bad: bytes
    calibration: PlattCalibrator

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> CompressionClassifier:
        """Train on at most ``max_examples`` of the ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

        Examples are never truncated. A third of them are held out from dictionary training for calibration. If there
        are no examples, or only one class, every text gets the same score.
        """
        examples = sample_labelled_docs(docs, labels, max_examples)
        is_held_out = xxhash64("text") % CALIBRATION_INTERVAL == 0
        good_dict, bad_dict = (
            _train_dictionary(examples.where(~is_held_out & (col("label") == label)))
            for label in (1, 0)
        )
        features_df = (
            examples.where(is_held_out)
            .select("label", _compute_compression_features(good_dict, bad_dict))
            .select("label", "measures.*")
        )
        calibration = PlattCalibrator.fit(features_df, "margin", "ratio")
        # Release the training windows' memory, which the process would otherwise hold through all later steps.
        pa.system_memory_pool().release_unused()
        return cls(good_dict, bad_dict, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``margin``, ``ratio`` and ``score`` (the probability of being good) for every row.

        The values depend only on the full text, regardless of length, so duplicate rows get the same score and ids may
        be null. A null or empty text has margin 0, and an empty input returns no rows.
        """
        features_df = docs.select(
            "doc_id", _compute_compression_features(self.good, self.bad)
        )
        return features_df.select(
            "doc_id", "measures.*", self._probability(col("measures")).alias("score")
        )

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.where(
            self._probability(_compute_compression_features(self.good, self.bad))
            >= min_score
        )

    def _probability(self, features: Column) -> Column:
        return self.calibration.probability(features["margin"], features["ratio"])


def _split_into_windows(text: bytes) -> list[bytes]:
    """Split the text into the fewest evenly sized windows of at most ``WINDOW_BYTES``."""
    num_windows = max(-(-len(text) // WINDOW_BYTES), 1)
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // num_windows for i in range(num_windows + 1)
        )
    ]


def _train_dictionary(examples: DataFrame) -> bytes:
    """Train a dictionary on all windows of all examples, sorted so the result is independent of storage order."""
    texts = examples.select(col("text").cast("binary")).toLocalIterator()
    samples = sorted(
        (window for (text,) in texts for window in _split_into_windows(text)),
        key=lambda sample: (zlib.crc32(sample), sample),
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails on too little data. In that case, use the raw samples as the dictionary.
        if sum(map(len, samples)) > DICTIONARY_BYTES:
            raise
        return b"".join(samples)


def _compute_compression_features(good_dict: bytes, bad_dict: bytes) -> Column:
    """Return a struct column with the ``margin`` and ``ratio`` of each row's text."""

    def compute_compressed_sizes(texts: pa.Array, dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        ).compress
        return np.array(
            [
                sum(
                    len(compress(window))
                    for window in _split_into_windows(text.as_py())
                )
                for text in texts
            ]
        )

    @arrow_udf("margin double, ratio double")
    def compute_features(texts: pa.Array) -> pa.Array:
        raw_sizes = np.maximum(pc.binary_length(texts), 1)
        good_sizes = compute_compressed_sizes(texts, good_dict)
        bad_sizes = compute_compressed_sizes(texts, bad_dict)
        features = (bad_sizes - good_sizes) / raw_sizes, np.minimum(
            good_sizes / raw_sizes, 1
        )
        return pa.StructArray.from_arrays(features, ["margin", "ratio"])

    return compute_features(sanitized_text().cast("binary")).alias("measures")
