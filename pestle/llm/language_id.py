"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

Training uses stochastic gradient descent with one step per short passage, so that short texts are learned as well as
long ones. In each epoch, every shard of the examples is trained in its own task from the same initial weights, and the
resulting weights are averaged.

Held-out examples calibrate two things: the scale of the logits as a function of text length, and the probability
threshold below which a prediction is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from pestle.llm.arrays import unpack_list_array, to_list_array
from pestle.llm.steps import passing_steps, store
from pestle.llm.subwords import NUM_BUCKETS, NO_SUBWORD, CodePointBatch
from pestle.llm.texts import UNDETERMINED, map_texts, iter_text_chunks, sanitized_text
from pestle.runtime import create_local_df

MAX_EXAMPLES = 6_000
MAX_LANGUAGES = 2_000
EMBEDDING_DIM = 16
EPOCHS = 3
EXAMPLES_PER_SHARD = 1_000
PASSAGE_CHARACTERS = 160
# Small training sets get multiple passes, so that an epoch has at least this many steps.
MIN_EPOCH_STEPS = 2_000
EMBEDDING_LEARNING_RATE = 0.2
OUTPUT_LEARNING_RATE = 0.002
CALIBRATION_INTERVAL = 5
TARGET_PRECISION = 0.99
SEED = 1

# Grid search values for calibration.
LOGIT_SCALE_GRID = 2.0 ** np.arange(-2, 2.5, 0.25)
HALF_SATURATION_GRID = (1, 3, 10, 30, 100)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Network:
    """A linear classifier whose ``weights`` hold one embedding row per bucket, then one output row per language."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, num_languages: int) -> Network:
        """Initialize a network with zero embeddings, so that subwords unseen in training favour no language."""
        output = np.random.default_rng(SEED).normal(
            0, EMBEDDING_DIM**-0.5, (num_languages, EMBEDDING_DIM)
        )
        return cls(
            np.vstack([np.zeros((NUM_BUCKETS, EMBEDDING_DIM)), output]).astype(
                np.float32
            )
        )

    def logits(self, code_points: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and subword count. Both layers are linear, so pooling uses the narrower one."""
        embeddings, output = np.split(self.weights, [NUM_BUCKETS])
        project_first = len(output) < EMBEDDING_DIM
        sums, subword_counts = code_points.totals(
            np.einsum("bd,ld->bl", embeddings, output) if project_first else embeddings
        )
        means = sums / np.maximum(subword_counts, 1)[:, None]
        return (means if project_first else means @ output.T), subword_counts

    def descend(self, buckets: np.ndarray, language: int, rate: float) -> None:
        """Take one SGD step on a passage's cross-entropy, scaled so the mean embedding's update is length-independent."""
        rows, counts = np.unique(buckets[buckets != NO_SUBWORD], return_counts=True)
        if not len(rows):
            return
        frequencies = (counts / counts.sum()).astype(np.float32)
        embeddings = self.weights.take(rows, axis=0)
        output = self.weights[NUM_BUCKETS:]
        mean = frequencies @ embeddings
        error = _softmax(output @ mean)
        error[language] -= 1
        self.weights[rows] = embeddings - np.outer(
            frequencies
            * (rate * EMBEDDING_LEARNING_RATE / (frequencies @ frequencies)),
            error @ output,
        )
        output -= np.outer(error * (rate * OUTPUT_LEARNING_RATE), mean)


@dataclass(frozen=True)
class ConfidenceCalibrator:
    """Length-dependent temperature scaling with a rejection threshold.

    The logit scale approaches ``sharpness`` for long texts and is half of that at ``half_trust`` subwords. Predictions
    with a probability below ``threshold`` are rejected.
    """

    sharpness: float = 1.0
    half_trust: float = 10.0
    threshold: float = 0.5

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_trust))[
                :, None
            ]
        )

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        subword_counts: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> ConfidenceCalibrator:
        """Fit the scale that minimizes cross-entropy and the lowest threshold from 0.5 up that reaches ``precision``.

        Label smoothing allows for one more error than was observed, so the scale stays finite when there are none.
        """
        if not len(labels):
            return cls()
        smoothing = 1 / (len(labels) + 2)
        targets = (
            np.eye(logits.shape[1])[labels] * (1 - smoothing)
            + smoothing / logits.shape[1]
        )

        def cross_entropy(candidate: ConfidenceCalibrator) -> float:
            return -(
                targets
                * np.log(
                    candidate.probabilities(logits, subword_counts)
                    + np.finfo(float).tiny
                )
            ).sum()

        best = min(
            (
                cls(*params)
                for params in product(LOGIT_SCALE_GRID.tolist(), HALF_SATURATION_GRID)
            ),
            key=cross_entropy,
        )
        probabilities = best.probabilities(logits, subword_counts)
        confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
        cumulative_correct = np.cumsum(
            (probabilities.argmax(axis=1) == labels)[confidence_order]
        )
        num_accepted = (
            np.flatnonzero(
                cumulative_correct
                >= precision * np.arange(1, len(cumulative_correct) + 1)
            ).max(initial=-1)
            + 1
        )
        max_rejected_score = probabilities[confidence_order[num_accepted:]].max(
            initial=best.threshold
        )
        return cls(
            best.sharpness, best.half_trust, float(np.nextafter(max_rejected_score, 2))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: Sequence[str]
    network: Network
    confidence: ConfidenceCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        precision: float = TARGET_PRECISION,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` and the ``lang`` of at most ``max_examples`` rows, balanced by language.

        Unlabelled rows are ignored, and duplicate texts count once. Accepted predictions on held-out examples reach
        at least the given ``precision``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        with passing_steps(docs.sparkSession):
            languages, examples = _balanced_sample(docs, max_examples)
            network = _train(examples.where("NOT calibrates"), max(len(languages), 1))
            return cls(
                languages,
                network,
                _calibrate(network, examples.where("calibrates"), precision),
            )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely ``language``, its probability as ``score``, and an ``accepted`` flag.

        Each prediction depends only on the row's full, untruncated text: IDs may be null or duplicated, other columns
        are ignored, and empty input gives an empty result. Ties are broken by alphabetical order of language. A null
        text or one without letters is labelled 'und' with score 0 and is not accepted. The same applies to every text
        if the model was trained on no languages.
        """
        languages = self.languages
        network = self.network
        calibrator = self.confidence

        def predict(chunk: pa.RecordBatch) -> list:
            code_points = CodePointBatch(chunk["text"])
            probabilities = calibrator.probabilities(*network.logits(code_points))
            is_identifiable = code_points.has_letter & bool(languages)
            label_indices = np.where(
                is_identifiable, probabilities.argmax(axis=1), len(languages)
            )
            # Round away floating-point differences that depend on a text's position in its chunk.
            scores = np.where(is_identifiable, probabilities.max(axis=1).round(9), 0.0)
            return [
                pa.array([*languages, UNDETERMINED]).take(label_indices),
                scores,
                scores >= calibrator.threshold,
            ]

        return map_texts(
            docs.select("doc_id", "text"),
            predict,
            "language string, score double, accepted boolean",
        )


def _balanced_sample(docs: DataFrame, max_examples: int) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a materialized sample of ``ticket``, ``language`` index, ``calibrates`` and ``text``.

    ``ticket`` is a hash of the example. Scaled by its language's example count, it approximates the example's rank
    within that language (``turn``), so taking the lowest ranks keeps all of a rare language and downsamples a common
    one. Only the sampled texts are shuffled.
    """
    lang = make_valid_utf8(col("lang").cast("string")).alias("lang")
    labelled = docs.select(
        lang, sanitized_text(), xxhash64("doc_id").alias("copy")
    ).where("lang IS NOT NULL")
    labelled = labelled.withColumn("ticket", xxhash64("text", "lang"))
    example_keys = store(
        labelled.groupBy("lang", "ticket").agg(F.min("copy").alias("copy"))
    )
    language_stats = sorted(
        example_keys.groupBy("lang")
        .agg(count("*"), F.min("ticket"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is no column of languages"
        )
    language_rows = [
        (language_id, *stats) for language_id, stats in enumerate(language_stats)
    ]
    language_lookup = create_local_df(
        docs.sparkSession,
        language_rows,
        "language int, lang string, size long, first long",
    )
    ranked = example_keys.join(broadcast(language_lookup), "lang").selectExpr(
        "ticket",
        "copy",
        "language",
        f"ticket != first AND pmod(ticket, {CALIBRATION_INTERVAL}) = 0 AS calibrates",
        f"(double(ticket) - first) / {2.0**64} * size AS turn",
    )
    sampled_keys = (
        ranked.where(col("turn") <= 2 * max_examples)
        .orderBy("turn", "ticket")
        .limit(max_examples)
    )
    examples = labelled.join(broadcast(sampled_keys), ["ticket", "copy"]).select(
        "ticket", "language", "calibrates", "text"
    )
    return [lang for lang, _, _ in language_stats], store(
        examples.dropDuplicates(["ticket"])
    )


def _train(examples: DataFrame, num_languages: int) -> Network:
    passage_count = coalesce(
        F.sum(ceil((length("text") + 1) / PASSAGE_CHARACTERS)), lit(0)
    )
    num_examples, num_steps = examples.agg(count("*"), passage_count).first()
    network = Network.untrained(num_languages)
    for epoch in range(EPOCHS if num_examples else 0):
        shuffle_key = F.hash("ticket", lit(epoch))
        num_shards = math.ceil(num_examples / EXAMPLES_PER_SHARD)
        shards = examples.repartitionById(
            num_shards, pmod(shuffle_key, num_shards)
        ).sortWithinPartitions(shuffle_key, "ticket")
        network = _train_epoch(
            network,
            shards,
            rate=1 - epoch / EPOCHS,
            passes=math.ceil(MIN_EPOCH_STEPS * num_shards / num_steps),
        )
    return network


def _train_epoch(
    initial_network: Network, shards: DataFrame, rate: float, passes: int
) -> Network:
    """Train a copy of the network on each partition and average the resulting weights."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(initial_network.weights.copy())
        rng = np.random.default_rng(SEED)
        for chunk in iter_text_chunks(batches):
            code_points = CodePointBatch(chunk["text"])
            labels = chunk["language"].to_pylist()
            for text_index, start, end in rng.permutation(
                list(code_points.passages(PASSAGE_CHARACTERS)) * passes
            ).tolist():
                network.descend(
                    code_points.buckets(start, end), labels[text_index], rate
                )
        yield pa.record_batch([[network.weights.tobytes()]], ["weights"])

    shard_weights = store(
        shards.select("language", "text").mapInArrow(train_partition, "weights binary")
    )
    total = sum(
        np.frombuffer(weights, np.float32).astype(float)
        for (weights,) in shard_weights.toLocalIterator()
    )
    return Network(
        (total / shard_weights.count())
        .astype(np.float32)
        .reshape(initial_network.weights.shape)
    )


def _calibrate(
    network: Network, examples: DataFrame, precision: float
) -> ConfidenceCalibrator:
    def compute_logits(chunk: pa.RecordBatch) -> list:
        logits, subword_counts = network.logits(CodePointBatch(chunk["text"]))
        return [
            to_list_array(logits.ravel(), np.arange(len(chunk) + 1) * logits.shape[1]),
            subword_counts,
        ]

    scored = map_texts(
        examples, compute_logits, "logits array<double>, subwords double"
    )
    table = scored.where("subwords > 0").toArrow().sort_by("ticket")
    logits = unpack_list_array(table["logits"])[0].reshape(
        -1, len(network.weights) - NUM_BUCKETS
    )
    return ConfidenceCalibrator.fit(
        logits, np.asarray(table["subwords"]), np.asarray(table["language"]), precision
    )
