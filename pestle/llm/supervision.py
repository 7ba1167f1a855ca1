"""Utilities shared by the classifiers: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, sha2, tanh, xxhash64

from pestle.llm.steps import store
from pestle.llm.texts import sanitized_text
from pestle.runtime import create_local_df

MAX_EXAMPLES = 20_000
MAX_NEWTON_STEPS = 100


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id``, ``text`` and ``label``, selected by a hash of the id.

    Labels must be 0 or 1 and have a non-null id; ids with conflicting labels are dropped. Each id yields one example,
    as do all duplicates of a text with the same label. Ids are sampled first and then deduplicated by text digest, so
    only the selected examples' texts are shuffled.
    """

    def join_texts(ids: DataFrame) -> DataFrame:
        texts = docs.select(col("doc_id").cast("long"), sanitized_text()).join(
            broadcast(ids), "doc_id"
        )
        return texts.withColumn("digest", sha2("text", 256))

    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = (
        consistent_labels.selectExpr("doc_id", "int(label) AS label")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    digest_rows = (
        join_texts(sampled_labels)
        .groupBy("doc_id", "label")
        .agg(F.max("digest"))
        .collect()
    )
    deduplicated = {
        (label, digest): (doc_id, label, digest)
        for doc_id, label, digest in sorted(digest_rows, reverse=True)
    }
    selected_ids = create_local_df(
        docs.sparkSession,
        deduplicated.values(),
        "doc_id long, label int, wanted string",
    )
    return store(
        join_texts(selected_ids)
        .where("digest = wanted")
        .select("doc_id", "text", "label")
        .distinct()
    )


@dataclass(frozen=True)
class PlattCalibrator:
    """Platt scaling: a logistic model that maps one or more raw scores to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, *raw_scores: Column) -> Column:
        logit = self.intercept + sum(
            score * slope for score, slope in zip(raw_scores, self.slopes, strict=True)
        )
        return (1 + tanh(logit / 2)) / 2

    @classmethod
    def fit(cls, examples: DataFrame, *score_cols: str) -> PlattCalibrator:
        """Fit on the ``score_cols`` and ``label`` of ``examples``, which must be small enough to collect.

        Uses Platt's smoothed targets, so slopes stay finite for separable classes. With only one class the predicted
        probability is constant, and with no examples it is 0.5.
        """
        data = np.array(
            sorted(examples.select("label", *score_cols).collect()), float
        ).reshape(-1, 1 + len(score_cols))
        is_positive = data[:, 0] == 1
        design_matrix = np.column_stack([np.ones(len(data)), data[:, 1:]])
        num_positive = is_positive.sum()
        num_negative = (~is_positive).sum()
        targets = np.where(
            is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        initial_weights = np.append(
            np.log((num_positive + 1) / (num_negative + 1)), np.zeros(len(score_cols))
        )
        intercept, *slopes = (
            _fit_logistic_regression(design_matrix, targets, initial_weights)
            if num_positive and num_negative
            else initial_weights
        ).tolist()
        return cls(intercept, tuple(slopes))


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Newton's method from the initial ``weights``, halving each step until the loss decreases."""

    def log_loss(candidate: np.ndarray) -> float:
        logits = design_matrix @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        step = (
            np.linalg.pinv((design_matrix.T * probs * (1 - probs)) @ design_matrix)
            @ design_matrix.T
            @ (probs - targets)
        )
        current_loss = log_loss(weights)
        next_weights = next(
            (
                candidate
                for halvings in range(30)
                if log_loss(candidate := weights - step / 2**halvings) < current_loss
            ),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights
