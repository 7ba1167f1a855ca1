"""Toxicity classification by weighted k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

A term is a lowercased word, or its first 3, 5 or 7 letters as a stem. A text's vector contains all of its terms,
weighted by (1 + ln count) * IDF, and the index contains all terms of all labelled examples.

A few words can make a long text toxic, while the rest only reflect its topic. Each term's IDF is therefore multiplied
by the ratio of its document frequency in toxic examples to that in clean ones. No term is downweighted or dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, xxhash64

from pestle.llm.arrays import (
    lengths_to_offsets,
    unpack_list_array,
    to_list_array,
    row_indices_to_offsets,
    offsets_to_row_indices,
)
from pestle.llm.block_max import BlockMaxIndex, SparseRows
from pestle.llm.steps import passing_steps
from pestle.llm.supervision import PlattCalibrator, sample_labelled_docs
from pestle.llm.texts import (
    NOT_ALPHANUMERIC,
    map_texts,
    split_words,
    iter_text_chunks,
    sanitized_text,
)

NUM_NEIGHBOURS = 10
# Every task holds the full example vectors in memory, and search cost grows with the number of examples.
MAX_EXAMPLES = 4_000
STEM_LENGTHS = (3, 5, 7)
# Additive smoothing: pseudo-examples per term, in the overall label mix, so a few real ones cannot dominate its ratio.
PRIOR_PSEUDO_COUNT = 20
# Weight of a constant prior vote for "not toxic", which dominates when all neighbours are distant.
DOUBT = 2.0
# Search matches a chunk's terms against every index block, so it uses smaller chunks.
SEARCH_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class NearestNeighbourIndex:
    """An index of labelled texts. ``idf`` has one entry per term, plus a final one for out-of-vocabulary terms."""

    terms: pa.Array
    idf: np.ndarray
    examples: pa.RecordBatch
    index: BlockMaxIndex

    def attach_to(self, df: DataFrame, k: int) -> DataFrame:
        """Replace ``text`` with ``evidence``: the id, label and cosine of up to k examples, nearest first."""

        def search(chunk: pa.RecordBatch) -> list:
            indices, cosines = self.index.nearest(
                _tfidf_unit_vectors(
                    _counts_for_vocabulary(self.terms, chunk["text"]), self.idf
                ),
                k,
            )
            matches = self.examples.take(indices[cosines > 0]).append_column(
                "cosine", cosines[cosines > 0]
            )
            return [
                to_list_array(
                    matches.to_struct_array(),
                    lengths_to_offsets((cosines > 0).sum(axis=1)),
                )
            ]

        schema = "evidence array<struct<doc_id: long, label: int, cosine: double>>"
        return map_texts(df, search, schema, SEARCH_CHUNK_BYTES)


@dataclass(frozen=True)
class ToxicityClassifier:
    neighbours: NearestNeighbourIndex
    k: int
    calibration: PlattCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        k: int = NUM_NEIGHBOURS,
        max_examples: int = MAX_EXAMPLES,
        plain_idf: bool = False,
    ) -> ToxicityClassifier:
        """Fit on at most ``max_examples`` rows of ``labels`` (``doc_id``, and ``label``: 1 for toxic, otherwise 0).

        IDF is 1 + ln((1 + n) / (1 + df)) over all n rows of ``docs``; ``plain_idf`` disables the toxicity scaling.
        Out-of-vocabulary terms never match, but count towards the vector norm with a document frequency of 1.

        Scores are calibrated on leave-one-out votes. Unless both classes are present, all texts get the same score.
        """
        with passing_steps(docs.sparkSession):
            sample = sample_labelled_docs(docs, labels, max_examples)
            examples, vocabulary, counts = _vectorize_examples(sample)
            idf = _compute_idf(docs, vocabulary)
            if not plain_idf:
                idf[:-1] *= _toxic_term_ratios(
                    counts, np.asarray(examples["label"]) == 1, len(vocabulary)
                )
            neighbours = NearestNeighbourIndex(
                vocabulary,
                idf,
                examples,
                BlockMaxIndex(_tfidf_unit_vectors(counts, idf), len(idf)),
            )
            leave_one_out = F.slice(
                F.filter(
                    "evidence", lambda example: example["doc_id"] != col("doc_id")
                ),
                1,
                k,
            )
            votes = neighbours.attach_to(sample, k + 1).withColumn(
                "vote", _weighted_vote(leave_one_out)
            )
            return cls(neighbours, k, PlattCalibrator.fit(votes, "vote"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``evidence``, ``vote`` and ``score`` (the probability of toxicity) for every row.

        Results depend only on the full, untruncated text, so duplicate rows get the same score and ids may be null.
        A text that shares no term with any example, such as a null or empty one, has no evidence and a vote of 0.
        Ties between neighbours are broken by a hash of their text. Empty input returns no rows.
        """
        with_evidence = self.neighbours.attach_to(docs.select("doc_id", "text"), self.k)
        with_votes = with_evidence.withColumn("vote", _weighted_vote(col("evidence")))
        return with_votes.withColumn("score", self.calibration.probability(col("vote")))


def _weighted_vote(evidence: Column) -> Column:
    """Return the toxic share of the votes, weighting each neighbour by its squared cosine similarity."""

    def total_weight(examples: Column) -> Column:
        return aggregate(
            examples, lit(0.0), lambda acc, example: acc + example["cosine"] ** 2
        )

    return total_weight(F.filter(evidence, lambda example: example["label"] == 1)) / (
        total_weight(evidence) + DOUBT
    )


def _term_counts(texts: pa.Array) -> tuple[SparseRows, pa.Array]:
    """Return the sparse document-term count matrix of the texts and its vocabulary."""
    words, offsets = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.dictionary_encode()
    word_forms = [lowercased := pc.utf8_lower(encoded.dictionary)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            lowercased, stem_length, np.iinfo(np.int32).max, "*"
        )
        word_forms.append(
            pc.if_else(pc.greater(pc.utf8_length(lowercased), stem_length), stems, None)
        )
    terms = pa.concat_arrays(word_forms).dictionary_encode()
    term_ids = (
        np.asarray(terms.indices.fill_null(-1))
        .reshape(len(word_forms), -1)
        .take(np.asarray(encoded.indices), axis=1)
    )
    packed_keys, counts = np.unique(
        (offsets_to_row_indices(offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return (
        SparseRows(len(texts), packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts),
        terms.dictionary,
    )


def _counts_for_vocabulary(vocabulary: pa.Array, texts: pa.Array) -> SparseRows:
    """Return term counts indexed by ``vocabulary``. Each unknown term has its own entry with id ``len(vocabulary)``."""
    counts, local_terms = _term_counts(texts)
    term_ids = np.full(len(local_terms) + 1, len(vocabulary))
    local_ids = np.asarray(
        pc.index_in(vocabulary, local_terms).fill_null(len(local_terms))
    )
    term_ids[local_ids] = np.arange(len(vocabulary))
    return SparseRows(counts.count, counts.rows, term_ids[counts.terms], counts.weights)


def _tfidf_unit_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    weights /= np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
    return SparseRows(counts.count, counts.rows, counts.terms, weights)


def _vectorize_examples(
    sample: DataFrame,
) -> tuple[pa.RecordBatch, pa.Array, SparseRows]:
    """Return the examples' ids and labels in tie-breaking order, their vocabulary and their term counts."""

    def count_terms(chunk: pa.RecordBatch) -> list:
        counts, terms = _term_counts(chunk["text"])
        offsets = row_indices_to_offsets(counts.rows, counts.count)
        return [
            to_list_array(terms.cast(pa.string()).take(counts.terms), offsets),
            to_list_array(counts.weights, offsets),
        ]

    with_sort_key = sample.withColumn("order", xxhash64("text", "label"))
    table = (
        map_texts(with_sort_key, count_terms, "terms array<string>, counts array<int>")
        .toArrow()
        .sort_by("order")
    )
    counts, offsets = unpack_list_array(table["counts"])
    terms = table["terms"].combine_chunks().flatten().dictionary_encode()
    examples = pa.record_batch(
        {name: table[name].combine_chunks() for name in ("doc_id", "label")}
    )
    count_matrix = SparseRows(
        len(table), offsets_to_row_indices(offsets), np.asarray(terms.indices), counts
    )
    return examples, terms.dictionary.cast(pa.large_string()), count_matrix


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            doc_counts += np.bincount(
                _counts_for_vocabulary(vocabulary, chunk["text"]).terms,
                minlength=len(doc_counts),
            )
        term_ids = np.flatnonzero(doc_counts[:-1])
        yield pa.record_batch([term_ids, doc_counts[term_ids]], ["term", "texts"])

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_docs_per_term, "term long, texts long"
    )
    term_ids, total_counts = map(
        np.asarray, partial_counts.groupBy("term").sum("texts").toArrow().columns
    )
    doc_frequencies = np.ones(len(vocabulary) + 1)
    doc_frequencies[term_ids] = total_counts
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _toxic_term_ratios(
    counts: SparseRows, is_toxic: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Return each term's smoothed ratio of toxic to clean document frequency, with a minimum of 1."""

    def smoothed_frequency(class_mask: np.ndarray) -> np.ndarray:
        doc_counts = np.bincount(
            counts.terms[class_mask[counts.rows]], minlength=vocabulary_size
        )
        return (
            doc_counts * len(class_mask) / max(class_mask.sum(), 1) + PRIOR_PSEUDO_COUNT
        )

    return np.maximum(smoothed_frequency(is_toxic) / smoothed_frequency(~is_toxic), 1)
