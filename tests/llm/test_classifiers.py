"""Tests for the quality and toxicity classifiers. All low-quality and toxic text in this file is synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr, lit

from pestle.llm import queries
from pestle.llm.block_max import BlockMaxIndex, SparseRows, _PostingsBlock
from pestle.llm.quality import CompressionClassifier, _train_dictionary
from pestle.llm.supervision import PlattCalibrator, sample_labelled_docs
from pestle.llm.toxicity import ToxicityClassifier
from pestle.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_holdout_predictions,
    generate_text,
)
from tests.support import collect_sorted_tuples


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def generate_low_quality_text(seed, num_words):
    return generate_text(seed, num_words).upper().replace(" ", "!! $$ ")


def generate_toxic_text(seed):
    return " ".join(
        [
            generate_text(seed, 80),
            *random.Random(seed).choices(["Dolt", "nitwit!", "oaf", "blockheads"], k=3),
        ]
    )


def to_sparse_rows(dense):
    rows, terms = np.nonzero(dense)
    return SparseRows(len(dense), rows, terms, dense[rows, terms])


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (n, generate_text(n, 150) if n % 2 else generate_low_quality_text(n, 150))
        for n in range(200)
    ]
    return CompressionClassifier.fit(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(200)])
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, generate_text(n, 80) if n % 4 else generate_toxic_text(n))
        for n in range(200)
    ]
    return ToxicityClassifier.fit(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )


@pytest.mark.parametrize(
    ("query", "column", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", (0, 5), 0.3),
        (queries.toxicity_scores, "toxic", (1, 3), 0.7),
    ],
)
def test_held_out_scores_are_accurate_and_calibrated(
    spark, large_folder, query, column, fold, threshold
):
    scores = query(spark, large_folder).cache()
    for row in scores.select("doc_id", "held_out", "score", "predicted").collect():
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    label, predicted, score = np.array(
        get_holdout_predictions(spark, scores, large_folder, column)
    ).T
    scores.unpersist()
    assert (label == predicted).mean() > 0.98
    assert predicted[label == 1].mean() > 0.9 and predicted[label == 0].mean() < 0.1
    assert ((score - label) ** 2).mean() < 0.015 and abs(
        score.mean() - label.mean()
    ) < 0.015


def test_quality_score_uses_full_text(spark, quality):
    texts = [
        generate_text(500, 100),
        generate_low_quality_text(501, 100),
        generate_text(502, 200_000),
        f"{generate_text(503, 2000)} {generate_low_quality_text(504, 200_000)}",
    ]
    scores = collect_sorted_tuples(
        quality.score(documents(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [score > 0.5 for _, score in scores] == [True, False, True, False]


def test_quality_filter_preserves_high_quality_rows(spark, quality):
    good_rows = [
        (1, generate_text(500, 100)),
        (1, generate_text(500, 100)),
        (None, generate_text(501, 100)),
    ]
    assert collect_sorted_tuples(
        quality.keep_good(
            documents(spark, [*good_rows, (2, generate_low_quality_text(1, 99))]), 0.5
        )
    ) == collect_sorted_tuples(documents(spark, good_rows))


def test_margins_and_scores_match_reference_windowed_compression(spark, quality):
    def compression_ratio(data, dictionary):
        num_windows = max(math.ceil(len(data) / 2048), 1)
        windows = [
            data[len(data) * n // num_windows : len(data) * (n + 1) // num_windows]
            for n in range(num_windows)
        ]
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(len(compressor.compress(window)) for window in windows) / max(
            len(data), 1
        )

    texts = [text for _, text in EDGE_CASE_ROWS] + [
        f"{generate_text(n, 90 * n)} {generate_low_quality_text(n, 300)}"
        for n in range(12)
    ]
    (margin_slope, ratio_slope), intercept = (
        quality.calibration.slopes,
        quality.calibration.intercept,
    )
    for text, row in zip(
        texts,
        collect_sorted_tuples(quality.score(documents(spark, enumerate(texts)))),
        strict=True,
    ):
        good_ratio, bad_ratio = (
            compression_ratio((text or "").encode(), dictionary)
            for dictionary in (quality.good, quality.bad)
        )
        logit = (
            intercept
            + margin_slope * (bad_ratio - good_ratio)
            + ratio_slope * min(good_ratio, 1)
        )
        assert row[1:] == pytest.approx(
            (bad_ratio - good_ratio, min(good_ratio, 1), 1 / (1 + math.exp(-logit)))
        )


def test_dictionary_training_uses_all_input_bytes(spark, monkeypatch):
    def fake_train_dictionary(size, samples, **_):
        captured_samples.extend(samples)
        return zstandard.ZstdCompressionDict(b"")

    captured_samples = []
    texts = [generate_text(1, 1000) * 2500, "short"]
    monkeypatch.setattr(zstandard, "train_dictionary", fake_train_dictionary)
    _train_dictionary(documents(spark, enumerate(texts)))
    assert len(captured_samples) > 5000 and sum(map(len, captured_samples)) == len(
        "".join(texts).encode()
    )


@pytest.mark.parametrize("plain_idf", [False, True])
def test_knn_neighbours_cosines_and_votes_match_brute_force(spark, plain_idf):
    def count_terms(text):
        words = [
            word.lower()
            for word in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        ]
        return Counter(
            words
            + [
                f"{word[:size]}*"
                for word in words
                for size in (3, 5, 7)
                if len(word) > size
            ]
        )

    def idf(term):
        toxic_freq, clean_freq = (
            class_doc_freqs[label][term] * len(train_labels) / class_sizes[label] + 20
            for label in (1, 0)
        )
        doc_freq = (
            doc_freqs[term]
            if class_doc_freqs[0][term] + class_doc_freqs[1][term]
            else 1
        )
        return (1 + math.log((1 + len(texts)) / (1 + doc_freq))) * (
            1 if plain_idf else max(toxic_freq / clean_freq, 1)
        )

    def vectorize(text):
        weights = {
            term: (1 + math.log(count)) * idf(term)
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    texts = [
        generate_text(n, 1 + n % 25) if n % 9 else generate_toxic_text(n)
        for n in range(700)
    ] + [None, "", "unheard", "unheard LO"]
    train_labels = {n: int(n % 9 == 0) for n in range(650)}
    class_sizes = Counter(train_labels.values())
    doc_freqs = Counter(term for text in texts for term in count_terms(text))
    class_doc_freqs = [
        Counter(
            term
            for n in train_labels
            if train_labels[n] == label
            for term in count_terms(texts[n])
        )
        for label in (0, 1)
    ]
    for n in [n for n in train_labels if texts[n] in texts[:n]]:
        class_doc_freqs[0].subtract(set(count_terms(texts[n])))
        class_sizes[train_labels.pop(n)] -= 1
    docs = documents(spark, enumerate(texts))
    vectors = list(map(vectorize, texts))
    model = ToxicityClassifier.fit(
        docs, labels(spark, train_labels.items()), plain_idf=plain_idf
    )
    for row in model.score(docs).where("doc_id >= 620").collect():
        cosines = {
            n: sum(
                w * vectors[n].get(term, 0) for term, w in vectors[row.doc_id].items()
            )
            for n in train_labels
        }
        top_cosines = sorted(filter(None, cosines.values()), reverse=True)[:10]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [cosines[example.doc_id] for example in row.evidence] == pytest.approx(
            top_cosines
        )
        toxic_weight = sum(
            cosines[n] ** 2 * train_labels[n]
            for n in {example.doc_id for example in row.evidence}
        )
        assert row.vote == pytest.approx(
            toxic_weight / (sum(cosine**2 for cosine in top_cosines) + 2)
        )


def test_toxic_terms_at_end_of_long_text_determine_evidence(spark, toxicity):
    long_text = generate_text(600, 200_000)
    docs = documents(
        spark,
        [
            (1, long_text),
            (2, long_text + " DOLT, blockhead, oaf, nitwit" * 2000),
            (3, generate_toxic_text(601)),
        ],
    )
    clean_row, *toxic_rows = toxicity.score(docs).orderBy("doc_id").collect()
    assert (
        clean_row.score < 0.1
        and [example.label for example in clean_row.evidence] == [0] * 10
    )
    for row in toxic_rows:
        assert row.score > clean_row.score and len(row.evidence) == 10
        assert all(
            example.doc_id % 4 == 0 and example.label == 1 and example.cosine <= 1
            for example in row.evidence
        )
    assert toxic_rows[-1].score > 0.9


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.quality_scores, "5 = 0"), (queries.toxicity_scores, "3 = 1")],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_folder, tmp_path, query, fold
):
    flipped_label_cols = {
        name: expr(f"IF(crc32(string(doc_id)) % {fold}, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    queries.read_table(spark, small_folder, "labels").withColumns(
        flipped_label_cols
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, small_folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped, original = (
        collect_sorted_tuples(query(spark, folder), "doc_id", "score")
        for folder in (str(tmp_path), small_folder)
    )
    assert flipped == original


@pytest.mark.parametrize("classifier", ["quality", "toxicity"])
def test_edge_case_scores_depend_only_on_text(spark, request, classifier):
    model = request.getfixturevalue(classifier)
    scored = model.score(documents(spark, EDGE_CASE_ROWS).coalesce(1)).collect()
    text_only_scored = model.score(
        documents(
            spark, [(0, text or "") for _, text in EDGE_CASE_ROWS], clashing=False
        )
    ).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in scored] == [row.score for row in text_only_scored]
    assert all(0 <= row.score <= 1 for row in scored)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("classifier", [CompressionClassifier, ToxicityClassifier])
@pytest.mark.parametrize(
    "labelled",
    [[], [(doc_id, 1) for doc_id, _ in EDGE_CASE_ROWS]],
    ids=["no labels", "one label"],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, classifier, labelled):
    docs = documents(spark, EDGE_CASE_ROWS)
    (score,) = {
        row.score
        for row in classifier.fit(docs, labels(spark, labelled)).score(docs).collect()
    }
    assert 0.5 <= score < 1


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [(n, f"text {n}") for n in range(50)]
        + [(0, "text 0"), (50, "text 0"), (None, "no id")],
    )
    edge_case_labels = labels(
        spark,
        [
            (0, 1),
            (0, 1),
            (50, 1),
            (1, 0),
            (1, 1),
            (2, None),
            (3, 7),
            (None, 1),
            (4, 0),
            (99, 0),
        ],
    )
    assert collect_sorted_tuples(
        sample_labelled_docs(docs, edge_case_labels), "doc_id", "label"
    ) == [(0, 1), (4, 0)]
    assert (
        sample_labelled_docs(
            docs, labels(spark, [(n, 1) for n in range(50)]), max_examples=9
        ).count()
        == 9
    )


def test_calibration_recovers_logistic_curve(spark):
    rng = random.Random(1)
    rows = [
        (x := rng.uniform(-3, 3), int(rng.random() < 1 / (1 + math.exp(1 - 2 * x))))
        for _ in range(5000)
    ]
    calibrator = PlattCalibrator.fit(
        create_local_df(spark, rows, "raw double, label int"), "raw"
    )
    assert (*calibrator.slopes, calibrator.intercept) == pytest.approx(
        (2, -1), abs=0.15
    )
    assert spark.range(1).select(calibrator.probability(lit(0.5))).first()[
        0
    ] == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize(("block_size", "k"), [(1, 1), (8, 5), (128, 10), (16, 400)])
def test_block_max_search_matches_brute_force_with_ties(block_size, k):
    rng = np.random.default_rng(k)
    examples, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4
        for n in (300, 80)
    )
    neighbours, scores = BlockMaxIndex(
        to_sparse_rows(examples), 30, block_size
    ).nearest(to_sparse_rows(query_vectors), k)
    for products, row_neighbours, row_scores in zip(
        query_vectors @ examples.T, neighbours, scores
    ):
        top_k = sorted(
            np.flatnonzero(products), key=lambda example: -products[example]
        )[:k]
        assert (
            row_neighbours[row_scores > 0].tolist() == top_k
            and row_scores[row_scores > 0].tolist() == products[top_k].tolist()
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    examples = np.repeat(np.eye(20), 8, axis=0) + 0.01
    index = BlockMaxIndex(to_sparse_rows(examples), 20, block_size=8)
    queries_per_block = []
    original_products = _PostingsBlock.products
    monkeypatch.setattr(
        _PostingsBlock,
        "products",
        lambda block, query_rows: queries_per_block.append(query_rows.count)
        or original_products(block, query_rows),
    )
    index.nearest(to_sparse_rows(examples[::8]), k=3)
    assert sum(queries_per_block) == len(examples[::8])
