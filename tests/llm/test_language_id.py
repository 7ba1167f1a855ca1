"""Tests for language identification against reference calculations and held-out text. All text in this file is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr, lit

from pestle.llm import language_id, queries, subwords
from pestle.llm.language_id import ConfidenceCalibrator, LanguageIdentifier, Network
from pestle.llm.subwords import NUM_BUCKETS, NO_SUBWORD, CodePointBatch
from tests.llm.support import EDGE_CASE_ROWS, make_documents_with_metadata
from tests.support import collect_sorted_tuples

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {"aa": "ka lo mi ren tas", "bb": "ak ol im ner sat", "cc": "на ро ві жи тя"}


def generate_sentence(lang, seed, num_words=12):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_corpus(seeds):
    return [
        (seed, generate_sentence(lang, seed), lang, None)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, None, "aa", None),
        (1, "", "bb", None),
        (2, generate_sentence("aa", 0), None, None),
    ]
    return LanguageIdentifier.fit(
        make_documents_with_metadata(
            spark, generate_corpus(range(40)) * 2 + invalid_rows
        )
    )


def answers(spark, identifier, texts):
    predictions = identifier.identify(
        make_documents_with_metadata(
            spark, [(n, text, "zz", "s") for n, text in enumerate(texts)]
        )
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            predictions, "doc_id", "language", "score", "accepted"
        )
    ]


@pytest.mark.parametrize("languages", [3, 20])
def test_logits_equal_output_layer_applied_to_mean_embedding(monkeypatch, languages):
    def get_bucket(ngram):
        return CodePointBatch(pa.array([ngram])).buckets(1, 2)[len(ngram) - 1, 0]

    monkeypatch.setattr(subwords, "STRIDE", 7)
    weights = (
        np.random.default_rng(0)
        .normal(size=(NUM_BUCKETS + languages, 16))
        .astype(np.float32)
    )
    texts = ["Ka lo-mi,  ÉCOLE 42", "", "x", "12 !", "нарові 中文 a b"]
    logits, counts = Network(weights).logits(CodePointBatch(pa.array(texts)))
    for text, text_logits, count in zip(texts, logits, counts):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = [
            word[i : i + size]
            for word in words
            for size in range(1, 5)
            for i in range(len(word) - size + 1)
        ]
        buckets = [get_bucket(ngram) for ngram in ngrams if ngram != " "]
        assert count == len(buckets) and NO_SUBWORD not in buckets
        assert text_logits == pytest.approx(
            weights[NUM_BUCKETS:] @ weights[buckets].sum(axis=0) / max(count, 1),
            abs=1e-4,
        )


def test_unseen_sentences_are_identified_and_accepted(spark, identifier):
    held_out = generate_corpus(range(100, 150))
    predictions = answers(spark, identifier, [text for _, text, _, _ in held_out])
    assert [(lang, accepted) for lang, _, accepted in predictions] == [
        (lang, True) for _, _, lang, _ in held_out
    ]


def test_unknown_script_is_rejected_and_text_without_letters_is_undetermined(
    spark, identifier
):
    unknown_script, *no_letters = answers(
        spark, identifier, ["καλημέρα κόσμε", None, "", "12 + 3 \U0001f600 ́ Ⅷ ²"]
    )
    assert unknown_script[0] in SYLLABLES and not unknown_script[2]
    assert no_letters == [("und", 0.0, False)] * 3


def test_edge_case_predictions_depend_only_on_text(spark, identifier):
    rows = [(doc_id, text, None, None) for doc_id, text in EDGE_CASE_ROWS]
    predictions = identifier.identify(
        make_documents_with_metadata(spark, rows).coalesce(1)
    ).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert predictions[4][1:] == predictions[5][1:] and predictions[6] == predictions[7]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_long_text_is_classified_without_truncation(spark, identifier):
    text = (
        generate_sentence("aa", 1, 30_000)
        + " "
        + (generate_sentence("bb", 1, 1000) + " ") * 500
    )
    assert answers(spark, identifier, [text])[0][0] == "bb"


def test_handles_empty_input_and_zero_or_one_training_example(spark, identifier):
    empty_df = make_documents_with_metadata(spark, [])
    assert identifier.identify(empty_df).isEmpty()
    assert answers(spark, LanguageIdentifier.fit(empty_df), ["kalo"]) == [
        ("und", 0.0, False)
    ]
    single_example_model = LanguageIdentifier.fit(
        make_documents_with_metadata(spark, [(None, "kalo", "aa", None)])
    )
    assert answers(spark, single_example_model, ["ner"]) == [("aa", 1.0, True)]


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [
        (seed, generate_sentence("aa", seed), "aa", None) for seed in range(2000)
    ] + generate_corpus(range(3))
    languages, examples = language_id._balanced_sample(
        make_documents_with_metadata(spark, rows), 50
    )
    assert languages == ["aa", "bb", "cc"]
    assert collect_sorted_tuples(examples.groupBy("language").count()) == [
        (0, 44),
        (1, 3),
        (2, 3),
    ]


def test_calibration_corrects_overconfidence_and_meets_target_precision():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 3, 20_000)
    lengths = np.full(20_000, 10_000.0)
    languages = (rng.random(20_000) < 1 / (1 + np.exp(-margins))).astype(int)
    logits = np.column_stack([np.zeros(20_000), 2 * margins])
    calibrator = ConfidenceCalibrator.fit(
        logits[::2], lengths[::2], languages[::2], precision=0.95
    )
    probabilities = calibrator.probabilities(logits[1::2], lengths[1::2])
    is_correct = probabilities.argmax(axis=1) == languages[1::2]
    scores = probabilities.max(axis=1)
    assert calibrator.sharpness == 0.5 and scores.mean() == pytest.approx(
        is_correct.mean(), abs=0.02
    )
    assert is_correct[scores >= calibrator.threshold].mean() == pytest.approx(
        0.95, abs=0.015
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_folder, tmp_path
):
    docs = queries.read_table(spark, small_folder, "documents")
    predictions = queries.predict_languages(spark, small_folder)
    eval_df = predictions.where("held_out AND lang_pred != 'und'").join(docs, "doc_id")
    assert eval_df.agg(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.95
    relabelled = docs.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    relabelled.withColumn("source", lit("other")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        queries.predict_languages(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions)
