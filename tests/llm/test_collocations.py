"""Tests for collocation mining against a brute-force reference. All text in this file is synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pestle.llm import count_streams, phrase_counts, queries
from pestle.llm.collocations import CollocationMiner, _score_split, get_top_phrases
from pestle.llm.statements import COLLOCATIONS_SQL
from pestle.runtime import create_local_df
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_documents_with_metadata,
    generate_text,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("lang", "phrase", "count", "total", "score", "cut", "left", "right")


def brute_force_collocations(rows, miner):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            totals[lang] += len(words)
            for size in range(1, miner.max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= miner.min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for subphrase in (words[i : i + size] for i in range(len(words) - size + 1))
        if 100 * count >= miner.absorbed_percent * counts[lang, subphrase]
    }
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], totals[lang]
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        min_score_split = min(
            (1000 * count * total // (left * right), split, left, right)
            for split, left, right in splits
        )
        yield lang, " ".join(words), count, total, *min_score_split


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    tokens = [
        *"a A ab a\x01 b É é \U0001f600 ￮ x y \x1c".split(" "),
        *"\t.,;:!?\n\v\f\r",
    ]
    weights = [8] * 11 + [1] * 11
    langs = ["en", "e", "e n", "", None, "und", "ü"]
    random_rows = [
        (n, " ".join(rng.choices(tokens, weights, k=150)), langs[n % 7], None)
        for n in range(42)
    ]
    edge_case_rows = [(doc_id, text, "en", None) for doc_id, text in EDGE_CASE_ROWS * 2]
    fixed_rows = [
        (1, "New York City Hall Park Gate, New York. " * 4 + "ha " * 9, "en", None)
    ]
    return [
        *random_rows,
        *edge_case_rows,
        *fixed_rows,
        (2, generate_text(1, 3000, vocabulary=30), "xx", None),
    ]


@pytest.mark.parametrize(
    "miner",
    [
        CollocationMiner(min_count=3),
        CollocationMiner(min_count=2, segment_phrases=40),
        CollocationMiner(
            min_count=1, max_words=3, absorbed_percent=60, segment_phrases=500
        ),
    ],
    ids=["one segment", "many segments", "other settings"],
)
def test_phrases_and_splits_match_brute_force(spark, rows, miner):
    assert collect_sorted_tuples(
        miner.mine(make_documents_with_metadata(spark, rows)), *RESULT_COLUMNS
    ) == sorted(brute_force_collocations(rows, miner))


def test_saturated_prefilter_does_not_change_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(phrase_counts, "MAX_SIEVE_WORDS", 1)
    miner = CollocationMiner(min_count=3)
    assert collect_sorted_tuples(
        miner.mine(make_documents_with_metadata(spark, rows)), *RESULT_COLUMNS
    ) == sorted(brute_force_collocations(rows, miner))


def test_ties_are_broken_by_count_then_byte_order(spark):
    phrases = [
        ("en", "\U0001f600 a", 5, 9),
        ("en", "￮ a", 5, 9),
        ("en", "z z", 6, 9),
        ("en", "a a", 9, 8),
    ]
    phrases_df = create_local_df(
        spark,
        [*phrases, ("de", "b b", 1, 1)],
        "lang string, phrase string, count long, score long",
    )
    expected = [
        ("de", 1, "b b"),
        ("en", 1, "z z"),
        ("en", 2, "￮ a"),
        ("en", 3, "\U0001f600 a"),
    ]
    assert (
        collect_sorted_tuples(get_top_phrases(phrases_df, 3), "lang", "rank", "phrase")
        == expected
    )


def test_long_text_is_counted_without_truncation(spark):
    text = "la " * 1_000_000 + ". the end" * 100
    result = CollocationMiner().mine(
        make_documents_with_metadata(spark, [(1, text, "en", None)])
    )
    expected = [(" ".join(["la"] * size), 1_000_001 - size) for size in range(2, 6)]
    assert collect_sorted_tuples(result, "phrase", "count") == [
        *expected,
        ("the end", 100),
    ]


@pytest.mark.parametrize(
    "few",
    [
        [],
        [(None, None, None, None), (1, "", "en", "s")],
        [(1, "word. " * 200, "en", "s")],
    ],
)
def test_corpus_without_phrases_returns_no_rows(spark, few):
    assert get_top_phrases(
        CollocationMiner().mine(make_documents_with_metadata(spark, few)), 10
    ).isEmpty()


def test_scores_are_exact_when_products_overflow_int64(spark):
    count = 10**12 + 1
    total = 3 * 10**13
    left = 10**12 + 2
    right = 3 * 10**12
    counts_df = create_local_df(
        spark, [(count, total, [right])], "count long, total long, rights array<long>"
    )
    score = counts_df.select(_score_split(lit(left), lit(0))["score"]).first()[0]
    assert score == 1000 * count * total // (left * right) == 9999


def test_phrases_with_same_first_word_are_spread_across_partitions(spark):
    counts = spark.range(20_000).selectExpr(
        "'en' AS lang", "concat('the ', id) AS phrase", "1L AS count"
    )
    counts = counts.union(
        create_local_df(
            spark,
            [("en", "", 9), ("en", "the", 9)],
            "lang string, phrase string, n long",
        )
    )
    stream = counts.select(count_streams._key(backwards=False), "count")
    sorted_df = count_streams._partition_and_sort(
        stream,
        count_streams._sample_split_points(stream, 20_002, 10),
        repeat_stems=True,
    )
    partition_sizes = [
        size for _, size in sorted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 4_000 and sum(partition_sizes) == 20_000 + 2 * len(
        partition_sizes
    )


def test_query_matches_reference_sql(spark, small_folder):
    result = queries.find_collocations(spark, small_folder)
    assert not result.isEmpty()
    assert_matches_statement(result, small_folder, COLLOCATIONS_SQL)
