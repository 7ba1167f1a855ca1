import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pestle.llm import queries
from pestle.llm.lm_scoring import CONTEXT_DEPTH, score_texts
from pestle.llm.unit_sums import UnitValueTable, _look_up_rare_units
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_tuples

END_TOKEN = object()


def get_bit_contexts(text, depth):
    """Yield (earlier bits in the byte, preceding bytes nearest first, bit) for each bit of the text."""
    data = b"\xff" * depth + " ".join(split_words(text)).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def weighted(events):
    """Return the context tree weighting (CTW) probability of (context, bit) events as an exact fraction."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def compute_reference_score(train_texts, text, depth):
    """Return the text's log10 probability, scoring each bit as CTW(training bits + bit) / CTW(training bits)."""
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in get_bit_contexts(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    train_probs = defaultdict(
        lambda: 1, {prefix: weighted(events) for prefix, events in trees.items()}
    )
    events = get_bit_contexts(text, depth)
    bit_probs = (
        weighted([*trees[prefix], (context, bit)]) / train_probs[prefix]
        for prefix, context, bit in events
    )
    return sum(map(math.log10, bit_probs))


def compute_unigram_baselines(rows, is_train):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_train(doc_id)
        for token in [*split_words(text), END_TOKEN]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), END_TOKEN]]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


@pytest.mark.parametrize(
    ("depth", "head_units"),
    [(1, 1000), (3, 10), (CONTEXT_DEPTH, 40)],
    ids=["head", "join", "both"],
)
def test_edge_case_scores_match_reference_implementation(spark, depth, head_units):
    rows = [*EDGE_CASE_ROWS, (8, "abab ABAB abab\tbaba the the"), (9, "abba the")]
    is_train = {1, 4, 5, 8}.__contains__
    train_texts = [text for doc_id, text in rows if is_train(doc_id)]
    scored = score_texts(
        documents(spark, rows), col("doc_id").isin(1, 4, 5, 8), depth, head_units
    )
    reference_scores = [
        compute_reference_score(train_texts, text, depth) for _, text in rows
    ]
    expected = [
        (*baseline, score)
        for baseline, score in zip(
            compute_unigram_baselines(rows, is_train), reference_scores
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(
            scored,
            "doc_id",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        ),
        expected,
    )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    text = f"{generate_text(1, 200_000)} {'x' * 100_000}"
    (row,) = score_texts(documents(spark, [(1, text)]), lit(False), depth=0).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        200_002,
        0,
        0,
        0,
    )
    assert row.n_bytes == len(text.encode()) + 1 and row.bits_per_byte == pytest.approx(
        8
    )


def test_frequent_word_too_long_for_head_table_is_spread_across_partitions(
    spark, no_broadcast, no_coalescing
):
    df = spark.range(8000).selectExpr(
        "id AS row", "array(repeat('x', 100), string(id), repeat('x', 100)) AS rare"
    )
    lookup_df = (
        df.selectExpr("explode(rare) AS unit")
        .distinct()
        .selectExpr("*", "1L AS occurrences", "1L AS value")
    )
    result = _look_up_rare_units(df, "rare", UnitValueTable(None, lookup_df))
    partition_sizes = [
        size for _, size in result.groupBy(spark_partition_id()).sum("value").collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 1.3 * 24_000 / 8


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True), depth=1).count() == 0


def test_query_matches_baseline_and_compresses_held_out_text(spark, data_root):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    scored = queries.score_with_language_models(spark, data_dir).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in scored],
        compute_unigram_baselines(rows, is_train),
    )
    assert all(row.held_out != is_train(row.doc_id) and row.score < 0 for row in scored)
    held_out_bits_per_byte = sorted(row.bits_per_byte for row in scored if row.held_out)
    assert held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 3
