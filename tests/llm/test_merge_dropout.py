import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from pestle.llm import queries
from pestle.llm.merge_dropout import (
    MergeDropout,
    SentencePieceBpeModel,
    decode_ids,
    encode,
)
from pestle.llm.tokenization import resolve_tokenizer_path
from pestle.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "tion",
    "пример",
    "   ",
    "====",
    "<s>",
    "<0x41>",
    *" \nA1é中\U0001f9ec",
]
TEXTS = [
    "".join(random.Random(size).choices(TEXT_FRAGMENTS, k=size)) for size in range(80)
]
TEXTS += [" " * 300, "a" * 500, "ing" * 99, generate_text(1, 99)]


@pytest.fixture(scope="module")
def model():
    return SentencePieceBpeModel(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


def encode_with_dropout(model, texts, rate):
    return (
        MergeDropout(model, rate)
        .encode(pa.array(texts), np.arange(len(texts)) * 10**12)
        .to_pylist()
    )


def reference_bpe_encode(encoder, text, key):
    """Encode with naive BPE, rescanning the whole text at each step for the best merge that is not dropped."""
    model = encoder.model
    symbols = model.spell(pa.array([text]))[0]
    positions = np.arange(len(symbols)) + key
    while len(symbols) > 1:
        candidates = model.merged(symbols[:-1], symbols[1:])
        candidates[encoder.skips(positions[:-1], candidates)] = model.edge
        best_index = model.ranks[candidates].argmin()
        if candidates[best_index] == model.edge:
            break
        symbols[best_index] = candidates[best_index]
        symbols = np.delete(symbols, best_index + 1)
        positions = np.delete(positions, best_index + 1)
    return symbols.tolist()


def test_ids_match_sentencepiece_without_dropout(model, library):
    assert encode_with_dropout(model, TEXTS, 0) == library.encode(TEXTS)


@pytest.mark.parametrize("rate", [0.1, 0.6])
def test_ids_match_reference_bpe_with_dropout(model, rate):
    encoder = MergeDropout(model, rate)
    expected = [
        reference_bpe_encode(encoder, text, n * 10**12) for n, text in enumerate(TEXTS)
    ]
    assert encode_with_dropout(model, TEXTS, rate) == expected


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text() | st.text(" ▁\nab"), min_size=1, max_size=5),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_any_text_round_trips_through_both_decoders(model, library, texts, rate):
    ids = encode_with_dropout(model, texts, rate)
    assert [
        text.decode()
        for text in model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    ] == texts
    assert [library.decode(text_ids) if text_ids else "" for text_ids in ids] == texts


def test_rate_sets_fraction_of_dropped_merges_and_segmentations_vary(model):
    assert len(
        encode_with_dropout(model, ["a" + " a" * 9999], 0.1)[0]
    ) == pytest.approx(11_000, abs=100)
    assert (
        len(
            {
                tuple(ids)
                for ids in encode_with_dropout(
                    model, ["internationalisation"] * 200, 0.1
                )
            }
        )
        > 10
    )
    assert len(encode_with_dropout(model, ["no merges"], 1)[0]) == 10


def test_edge_case_rows_round_trip_and_ids_are_deterministic_per_seed(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, f"{generate_text(1, 100_000)} {'=' * 20_000}")]
    docs = documents(spark, rows)
    encoded_df = encode(docs, model, seed=1)
    decoded_df = encoded_df.select("doc_id", decode_ids(col("ids"), model), "lossless")
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text or "", True) for doc_id, text in rows]
    )
    assert (
        collect_sorted_tuples(encoded_df)
        == collect_sorted_tuples(encode(docs.coalesce(1), model, seed=1))
        != collect_sorted_tuples(encode(docs, model, seed=2))
    )
    assert encode(documents(spark, []), model).count() == 0


def test_decode_handles_empty_input_invalid_ids_and_invalid_utf8(spark, model, library):
    id_lists = [
        None,
        [],
        [1, None, -5, 10**6, *library.encode("hi"), 2],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = create_local_df(spark, zip(id_lists), "ids array<int>").select(
        decode_ids(col("ids"), model)
    )
    assert [text for (text,) in decoded_df.collect()] == ["", "", "hi", "\ufffd"]


def test_query_encodes_every_document_losslessly(spark, small_folder, library):
    texts = dict(
        queries.read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.segment_with_dropout(spark, small_folder).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == texts
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in rows)
