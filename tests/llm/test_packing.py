import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pestle.llm import queries
from pestle.llm.packing import OpenBins, assemble_sequences, pack_pieces
from pestle.llm.tokenization import (
    CachingTokenizer,
    tokenize_and_split,
    resolve_tokenizer_path,
)
from pestle.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"ab Z\n\t\r,.'!?:1é中\u00a0\u2003\x85\x00\U0001f600",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def compute_expected_chunks(path, rows, chunk_size):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(range(len(ids), 0, -chunk_size)[::-1]):
            start = max(end - chunk_size, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def check_sequence_lengths(packed_rows):
    """Assert that no sequence has gaps or overlaps, and return the length of each sequence."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    ids, offsets = CachingTokenizer(resolve_tokenizer_path(name)).encode(
        pa.array(texts)
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_best_fit_lookup_matches_linear_scan(case):
    capacity, lengths = case
    bins, free_space_by_bin = OpenBins(capacity), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space_by_bin.values() if space >= length),
            default=capacity,
        )
        ((_, _, bin_id, _, offset),) = bins.place(length)
        assert (
            free_space_by_bin.get(bin_id, capacity)
            == best_fit_space
            == capacity - offset
        )
        free_space_by_bin[bin_id] = best_fit_space - length


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_chunk_length_raises(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        OpenBins(8).place(length)


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, path):
    rows = [
        *EDGE_CASE_ROWS,
        (8, generate_text(1, 50_000)),
        (9, "a" + " a" * 62),
        *[(10, generate_text(n, n % 30)) for n in range(900)],
    ]
    expected = list(compute_expected_chunks(path, rows, 64))
    chunks_df = tokenize_and_split(
        documents(spark, rows), path, 64, end_id=0
    ).selectExpr("*", "'clash' AS offset")
    packed_df = pack_pieces(chunks_df, 64)
    assert_same_rows(
        collect_sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids"),
        expected,
    )
    packed_rows = packed_df.collect()
    sequence_lengths = check_sequence_lengths(packed_rows)
    assert (
        max(sequence_lengths) == 64
        and len(sequence_lengths) < 1.01 * sum(sequence_lengths) / 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_distributed_packing_matches_sequential_best_fit_decreasing(
    spark, set_broadcast_limit, limit
):
    set_broadcast_limit(limit)
    rng = random.Random(2)
    lengths = [
        rng.choice([37, rng.randint(1, 20), rng.randint(1, 100)]) for _ in range(3000)
    ]
    bins = []
    for length in sorted(lengths, reverse=True):
        if not (
            candidate_bins := [
                contents for contents in bins if sum(contents) + length <= 100
            ]
        ):
            bins.append([])
        max(candidate_bins or bins[-1:], key=sum).append(length)
    packed_rows = pack_pieces(
        create_local_df(spark, zip(lengths), "length int").repartition(12), 100
    ).collect()
    assert sorted(check_sequence_lengths(packed_rows)) == sorted(map(sum, bins))
    assert {row.sequence_id for row in packed_rows} == set(range(len(bins)))


def test_packing_plan_stays_small_for_a_trillion_chunks():
    rng, bins = random.Random(3), OpenBins(2048)
    counts = {
        length: rng.randrange(10**12 // length) + 1 for length in range(2048, 0, -1)
    }
    runs = [
        run for length, count in counts.items() for run in bins.place(length, count)
    ]
    assert len(runs) < 20_000 and sum(run.stop - run.start for run in runs) == sum(
        counts.values()
    )
    assert bins.opened * 2048 < 1.01 * sum(
        length * count for length, count in counts.items()
    )


def test_empty_table(spark, path):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), path, 8, end_id=0), 8
        ).count()
        == 0
    )


def test_query_packs_all_tokens_with_little_padding(spark, small_folder, path):
    rows = (
        queries.read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.pack_documents(spark, small_folder).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(path, rows, 2048)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequence_lengths = check_sequence_lengths(packed_rows)
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) < 1.005 * sum(sequence_lengths) / 2048 + 1
    )
