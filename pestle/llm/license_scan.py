"""License notice detection using an exact set-similarity join of text blocks with templates.

Text is split into words on ASCII punctuation, control characters and spaces, and A-Z is lowercased. A block matches a
template if it contains a given fraction of the template's distinct tokens, in any order. A template's tokens are its
words, or its word bigrams if it has 2 to 8 words, since a few words easily co-occur by chance. Blocks have both kinds.

Each template has a stride: the smallest power of two that is at least 8 and at least its word count. Its blocks start
at every multiple of the stride and are twice as long, so one of them fully contains a notice regardless of line wrapping.

Tokens are ranked by ascending corpus frequency for prefix filtering. A match must share a token between the prefixes of
both sides in that order, so only the templates' rarest tokens are indexed and nearly all text yields no candidates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from pestle.llm.arrays import to_list_array, concat_ranges, row_indices_to_offsets
from pestle.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from pestle.llm.steps import materialize_with_row_ids
from pestle.llm.texts import NOT_ALPHANUMERIC, map_chunks, map_texts, split_words
from pestle.runtime import create_local_df

MIN_CONTAINMENT_PERCENT = 90
MIN_STRIDE = 8

_SCAN_RESULT_SCHEMA = (
    "n_words long, phrases array<struct<start: long, label: string>>,"
    "blocks array<struct<start: long, end: long, stride: int, tokens: array<int>>>"
)


@dataclass(frozen=True)
class _Template:
    """A template's distinct tokens as ascending frequency ranks. A matching block contains at least ``needed`` of them."""

    label: str
    stride: int
    tokens: list[int]
    needed: int

    @property
    def prefix(self) -> list[int]:
        return self.tokens[: len(self.tokens) - self.needed + 1]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``matches`` for every row. Positions are zero-based word offsets.

    ``phrases`` lists ``start`` and ``label`` for each exact occurrence of a phrase. ``matches`` lists ``start``,
    ``end``, ``template`` (its index), ``label`` and ``containment`` for every block and (label, text) template
    that meet the threshold. Both are sorted, and empty for a null or empty text. Rows with null or duplicate IDs are
    scanned independently, and long texts are not truncated. Other columns are ignored, and empty input gives no rows.
    """
    template_words = [(label, _extract_words(text)) for label, text in templates]
    phrase_words = [(label, _extract_words(text)) for text, label in phrases.items()]
    if not 0 < min_percent <= 100 or not all(
        words for _, words in template_words + phrase_words
    ):
        raise ValueError(
            "the threshold must be 1 to 100 percent, and every template and phrase needs a word"
        )
    token_lists = [words for _, words in template_words + phrase_words] + [
        _tokenize_template(words) for _, words in template_words
    ]
    vocabulary = _sort_by_frequency(docs, set().union(*token_lists))
    token_ranks = {token: rank for rank, token in enumerate(vocabulary.to_pylist())}

    def encode_template(label: str, words: list[str]) -> _Template:
        tokens = sorted({token_ranks[token] for token in _tokenize_template(words)})
        stride = max(MIN_STRIDE, 1 << (len(words) - 1).bit_length())
        return _Template(
            label, stride, tokens, needed=-(-len(tokens) * min_percent // 100)
        )

    encoded_templates = [encode_template(*template) for template in template_words]
    encoded_phrases = [
        (label, [token_ranks[word] for word in words]) for label, words in phrase_words
    ]

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        tokens, offsets = _encode_tokens(chunk, vocabulary)
        blocks = _find_candidate_blocks(tokens, offsets, encoded_templates)
        return [
            np.diff(offsets),
            _find_phrase_positions(tokens[0], offsets, encoded_phrases),
            blocks,
        ]

    scanned = materialize_with_row_ids(
        map_texts(docs.select("doc_id", "text"), scan_chunk, _SCAN_RESULT_SCHEMA), "row"
    )
    match = struct("start", "end", "template", "label", "containment")
    block_matches = _match_templates(
        scanned.select("row", inline("blocks")), encoded_templates
    )
    matches_by_row = block_matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    matches = coalesce("matches", array()).alias("matches")
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", "phrases", matches
    )


def _match_templates(blocks: DataFrame, templates: Sequence[_Template]) -> DataFrame:
    """Return the block-template pairs that pass the length, prefix and positional filters and the exact overlap check."""
    spark = blocks.sparkSession
    postings = [
        (
            template.stride,
            token,
            template_id,
            template.needed,
            len(template.tokens) - position - 1,
        )
        for template_id, template in enumerate(templates)
        for position, token in enumerate(template.prefix)
    ]
    index = create_local_df(
        spark,
        postings,
        "stride int, token int, template int, needed int, left_in_template int",
    )
    template_rows = [
        (template_id, template.label, template.tokens)
        for template_id, template in enumerate(templates)
    ]
    template_lookup = create_local_df(
        spark, template_rows, "template int, label string, wanted array<int>"
    )

    probes = blocks.selectExpr("*", "posexplode(tokens) AS (place, token)")
    hits = probes.join(index, ["stride", "token"]).selectExpr(
        "*", "size(tokens) - place - 1 AS left_in_block"
    )
    length_filtered = hits.where("size(tokens) >= needed")
    prefix_filtered = length_filtered.where("left_in_block + 1 >= needed")
    max_overlap = expr("count(*) + min(least(left_in_block, left_in_template))").alias(
        "attainable"
    )
    pairs = prefix_filtered.groupBy(
        "row", "start", "end", "tokens", "template", "needed"
    ).agg(max_overlap)
    position_filtered = pairs.where("attainable >= needed").join(
        template_lookup, "template"
    )
    with_overlap = position_filtered.withColumn(
        "overlap", size(array_intersect("tokens", "wanted"))
    )
    return with_overlap.where("overlap >= needed").withColumn(
        "containment", col("overlap") / size("wanted")
    )


def _extract_words(text: str) -> list[str]:
    return split_words(pa.array([text]), NOT_ALPHANUMERIC)[0].to_pylist()


def _tokenize_template(words: list[str]) -> list[str]:
    return (
        list(map(" ".join, pairwise(words))) if 1 < len(words) <= MIN_STRIDE else words
    )


def _encode_tokens(
    chunk: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of vocabulary IDs for each word and the bigram it starts, and the text offsets.

    Out-of-vocabulary tokens are -1. A bigram may cross into the next text, but is then excluded from every block.
    """
    words, offsets = split_words(chunk["text"], NOT_ALPHANUMERIC)
    tokens = np.full((2, len(words)), -1, np.int32)
    tokens[0] = np.asarray(pc.index_in(words, vocabulary).fill_null(-1))
    starts = np.flatnonzero((tokens[0, :-1] >= 0) & (tokens[0, 1:] >= 0))
    bigrams = pc.binary_join_element_wise(
        words.take(starts), words.take(starts + 1), pa.scalar(" ", words.type)
    )
    tokens[1, starts] = np.asarray(pc.index_in(bigrams, vocabulary).fill_null(-1))
    return tokens, offsets


def _sort_by_frequency(docs: DataFrame, words: set[str]) -> pa.Array:
    vocabulary = pa.array(sorted(words), pa.large_string())

    def count_tokens(chunk: pa.RecordBatch) -> list:
        tokens, _ = _encode_tokens(chunk, vocabulary)
        return [vocabulary, np.bincount(tokens[tokens >= 0], minlength=len(vocabulary))]

    counts = (
        map_chunks(docs.select("text"), count_tokens, "word string, occurrences long")
        .groupBy("word")
        .sum("occurrences")
    )
    frequency = Counter(dict(counts.collect()))
    return pa.array(
        sorted(words, key=lambda word: (frequency[word], word)), pa.large_string()
    )


def _positions_to_text_indices(
    positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def _find_phrase_positions(
    tokens: np.ndarray, offsets: np.ndarray, phrases: Sequence[tuple[str, list[int]]]
) -> list:
    positions = [[] for _ in offsets[1:]]
    for label, phrase_tokens in phrases:
        starts = np.flatnonzero(tokens == phrase_tokens[0])
        starts = starts[
            starts + len(phrase_tokens)
            <= offsets[_positions_to_text_indices(starts, offsets) + 1]
        ]
        for i, token in enumerate(phrase_tokens):
            starts = starts[tokens[starts + i] == token]
        for start, text_index in zip(
            starts, _positions_to_text_indices(starts, offsets), strict=True
        ):
            positions[text_index].append((start - offsets[text_index], label))
    return list(map(sorted, positions))


def _find_candidate_blocks(
    tokens: np.ndarray, offsets: np.ndarray, templates: Sequence[_Template]
) -> pa.ListArray:
    """Return each text's blocks that contain a token from any template's prefix, with their sorted distinct tokens."""
    candidates = [np.empty((0, 2), np.int64)]
    for stride in {template.stride for template in templates}:
        prefix_tokens = [
            token
            for template in templates
            if template.stride == stride
            for token in template.prefix
        ]
        hit_positions = np.flatnonzero(np.isin(tokens, prefix_tokens).any(axis=0))
        text_starts = offsets[_positions_to_text_indices(hit_positions, offsets)]
        aligned_starts = hit_positions - (hit_positions - text_starts) % stride
        starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - stride, text_starts)
        )
        candidates.append(np.column_stack([starts, np.full(len(starts), stride)]))
    starts, strides = np.unique(np.concatenate(candidates), axis=0).T
    text_indices = _positions_to_text_indices(starts, offsets)
    lengths = np.minimum(2 * strides, offsets[text_indices + 1] - starts)

    block_ids = np.repeat(np.arange(len(starts)), lengths)
    block_tokens = tokens[:, concat_ranges(starts, lengths)]
    block_tokens[1, np.cumsum(lengths) - 1] = -1
    block_ids, block_tokens = np.divmod(
        np.unique((block_ids << 32 | block_tokens)[block_tokens >= 0]), 1 << 32
    )
    relative_starts = starts - offsets[text_indices]
    fields = (
        relative_starts,
        relative_starts + lengths,
        strides,
        to_list_array(block_tokens, row_indices_to_offsets(block_ids, len(starts))),
    )
    blocks = pa.StructArray.from_arrays(fields, ["start", "end", "stride", "tokens"])
    return to_list_array(blocks, row_indices_to_offsets(text_indices, len(offsets) - 1))
