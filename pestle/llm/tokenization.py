"""Tokenize documents with a byte-level BPE tokenizer and split them into sequences of token ids."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from pestle.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    unpack_string_array,
)
from pestle.llm.texts import map_chunks

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 32 * 1024 * 1024
SNIPPETS_PER_CALL = 64

_LETTERS = string.ascii_letters.encode()
_WORD_TERMINATORS = b"\n,.;:!?"
# UTF-8 lead bytes of characters that cannot be whitespace.
_VISIBLE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class CachingTokenizer:
    """Wraps a ``tokenizers`` file and produces the same ids, but encodes each repeated word only once per task.

    The byte-level pre-tokenizer always splits before a space followed by a visible character, and between a letter
    and a punctuation mark. The snippets between these split points can be encoded independently, and their tokens
    cover exactly their bytes. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, path: Path | str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.token_bytes = _token_byte_lengths(json.loads(self.definition))
        self.known = self.known_ids = pa.array([], pa.large_binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable the library's threads and word cache: a task has one core, and both would outlive the task in a
        # reused worker.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. No special tokens are added."""
        if self.token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = unpack_string_array(texts)
        is_split_point = _word_start_mask(data, offsets)
        is_split_point[1:-1] |= (
            _byte_mask(data, _LETTERS)[:-1] & _byte_mask(data, _WORD_TERMINATORS)[1:]
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        snippets = to_binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = unpack_string_array(
            self._ids_of(snippets.dictionary).take(snippets.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))

    def _ids_of(self, snippets: pa.Array) -> pa.Array:
        if self.known.nbytes + self.known_ids.nbytes > MAX_CACHE_BYTES:
            self.known = self.known_ids = pa.array([], pa.large_binary())
        cache_indices = np.array(pc.index_in(snippets, self.known).fill_null(-1))
        uncached = snippets.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(uncached))

        # Each call costs as much as encoding several words, so concatenate uncached snippets wherever the
        # pre-tokenizer will split them again.
        data, offsets = unpack_string_array(uncached)
        is_boundary = ~_word_start_mask(data, offsets)[offsets] | (
            np.arange(len(offsets)) % SNIPPETS_PER_CALL == 0
        )
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_boundary]))
        new_ids = to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )
        self.known = pa.concat_arrays([self.known, uncached])
        self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        return self.known_ids.take(cache_indices)


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a visible character in the same text."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & _byte_mask(
        data, _VISIBLE_LEAD_BYTES
    )[1:]
    is_word_start[offsets - 1] = False
    return is_word_start


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token id's byte length, or None unless this is a plain byte-level tokenizer that splits on words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    delimiters = {" ", *_WORD_TERMINATORS.decode()}
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or delimiters.intersection(token["content"])
        for token in added_tokens
    )
    vocabulary = config["model"]["vocab"]
    if (
        config["normalizer"]
        or any(crosses_boundary)
        or any(byte not in vocabulary for byte in ByteLevel.alphabet())
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: Path | str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    The first piece holds the remainder, so all later pieces are full. Returns ``doc_id``, ``piece`` (0-based),
    ``start`` (token offset within the text), ``length`` and ``ids`` (packed little-endian uint32).

    A null or empty text yields one piece containing only ``end_id``. Rows are processed independently, even if
    ``doc_id`` is null or duplicated. Other columns are ignored, and empty input returns no rows. The tokenizer file
    is only needed on the driver.
    """
    tokenizer = CachingTokenizer(tokenizer_path)

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        ids, offsets = tokenizer.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * max_tokens
        )
        lengths = np.minimum(ends, max_tokens)
        packed_ids = to_binary_array(
            ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
        )
        return [
            chunk["doc_id"].take(row_indices),
            piece_indices,
            ends - lengths,
            lengths,
            packed_ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(docs.select("doc_id", "text"), tokenize_chunk, schema)
