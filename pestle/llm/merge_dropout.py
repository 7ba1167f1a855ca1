"""SentencePiece BPE encoding with seeded merge dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Encoding starts from single characters and applies candidate merges from a priority queue, highest score first and
leftmost on ties. A candidate is dropped if a hash of the seed, document id, position and merged piece falls below the
dropout rate. A word's segmentation therefore varies by position and seed, but the output is deterministic regardless
of partitioning or task retries. At rate 0 the ids match the ``sentencepiece`` library, except that a literal U+2581
is encoded as bytes so that it does not decode to a space.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from pestle.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    row_sums,
    splitmix64,
    unpack_string_array,
)
from pestle.llm.texts import map_texts

DROPOUT_RATE = 0.1
SPACE_MARKER = "▁"
# Runs up to these lengths are merged in vectorized batches; longer runs are merged one at a time with a heap.
LENGTH_BUCKET_WIDTHS = (4, 8, 12, 20, 60)
POSITION_BITS = 6
ENCODE_CHUNK_BYTES = 1024 * 1024
UTF8_WIDTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)


class SentencePieceBpeModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no text normalization.

    ``edge``, the id after the last piece, is a sentinel symbol that never merges.
    """

    def __init__(self, path: Path | str):
        model = SentencePieceProcessor(model_file=str(path))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        sample = " ﬁ  A\t"
        if model.unk_id() in self.byte_ids or model.normalize(
            sample
        ) != f" {sample}".replace(" ", SPACE_MARKER):
            raise ValueError(
                "lossless encoding needs a model with byte fallback and without normalisation"
            )
        self.edge = len(model)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.edge)
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }

        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.edge)],
            pa.large_binary(),
        )
        self.lengths = np.ones(self.edge + 1, np.int64)
        self.lengths[normal_ids] = list(map(len, vocab))
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self.letter_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self.letter_ids[list(char_ids)] = list(char_ids.values())

        splits = [
            (piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece))
        ]
        self.merges = {
            self.pair(vocab[a], vocab[b]): vocab[a + b]
            for a, b in splits
            if a in vocab and b in vocab
        }
        self.ranks = np.full(self.edge + 1, self.edge, np.int32)
        self.ranks[normal_ids] = np.unique(
            [-model.get_score(i) for i in normal_ids], return_inverse=True
        )[1]
        self._pairs, self._merged = pd.Index(self.merges), np.array(
            [*self.merges.values(), self.edge]
        )
        self._joinable = pd.Index(
            {
                self.pair(vocab[a], vocab[b])
                for piece in vocab
                for a, b in pairwise(piece)
            }
        )

    def pair(self, left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return left * (self.edge + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``edge`` if the pair has no merge."""
        return self._merged[self._pairs.get_indexer(self.pair(left, right))]

    def may_join(self, char_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs in any vocabulary piece."""
        return self._joinable.get_indexer(self.pair(char_ids[:-1], char_ids[1:])) >= 0

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return character ids and per-text offsets, adding a leading space and using byte fallback for unknowns."""
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        char_ids = self.letter_ids.take(code_points, mode="clip")
        unknown = code_points[char_ids < 0]
        widths = np.ones(len(code_points), np.int64)
        widths[char_ids < 0] = np.searchsorted(
            UTF8_WIDTH_THRESHOLDS, unknown, side="right"
        )
        char_ids = np.repeat(char_ids, widths).astype(np.int64)
        char_ids[char_ids < 0] = self.byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return char_ids, lengths_to_offsets(
            row_sums(widths, lengths_to_offsets(list(map(len, prefixed))))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to UTF-8 bytes without the leading space. Null, control and unknown ids are skipped."""
        flat_ids = ids.flatten()
        is_piece = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.edge))
        data, piece_offsets = unpack_string_array(
            self.surfaces.take(pc.if_else(is_piece, flat_ids, None))
        )
        texts = to_binary_array(
            data,
            piece_offsets[
                lengths_to_offsets(np.asarray(ids.value_lengths().fill_null(0)))
            ],
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


@dataclass(frozen=True)
class MergeDropout:
    """BPE encoder that drops a fraction ``rate`` of candidate merges."""

    model: SentencePieceBpeModel
    rate: float

    def skips(self, position_keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of merges to drop. A position key is the text's random key plus the merge's start position."""
        return splitmix64(
            splitmix64(position_keys) + pieces.astype(np.uint64)
        ) >> 11 < int(self.rate * 2**53)

    def encode(self, texts: pa.Array, keys: np.ndarray) -> pa.ListArray:
        """Encode each text to token ids, splitting it into independent runs at character pairs found in no piece."""
        symbols, offsets = self.model.spell(texts)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.model.may_join(symbols)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        position_keys = (
            np.repeat(keys - offsets[:-1], np.diff(np.searchsorted(starts, offsets)))
            + starts
        )

        for prev_width, width in pairwise((1, *LENGTH_BUCKET_WIDTHS)):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            positions = np.arange(-1, width + 1)[:, None]
            in_run = (positions >= 0) & (positions < lengths[runs])
            symbol_idx = (starts[runs] + positions)[in_run]
            padded_runs = np.full(in_run.shape, self.model.edge)
            padded_runs[in_run] = symbols[symbol_idx]
            symbols[symbol_idx] = self._merge_lanes(
                padded_runs, position_keys[runs] - 1
            )[in_run]
        for run in np.flatnonzero(lengths > LENGTH_BUCKET_WIDTHS[-1]):
            span = slice(starts[run], starts[run] + lengths[run])
            symbols[span] = self._merge_run(
                symbols[span].tolist(), position_keys[run : run + 1]
            )

        token_idx = np.flatnonzero(symbols >= 0)
        return to_list_array(
            symbols[token_idx].astype(np.int32), np.searchsorted(token_idx, offsets)
        )

    def _merge_lanes(
        self, padded_runs: np.ndarray, position_keys: np.ndarray
    ) -> np.ndarray:
        """Apply merges to many runs at once, one per column and padded with ``edge``. Merged-away symbols become -1.

        A piece's id is stored at its first and last character, so both neighbors can be located from its length.
        """
        model, num_runs = self.model, padded_runs.shape[1]
        symbols = padded_runs.reshape(-1)
        is_removed = np.zeros(padded_runs.size, bool)
        no_candidate = model.edge << POSITION_BITS
        priorities = np.full(padded_runs.size, no_candidate, np.int32)
        candidates = np.empty_like(symbols)

        def add_candidates(
            indices: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            candidates[indices] = pieces = model.merged(left, right)
            priorities[indices] = (
                model.ranks[pieces] << POSITION_BITS | indices // num_runs
            )

        indices = np.flatnonzero(
            (padded_runs[:-1] != model.edge) & (padded_runs[1:] != model.edge)
        )
        add_candidates(indices, symbols[indices], symbols[indices + num_runs])
        while len(
            active := np.flatnonzero(
                (best := priorities.reshape(padded_runs.shape).min(axis=0))
                < no_candidate
            )
        ):
            positions = (best[active] & ((1 << POSITION_BITS) - 1)).astype(np.int64)
            indices = positions * num_runs + active
            priorities[indices] = no_candidate
            indices = indices[
                ~self.skips(position_keys[active] + positions, candidates[indices])
            ]
            pieces, prev_pieces = candidates[indices], symbols[indices - num_runs]
            right_idx = indices + model.lengths[symbols[indices]] * num_runs
            next_idx = indices + model.lengths[pieces] * num_runs
            priorities[right_idx], is_removed[right_idx] = no_candidate, True
            symbols[indices] = symbols[next_idx - num_runs] = pieces
            add_candidates(indices, pieces, symbols[next_idx])
            add_candidates(
                indices - model.lengths[prev_pieces] * num_runs, prev_pieces, pieces
            )
        return np.where(is_removed, -1, symbols).reshape(padded_runs.shape)

    def _merge_run(self, symbols: list[int], position_key: np.ndarray) -> list[int]:
        """Apply merges to a single run of any length using a heap. Merged-away symbols become -1."""
        model, heap = self.model, []
        prev_start = list(range(-1, len(symbols)))

        def add_candidate(start: int) -> None:
            middle = start + int(model.lengths[symbols[start]])
            if start >= 0 and middle < len(symbols):
                piece = model.merges.get(model.pair(symbols[start], symbols[middle]))
                if piece is not None:
                    pair = symbols[start], symbols[middle]
                    heapq.heappush(
                        heap, (int(model.ranks[piece]), start, middle, pair, piece)
                    )

        for start in range(len(symbols)):
            add_candidate(start)
        while heap:
            _, start, middle, pair, piece = heapq.heappop(heap)
            if (symbols[start], symbols[middle]) == pair and not self.skips(
                position_key + start, np.array([piece])
            )[0]:
                symbols[start], symbols[middle] = piece, -1
                prev_start[start + model.lengths[piece]] = start
                add_candidate(prev_start[start])
                add_candidate(start)
        return symbols


def encode(
    docs: DataFrame,
    model: SentencePieceBpeModel,
    rate: float = DROPOUT_RATE,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``ids`` and ``lossless`` (the text round-trips).

    Null or empty text produces no token ids. Rows with the same ``doc_id`` (including null) and text get the same
    token ids. Long texts are never truncated. Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 <= rate <= 1:
        raise ValueError("the dropout rate must be between 0 and 1")
    encoder = MergeDropout(model, rate)

    def encode_and_verify(chunk: pa.RecordBatch) -> list:
        ids = encoder.encode(chunk["text"], np.asarray(chunk["key"]))
        return [ids, pc.equal(model.decode(ids), chunk["text"].cast(pa.large_binary()))]

    keyed = docs.select(
        "doc_id", "text", xxhash64(lit(seed), col("doc_id").cast("long")).alias("key")
    )
    return map_texts(
        keyed, encode_and_verify, "ids array<int>, lossless boolean", ENCODE_CHUNK_BYTES
    ).drop("key")


def decode_ids(ids: Column, model: SentencePieceBpeModel) -> Column:
    """Decode a column of token ids to text. A null list becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return model.decode(batch).cast(pa.binary())

    return make_valid_utf8(decode(ids).cast("string"))
