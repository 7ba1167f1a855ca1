"""Exact per-language counts of the words and phrases (n-grams) that meet a minimum count.

Phrases are counted one length per pass, with Apriori pruning: an n-gram can be frequent only if both of its
(n-1)-grams are, so the rest are dropped before the shuffle. The frequent (n-1)-grams are held in a bounded-size Bloom
filter, which has false positives but no false negatives. A saturated filter slows the job but never changes a count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from pestle.llm.arrays import (
    to_binary_array,
    offsets_to_row_indices,
    splitmix64,
    unpack_string_array,
)
from pestle.llm.steps import store
from pestle.llm.texts import WHITE_SPACE, map_chunks, split_words
from pestle.operators.joins import union_by_name

# Characters that end a clause. Phrases never span a delimiter.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
FILTER_BITS_PER_PHRASE = 32
MAX_SIEVE_WORDS = 1 << 21
# The empty phrase is counted once per word, so its count is the language's total word count.
EMPTY_PHRASE = ""

_DELIMITER_TABLE = bytes(byte in CLAUSE_DELIMITERS for byte in range(256))


def count_frequent_phrases(
    texts: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of up to ``max_words`` words that meet ``min_count``.

    ``texts`` must have ``text`` and a non-null ``lang``. A phrase's words are joined by single spaces, and
    ``EMPTY_PHRASE`` is counted too. Counts are pre-aggregated in each task so common phrases do not become hot keys.
    """
    levels, bloom = [], None
    for length in range(1, max_words + 1):
        counts = (
            _count_phrases_per_chunk(texts, length, bloom)
            .groupBy("lang", "phrase")
            .agg(F.sum("count").alias("count"))
        )
        levels.append(store(counts.where(col("count") >= min_count)))
        num_frequent = levels[-1].count() if length < max_words else 0
        if not num_frequent:
            break
        bloom = _BloomFilter.of(levels[-1], length, num_frequent)
    return union_by_name(levels)


class _EncodedWords:
    """Dictionary-encoded words of one language: ``numbers`` indexes ``spellings``, and ``pieces`` holds clause ids."""

    def __init__(self, lang: str, texts: pa.Array):
        data, text_offsets = unpack_string_array(texts)
        clause_ends = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_DELIMITER_TABLE), bool)
        )
        clauses = to_binary_array(
            data, np.sort(np.concatenate([text_offsets, clause_ends]))
        )
        words, offsets = split_words(clauses, WHITE_SPACE + CLAUSE_DELIMITERS)
        encoded = words.dictionary_encode()
        self.lang = lang
        self.spellings = encoded.dictionary
        self.numbers = np.asarray(encoded.indices)
        self.pieces = offsets_to_row_indices(offsets)

    @classmethod
    def by_language(cls, chunk: pa.RecordBatch) -> list[_EncodedWords]:
        langs = chunk["lang"].unique()
        return [
            cls(lang.as_py(), chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            for lang in langs
        ]

    def starts_phrase(self, length: int) -> np.ndarray:
        """Return whether each window of ``length`` words lies within a single clause."""
        end_clause_ids = self.pieces[length - 1 :]
        return self.pieces[: len(end_clause_ids)] == end_clause_ids

    def fingerprints(self, length: int) -> np.ndarray:
        """Hash each window of ``length`` words together with its language."""
        vocab = np.asarray(self.spellings.cast(pa.large_binary()))
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64).take(
            self.numbers
        )
        hashes = np.full(
            len(word_hashes[length - 1 :]),
            xxhash.xxh3_64_intdigest(self.lang.encode()),
            np.uint64,
        )
        for i, multiplier in enumerate(splitmix64(np.arange(length)) | np.uint64(1)):
            hashes += word_hashes[i : i + len(hashes)] * multiplier
        return hashes

    def count(self, starts: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct phrases that begin at the word positions in ``starts``, and their counts."""
        columns = {str(i): self.numbers[starts + i] for i in range(length)}
        groups = (
            pa.table(columns)
            .group_by(list(columns), use_threads=False)
            .aggregate([([], "count_all")])
        )
        words = [self.spellings.take(groups[name].combine_chunks()) for name in columns]
        return pc.binary_join_element_wise(
            *words, pa.scalar(" ", pa.large_string())
        ), np.asarray(groups["count_all"])


@dataclass(frozen=True)
class _BloomFilter:
    """Single-hash Bloom filter over a set of phrases, stored in at most ``MAX_SIEVE_WORDS`` 64-bit words."""

    words: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, length: int, phrase_count: int) -> _BloomFilter:
        size = min(
            1 << (phrase_count * FILTER_BITS_PER_PHRASE // 64).bit_length(),
            MAX_SIEVE_WORDS,
        )

        def compute_addresses(chunk: pa.RecordBatch) -> list:
            groups = _EncodedWords.by_language(chunk)
            hashes = np.concatenate(
                [
                    words.fingerprints(length)[words.starts_phrase(length)]
                    for words in groups
                ]
            )
            return [column.view(np.int64) for column in cls._address(hashes, size)]

        addresses = map_chunks(
            phrases.selectExpr("lang", "phrase AS text"),
            compute_addresses,
            "word long, bit long",
        )
        nonzero_words = (
            addresses.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
        )
        words = np.zeros(size, np.int64)
        words[np.asarray(nonzero_words["word"])] = np.asarray(nonzero_words["bits"])
        return cls(words.view(np.uint64))

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        word_idx, bit_mask = self._address(fingerprints, len(self.words))
        return self.words.take(word_idx.view(np.int64)) & bit_mask != 0

    @staticmethod
    def _address(fingerprints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return (fingerprints >> 24) & (size - 1), np.uint64(1) << (fingerprints >> 58)


def _count_phrases_per_chunk(
    texts: DataFrame, length: int, bloom: _BloomFilter | None
) -> DataFrame:
    """Count phrases of ``length`` words per chunk, keeping those whose two (n-1)-grams both pass the Bloom filter."""

    def count_words(words: _EncodedWords) -> tuple[pa.Array, np.ndarray]:
        phrases = pa.concat_arrays(
            [words.spellings, pa.array([EMPTY_PHRASE], pa.large_string())]
        )
        return phrases, np.append(np.bincount(words.numbers), len(words.numbers))

    def count_phrases(words: _EncodedWords) -> tuple[pa.Array, np.ndarray]:
        in_filter = bloom.passes(words.fingerprints(length - 1))
        return words.count(
            np.flatnonzero(
                in_filter[:-1] & in_filter[1:] & words.starts_phrase(length)
            ),
            length,
        )

    def count_chunk(chunk: pa.RecordBatch) -> list:
        groups = _EncodedWords.by_language(chunk)
        phrases, counts = zip(
            *map(count_phrases if bloom else count_words, groups), strict=True
        )
        lang_idx = np.repeat(np.arange(len(groups)), list(map(len, counts)))
        langs = pa.array([words.lang for words in groups]).take(lang_idx)
        return [
            langs,
            pa.concat_arrays(phrases).cast(pa.string()),
            np.concatenate(counts),
        ]

    return map_chunks(texts, count_chunk, "lang string, phrase string, count long")
