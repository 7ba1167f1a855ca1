"""Helpers for reading document text and passing it to vectorised Python functions in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pestle.llm.arrays import lengths_to_offsets, to_binary_array, unpack_string_array

CHUNK_BYTES = 2 * 1024 * 1024

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# ISO 639 code for an undetermined language.
UNDETERMINED = "und"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and malformed UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with null or duplicate ids by their text."""
    id_and_text = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), sanitized_text()
    )
    return unhex(sha2(id_and_text, 256)).alias("row_key")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``chunk_bytes`` of text, not counting their first row. Texts are never split."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            np.asarray(pc.binary_length(batch["text"])), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *split_points.tolist(), len(batch)])
        )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return one array per column of ``output_schema``."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield pa.record_batch(list(func(chunk)), schema=arrow_schema)
        # The Python worker is reused across tasks and would otherwise hold its peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.withColumn("text", sanitized_text()).mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``added_ddl`` columns computed by ``func``. Others pass through unless overwritten."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = df.drop("text", *added_schema.names).schema

    def append_columns(chunk: pa.RecordBatch) -> list:
        return [*(chunk[name] for name in passthrough_schema.names), *func(chunk)]

    return map_chunks(
        df,
        append_columns,
        StructType([*passthrough_schema, *added_schema]),
        chunk_bytes,
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return a flat array of words with A-Z lowercased, and per-text offsets. Whitespace is always a separator."""
    data, offsets = unpack_string_array(texts)
    normalized = data.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators)).lower()
    )
    tokens = pc.ascii_split_whitespace(
        to_binary_array(normalized, offsets).view(pa.large_string())
    )
    is_word = np.asarray(pc.binary_length(tokens.values)) > 0
    words = tokens.values if is_word.all() else tokens.values.filter(is_word)
    return words, lengths_to_offsets(is_word)[np.asarray(tokens.offsets)]
