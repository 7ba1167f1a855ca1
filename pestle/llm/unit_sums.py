"""Count text units, such as words or byte n-grams, across a corpus and sum per-unit values for each document.

A unit table grows with the corpus, so it is never broadcast in full. Tasks look up a bounded set of the most frequent
units locally. The rest are joined, with salting for units that are frequent but too long for the local lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, posexplode

from pestle.llm.arrays import to_list_array, row_sums
from pestle.llm.steps import (
    join_lookup,
    select_most_frequent,
    store,
    materialize_with_row_ids,
)
from pestle.llm.texts import map_chunks, map_texts
from pestle.operators.joins import union_by_name

MAX_FREQUENT_UNITS = 400_000
MAX_FREQUENT_UNIT_BYTES = 64

# Maps texts to a flat array of units and the per-text offsets into it.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class UnitValueTable:
    """A materialized ``table`` with each ``unit`` of a corpus, its ``occurrences`` and the value columns to sum."""

    split: Splitter
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return self.table.drop("unit", "occurrences").columns


def count_units(
    docs: DataFrame, is_training: Column, split: Splitter, unit_type: str
) -> DataFrame:
    """Count each ``unit`` in all texts (``occurrences``) and in the training texts only (``trained``)."""

    def count_chunk(chunk: pa.RecordBatch) -> list:
        units, offsets = split(chunk["text"])
        encoded = units.dictionary_encode()
        unit_ids = np.asarray(encoded.indices)
        train_mask = np.repeat(np.asarray(chunk["trains"]), np.diff(offsets))
        held_out_counts, train_counts = (
            np.bincount(
                2 * unit_ids + train_mask, minlength=2 * len(encoded.dictionary)
            )
            .reshape(-1, 2)
            .T
        )
        return [encoded.dictionary, held_out_counts + train_counts, train_counts]

    texts = docs.select("text", coalesce(is_training, lit(False)).alias("trains"))
    partial_counts = map_chunks(
        texts, count_chunk, f"unit {unit_type}, occurrences long, trained long"
    )
    return store(
        partial_counts.groupBy("unit").agg(
            *[F.sum(name).alias(name) for name in ("occurrences", "trained")]
        )
    )


def sum_unit_values_by_doc(
    docs: DataFrame,
    models: Sequence[UnitValueTable],
    max_frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Return each row's ``doc_id`` and every model's value columns summed over the text's units, in one pass."""
    lookups = [
        (model.split, _collect_frequent_units(model.table, max_frequent_units))
        for model in models
    ]

    def sum_frequent_units(chunk: pa.RecordBatch) -> list:
        columns = []
        for split, frequent_units in lookups:
            units, offsets = split(chunk["text"])
            lookup_indices = np.asarray(
                pc.index_in(units, frequent_units["unit"]).fill_null(
                    len(frequent_units)
                )
            )
            rare_indices = np.flatnonzero(lookup_indices == len(frequent_units))
            columns.append(
                to_list_array(
                    units.take(rare_indices), np.searchsorted(rare_indices, offsets)
                )
            )
            columns += [
                row_sums(np.append(values, 0).take(lookup_indices), offsets)
                for values in frequent_units.columns[1:]
            ]
        return columns

    schema_dfs = [
        model.table.select(array("unit").alias(f"rare_{i}"), *model.names)
        for i, model in enumerate(models)
    ]
    schema = ", ".join(
        f"{name} {dtype}"
        for schema_df in schema_dfs
        for name, dtype in schema_df.dtypes
    )
    partial_sums = materialize_with_row_ids(
        map_texts(docs.select("doc_id", "text"), sum_frequent_units, schema), "row"
    )
    value_cols = [name for model in models for name in model.names]
    parts = [partial_sums.select("row", "doc_id", *value_cols)]
    for i, model in enumerate(models):
        parts.append(_look_up_rare_units(partial_sums, f"rare_{i}", model))
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    return (
        union_by_name(parts)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
        .drop("row")
    )


def _look_up_rare_units(
    df: DataFrame, units_col: str, model: UnitValueTable
) -> DataFrame:
    """Explode ``units_col`` and return the ``row`` id and the model's values for each unit."""
    exploded = df.select("row", posexplode(units_col).alias("place", "unit"))
    return join_lookup(
        exploded, model.table, "unit", spread_by=["row", "place"]
    ).select("row", *model.names)


def _collect_frequent_units(table: DataFrame, max_units: int) -> pa.Table:
    short_units = table.where(
        octet_length(col("unit").cast("string")) <= MAX_FREQUENT_UNIT_BYTES
    )
    return (
        select_most_frequent(short_units, "occurrences", max_units)
        .drop("occurrences")
        .toArrow()
        .combine_chunks()
    )
