"""Schema validation that guards writes against schema drift."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the target table's."""

    def __init__(self, missing: Iterable[str], extra: Iterable[str]):
        self.missing = sorted(missing)
        self.extra = sorted(extra)
        super().__init__(
            f"columns differ from the table's: missing {self.missing}, extra {self.extra}"
        )


def validate_columns(actual: Iterable[str], expected: Iterable[str]) -> None:
    """Raise :class:`SchemaMismatchError` if the actual and expected column names differ, ignoring order."""
    actual, expected = set(actual), set(expected)
    if actual != expected:
        raise SchemaMismatchError(missing=expected - actual, extra=actual - expected)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Unlike ``DataFrame.to``, this never drops or adds a column."""
    validate_columns(df.columns, schema.names)
    return df.to(schema.toNullable())
