"""Unknown member defaults, which replace missing or unmatched values so that joins do not drop rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BooleanType, DataType, IntegralType, StringType

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "N/A"


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with 'N/A'."""
    return coalesce(text, lit(UNKNOWN_TEXT))


def get_unknown_member_value(
    column: str, data_type: DataType, overrides: Mapping[str, Any] | None = None
) -> Any:
    """Return a column's default: -1 for keys, 0 for other integers, 'N/A' for text, false for booleans, else null."""
    if overrides and column in overrides:
        return overrides[column]
    if isinstance(data_type, StringType):
        return UNKNOWN_TEXT
    if isinstance(data_type, IntegralType):
        return UNKNOWN_KEY if column.endswith("_key") else 0
    return False if isinstance(data_type, BooleanType) else None
