"""Text cleaning helpers. Only spaces are trimmed, and functions are case-sensitive unless noted otherwise."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    trim,
    try_element_at,
    upper,
    when,
)

from pestle.functions.sql import literal


def clean_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert blank strings to null."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def normalize_upper(text: Column | str) -> Column:
    """Clean and uppercase text for case-insensitive comparison."""
    return upper(clean_text(text))


def match_key(*parts: Column | str) -> Column:
    """Join trimmed, uppercased parts with '|'. Null parts become empty strings to preserve their position."""
    return upper(concat_ws("|", *[coalesce(trim(part), lit("")) for part in parts]))


def full_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces and trim the result, treating nulls as empty strings."""
    return trim(concat_ws(" ", *[coalesce(part, lit("")) for part in parts]))


def map_codes(code: Column, mapping: Mapping[Any, Any], default: Any) -> Column:
    """Look up each code in the mapping, returning the default for unmapped or null codes."""
    lookup_map = expr(
        f"map({', '.join(literal(item) for pair in mapping.items() for item in pair)})"
    )
    return coalesce(try_element_at(lookup_map, code), lit(default))


def is_one_of(code: Column, *values: str) -> Column:
    """Check whether the code is in ``values``, returning false rather than null for a null code."""
    return coalesce(code.isin(*values), lit(False))
