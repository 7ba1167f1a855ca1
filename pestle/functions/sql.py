"""Quoting helpers for the few operators that generate SQL strings.

Building one expression per column of a wide table takes dozens of JVM calls with the Column API, but only one as SQL.
"""

from __future__ import annotations

from datetime import date, datetime

# Escape '$' because Spark applies variable substitution to '${...}' even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | bool | date | None) -> str:
    """Render a SQL literal. Datetimes use TIMESTAMP_NTZ, so session and system time zones do not affect them."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return str(value)
