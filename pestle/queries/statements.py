"""DuckDB SQL reference implementations of the queries, for tests and for readers who prefer SQL."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
SHARED_DEFINITIONS = SQL_FOLDER / "_shared_definitions.sql"


def read_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Read each ``<query>.sql`` in a folder as a standalone statement over the source tables, keyed by query name."""
    shared_sql = SHARED_DEFINITIONS.read_text(encoding="utf-8")
    query_paths = sorted(
        path for path in folder.glob("*.sql") if path != SHARED_DEFINITIONS
    )
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in query_paths
    }
