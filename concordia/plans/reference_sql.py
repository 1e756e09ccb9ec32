"""DuckDB SQL that states what some jobs return, used to test the Spark plans.

Each ``sql/<job>.sql`` file reads the tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
