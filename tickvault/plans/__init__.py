"""Jobs and reports: each function takes a session and the folder holding
the raw tables, and returns a lazy DataFrame (or runs a load and returns what
it wrote).

Some reports also ship a plain-SQL statement of what they return, in
``sql/<report>.sql``, written for DuckDB over the raw tables registered under
their names.  The tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the reports that have a SQL statement of their result."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL statement of report ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
