"""Reference SQL for the corpus queries, for checking them against another engine.

Each query with a plain SQL statement of what it returns has a ``.sql`` file
of the same name in the ``sql`` folder beside this module. The statements are
written for DuckDB, over views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL statement for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
