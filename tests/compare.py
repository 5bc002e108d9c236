"""Helpers that run reference SQL in DuckDB and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "corpus_lines",
    "corpus_files",
    "corpus_blobs",
    "saved_counts",
    "letter_partials",
    "line_versions",
    "documents",
    "pages",
    "conversations",
]


def data_dir(name: str) -> str:
    """A folder of test tables below ``TEST_DATA_DIR`` (for example ``sf0.001`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("NaN",)
    if isinstance(v, dict):
        # Maps reach Python through a hash map, so key order is checked elsewhere.
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when the row multisets are equal; otherwise a short description."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only in spark: {only_a}; only in sql: {only_b}"
