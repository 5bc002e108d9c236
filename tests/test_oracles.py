"""Every corpus query with reference SQL, against DuckDB over the same tables."""

import contextlib
import io

import pytest

from charstats.plans import corpus_lines, raw_files, reference_sql, saved_runs, shared_text, stored_partials
from charstats.streaming import corpus as streaming_corpus

import compare

MODULES = [corpus_lines, raw_files, saved_runs, shared_text, stored_partials, streaming_corpus]


def query_function(name):
    for module in MODULES:
        f = getattr(module, name, None)
        if f is not None and getattr(f, "__module__", "") == module.__name__:
            return f
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_query_matches_reference_sql(spark, name, scale):
    tables = compare.data_dir(scale)
    with contextlib.redirect_stdout(io.StringIO()):
        rows = query_function(name)(spark, tables).collect()
    expected = compare.duckdb_rows(reference_sql.reference_sql(name), tables)
    assert compare.diff(rows, expected) == ""
