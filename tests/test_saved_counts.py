"""Parsing saved key<TAB>count lines and shares over a run's saved total."""

import math
import re

import pytest

from charstats.operators.saved_counts import (
    malformed_count_lines,
    parse_count_lines,
    stored_total_shares,
    well_formed_counts,
)

LINES = [
    ("a\t12", ("a", 12)),
    ("a\t12\r", ("a", 12)),
    ("a\t12\r\r", None),
    ("a\t+7", ("a", 7)),
    ("a\t-7", ("a", -7)),
    ("a\t007", ("a", 7)),
    ("a\t12\textra", ("a", 12)),
    (" a\t5", (" a", 5)),
    ("a\t9223372036854775807", ("a", 9223372036854775807)),
    ("a\t-9223372036854775808", ("a", -9223372036854775808)),
    ("a\t9223372036854775808", None),
    ("a\t12.0", None),
    ("a 12", None),
    ("a\t", None),
    ("a\t 12", None),
    ("a\t12 ", None),
    ("", None),
    ("key\tn", None),
    ("a\t١٢", None),
    ("\t3", ("", 3)),
]


@pytest.mark.parametrize("line, expected", LINES)
def test_line_parsing(spark, line, expected):
    df = spark.createDataFrame([("p", line)], "path string, line string")
    row = parse_count_lines(df).collect()[0]
    if expected is None:
        assert not row["well_formed"] and row["key"] is None and row["n"] is None
    else:
        assert row["well_formed"] and (row["key"], row["n"]) == expected


def test_well_formed_and_malformed_account_for_every_line(spark):
    rows = [("p", line) for line, _ in LINES] * 2
    df = spark.createDataFrame(rows, "path string, line string")
    good = well_formed_counts(df).count()
    bad = malformed_count_lines(df).collect()
    assert good + len(bad) == len(rows)
    assert {r["line"] for r in bad} == {line for line, e in LINES if e is None}


def test_stored_total_shares_and_failed_runs(spark):
    rows = [
        ("/r/ok/out_temp/part-r-00000", "0\t10"),
        ("/r/ok/counts/part-r-00000", "a\t3"),
        ("/r/ok/counts/part-r-00001", "b\t2"),
        ("/r/ok/counts/part-r-00001", "b\t2"),
        ("/r/bad/out_temp/part-r-00000", "0\t10"),
        ("/r/bad/counts/part-r-00000", "a\t3"),
        ("/r/bad/counts/part-r-00000", "b 2"),
        ("/r/nototal/counts/part-r-00000", "a\t3"),
        ("/r/zero/out_temp/part-r-00000", "0\t0"),
        ("/r/zero/counts/part-r-00000", "a\t0"),
    ]
    df = spark.createDataFrame(rows, "path string, line string")
    shares, failed = stored_total_shares(df)
    got = {(r["run"], r["letter"]): (r["n"], r["total"], r["pct"]) for r in shares.collect()}
    assert got[("/r/ok", "a")] == (3, 10, 30.0)
    assert got[("/r/ok", "b")] == (4, 10, 40.0)
    assert got[("/r/zero", "a")][2] is None
    assert {r for r, _ in got} == {"/r/ok", "/r/zero"}
    assert {r["run"]: r["reason"] for r in failed.collect()} == {"/r/bad": "malformed line", "/r/nototal": "no total file"}
    assert not any(isinstance(v[2], float) and math.isnan(v[2]) for v in got.values())


def python_parse(line):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split("\t")
    if len(fields) < 2 or not re.fullmatch(r"[+-]?[0-9]+", fields[1], flags=re.ASCII):
        return None
    value = int(fields[1])
    if not -(2**63) <= value < 2**63:
        return None
    return fields[0], value


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_side_outputs_over_saved_runs_match_python(spark, workdir, scale):
    import os

    import pyarrow.parquet as pq

    import compare
    from charstats.plans.saved_runs import parse_saved_counts, stored_total_shares_of
    from charstats.plans.tables import table_path
    from charstats.sources import read_table

    tables = compare.data_dir(scale)
    rows = pq.read_table(table_path(tables, "saved_counts")).to_pylist()
    saved = read_table(spark, table_path(tables, "saved_counts"), ["path", "line"])

    quarantine = os.path.join(workdir, "quarantine")
    good = parse_saved_counts(saved, quarantine).collect()
    assert sorted((r["path"], r["key"], r["n"]) for r in good) == sorted(
        (r["path"], *python_parse(r["line"])) for r in rows if python_parse(r["line"]) is not None
    )
    bad = spark.read.parquet(quarantine).collect()
    assert sorted((r["path"], r["line"]) for r in bad) == sorted((r["path"], r["line"]) for r in rows if python_parse(r["line"]) is None)

    runs = {}
    for r in rows:
        m = re.match(r"^(.*)/(out_temp|counts)/[^/]+$", r["path"])
        run = runs.setdefault(m.group(1), {"bad": False, "total_file": False})
        run["bad"] |= python_parse(r["line"]) is None
        run["total_file"] |= r["path"].endswith("/out_temp/part-r-00000")
    failed_path = os.path.join(workdir, "failed")
    shares = stored_total_shares_of(saved, failed_path)
    failed = {r["run"] for r in spark.read.parquet(failed_path).collect()}
    assert failed == {k for k, v in runs.items() if v["bad"] or not v["total_file"]}
    assert {r["run"] for r in shares.collect()} <= {k for k in runs if k not in failed}


def test_a_sum_beyond_64_bits_fails_only_its_run(spark):
    most = 2**63 - 1
    rows = [
        ("/r/a/out_temp/part-r-00000", f"0\t{most}"),
        ("/r/a/out_temp/part-r-00000", f"0\t{most}"),
        ("/r/a/counts/part-r-00000", "a\t1"),
        ("/r/b/out_temp/part-r-00000", "0\t4"),
        ("/r/b/counts/part-r-00000", "a\t1"),
    ]
    shares, failed = stored_total_shares(spark.createDataFrame(rows, "path string, line string"))
    assert [(r["run"], r["pct"]) for r in shares.collect()] == [("/r/b", 25.0)]
    assert [tuple(r) for r in failed.collect()] == [("/r/a", "sum beyond 64 bits")]
