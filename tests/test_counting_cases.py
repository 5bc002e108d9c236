"""Small counting cases: each row of the table is a list of input texts and the expected counts."""

import math

import pytest

from charstats import letter_counts, letter_frequency, letter_total
from charstats.functions import ALPHABET

CASES = {
    "hello": (["Hello, World!"], {"d": 1, "e": 1, "h": 1, "l": 3, "o": 2, "r": 1, "w": 1}),
    "mixed_case": (["AAab"], {"a": 3, "b": 1}),
    "non_ascii": (["\xc9a \xf1 \xdf K İ \U0001f600"], {"a": 1}),
    "range_edges": (["@AZ[\x60az{"], {"a": 2, "z": 2}),
    "no_letters": (["123 #!"], {}),
    "no_rows": ([], {}),
    "null_and_blank": ([None, "", "b"], {"b": 1}),
    "rounding_tie": (["a" + "b" * 31], {"a": 1, "b": 31}),
    "thirds": (["abb"], {"a": 1, "b": 2}),
}


def counts_of(df):
    return {r["letter"]: r["n"] for r in df.collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_sparse_counts(texts, case):
    rows, expected = CASES[case]
    assert counts_of(letter_counts(texts(rows))) == expected


@pytest.mark.parametrize("case", sorted(CASES))
def test_dense_counts_have_26_rows(texts, case):
    rows, expected = CASES[case]
    got = counts_of(letter_counts(texts(rows), dense=True))
    assert got == {c: expected.get(c, 0) for c in ALPHABET}


@pytest.mark.parametrize("case", sorted(CASES))
def test_total_is_sum_of_counts(texts, case):
    rows, expected = CASES[case]
    assert letter_total(texts(rows)).collect()[0]["total"] == sum(expected.values())


def test_mixed_case_shares(texts):
    got = {r["letter"]: r["pct"] for r in letter_frequency(texts(["AAab"])).collect()}
    assert got == {"a": 75.0, "b": 25.0}


def test_thirds_share_is_n_over_total_times_100(texts):
    got = {r["letter"]: r["pct"] for r in letter_frequency(texts(["abb"])).collect()}
    assert got["a"] == (1 / 3) * 100 == 33.33333333333333


def test_unicode_fold_counts_kelvin_and_dotted_i(texts):
    rows, _ = CASES["non_ascii"]
    got = counts_of(letter_counts(texts(rows), fold="unicode"))
    assert got == {"a": 1, "i": 1, "k": 1}


@pytest.mark.parametrize("on_empty, check", [("zero", lambda v: v == 0.0), ("nan", math.isnan), ("null", lambda v: v is None)])
def test_empty_input_dense_shares(texts, on_empty, check):
    rows = letter_frequency(texts(["123 #!"]), dense=True, on_empty=on_empty).collect()
    assert len(rows) == 26
    assert all(r["n"] == 0 and r["total"] == 0 and check(r["pct"]) for r in rows)


def test_no_rows_gives_no_sparse_rows_but_26_dense(texts):
    assert letter_frequency(texts([])).count() == 0
    assert letter_frequency(texts([]), dense=True).count() == 26


def test_grouped_dense_keeps_letter_free_and_null_groups(spark):
    df = spark.createDataFrame([("x", "ab"), ("y", "12"), (None, "c"), ("z", None)], "g string, text string")
    rows = letter_frequency(df, by=["g"], dense=True).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["g"], {})[r["letter"]] = (r["n"], r["total"], r["pct"])
    assert set(groups) == {"x", "y", None, "z"}
    assert all(len(v) == 26 for v in groups.values())
    assert groups["x"]["a"] == (1, 2, 50.0)
    assert groups[None]["c"] == (1, 1, 100.0)
    assert groups["y"]["a"] == (0, 0, 0.0)


def test_long_values_are_counted_whole(texts):
    long_line = ("ab" * 100_000) + "Z"
    got = counts_of(letter_counts(texts([long_line])))
    assert got == {"a": 100_000, "b": 100_000, "z": 1}
    assert letter_total(texts([long_line])).collect()[0]["total"] == 200_001


def test_piece_boundaries_do_not_split_astral_characters(texts):
    from charstats.operators.chars import PIECE, explode_chars

    text = "a" * (PIECE - 1) + "\U0001f600" + "b"
    chars = [r["ch"] for r in explode_chars(texts([text])).collect()]
    assert len(chars) == PIECE + 1
    assert "\U0001f600" in chars


def test_month_is_the_utc_month_whatever_the_session_time_zone(spark):
    import datetime as dt

    from charstats.functions import month_start_utc

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql(
            "SELECT TIMESTAMP '2026-03-01 00:30:00 UTC' AS t UNION ALL SELECT TIMESTAMP '2025-12-31 23:59:59 UTC'"
        )
        months = sorted(r["m"] for r in df.select(month_start_utc("t").alias("m")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert months == [dt.date(2025, 12, 1), dt.date(2026, 3, 1)]
