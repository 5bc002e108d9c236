"""Counting the bytes of Arrow batches gives the same counts as counting characters in Spark."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from charstats import letter_counts
from charstats.operators import kernels
from charstats.operators.histograms import ascii_histogram, byte_histogram, utf8_byte_histogram

POOL = "abcXYZ \t\r\x00éKİ\U0001f600ÿ_-1"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_dict(df, key, value="n"):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.text(alphabet=POOL, max_size=25))), max_size=15))
def test_arrow_letter_counts_equal_builtin(spark, rows):
    df = spark.createDataFrame(rows, "g string, text string")
    for dense in (False, True):
        for by in ([], ["g"]):
            a = as_dict(letter_counts(df, by=by, dense=dense, method="arrow"), [*by, "letter"])
            b = as_dict(letter_counts(df, by=by, dense=dense, method="builtin"), [*by, "letter"])
            assert a == b


def test_arrow_histograms_equal_builtin(spark):
    blobs = [("p1", bytearray(range(256))), ("p2", bytearray(b"")), ("p3", bytearray(b"\xff\xff\x00AaZz" * 1000)), ("p4", None)]
    df = spark.createDataFrame(blobs, "path string, content binary")
    for by in ([], ["path"]):
        assert as_dict(byte_histogram(df, by=by, method="arrow"), [*by, "byte"]) == as_dict(byte_histogram(df, by=by, method="builtin"), [*by, "byte"])
    texts = spark.createDataFrame([("héllo \U0001f600",), (None,), ("",), ("\x00\t\x7f~",)], "text string")
    assert as_dict(utf8_byte_histogram(texts, method="arrow"), ["byte"]) == as_dict(utf8_byte_histogram(texts, method="builtin"), ["byte"])
    assert as_dict(ascii_histogram(texts, method="arrow"), ["ch"]) == as_dict(ascii_histogram(texts, method="builtin"), ["ch"])


def test_unicode_fold_and_group_keys_of_any_type(spark):
    rows = [(2**53 + 1, "K\u212a\u0130i\u00e9"), (None, "zz"), (2**53, ""), (2**53, None), (None, "Z1")]
    df = spark.createDataFrame(rows, "g bigint, text string")
    for fold in ("ascii", "unicode"):
        for dense in (False, True):
            a, b = (as_dict(letter_counts(df, by=["g"], fold=fold, dense=dense, method=m), ["g", "letter"]) for m in ("arrow", "builtin"))
            assert a == b
    assert as_dict(letter_counts(df, fold="unicode"), ["letter"]) == {("k",): 2, ("i",): 2, ("z",): 3}


def test_values_longer_than_a_slice(spark):
    df = spark.createDataFrame([("x", "ab" * 3_000_000), ("y", "b"), ("x", "c" * 5_000_000)], "g string, text string")
    assert as_dict(letter_counts(df, by=["g"]), ["g", "letter"]) == {("x", "a"): 3_000_000, ("x", "b"): 3_000_000, ("x", "c"): 5_000_000, ("y", "b"): 1}


def test_pairs_and_wide_characters_across_slices_and_rows(spark, monkeypatch):
    r = random.Random(6)
    rows = [(i % 3, "".join(r.choice("aBz1 é\u212a語🙂") for _ in range(r.choice([0, 1, 2, 50])))) for i in range(200)] + [(0, None), (1, "aaa")]
    df = spark.createDataFrame(rows, "g int, text string").coalesce(1)
    pairs = Counter((g, t[i : i + 2].lower()) for g, t in rows for i in range(len(t or "") - 1) if re.fullmatch("[A-Za-z]{2}", t[i : i + 2]))
    wide = Counter((g, ord(c)) for g, t in rows for c in t or "" if ord(c) > 127)
    batches = [pa.RecordBatch.from_pydict({"g": [g for g, _ in rows], "v": [t for _, t in rows]})]
    monkeypatch.setattr(kernels, "_SLICE", 7)
    data, ends = kernels._bytes_of(batches[0]["v"])
    groups = np.array([g for g, _ in rows])
    counts = kernels._pair_counts(data, ends, groups, 3)
    assert {(int(g), chr(97 + p // 26) + chr(97 + p % 26)): counts[g, p] for g, p in zip(*np.nonzero(counts))} == pairs
    found = Counter()
    for owners, codes, n in kernels._wide_characters(data, ends, groups):
        found.update({(int(g), int(c)): int(k) for g, c, k in zip(owners, codes, n)})
    assert found == wide
    monkeypatch.undo()
    assert {(x.g, x.pair): x.n for x in kernels.letter_pair_counts(df, "text", ["g"]).collect()} == pairs
    assert {(x.g, x.code): x.n for x in kernels.wide_character_counts(df, "text", ["g"]).collect()} == wide
