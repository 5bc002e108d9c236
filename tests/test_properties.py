"""Laws that hold for any input: checked on generated texts against plain Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from charstats import letter_counts, letter_frequency
from charstats.operators.histograms import ascii_histogram, fold_histogram

ALPHABET_POOL = "abcXYZ \t\n\r\x00éKİ\U0001f600_-1"
texts_strategy = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET_POOL, max_size=30)), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_counts(rows):
    c = Counter()
    for t in rows:
        for ch in t or "":
            if ch.isascii() and ch.isalpha():
                c[ch.lower()] += 1
    return dict(c)


@SETTINGS
@given(rows=texts_strategy)
def test_counts_match_python_and_add_to_total(texts, rows):
    freq = letter_frequency(texts(rows)).collect()
    expected = python_counts(rows)
    assert {r["letter"]: r["n"] for r in freq} == expected
    total = sum(expected.values())
    assert all(r["total"] == total for r in freq)
    if total:
        assert abs(sum(r["pct"] for r in freq) - 100.0) < 1e-9


@SETTINGS
@given(rows=texts_strategy)
def test_case_and_order_do_not_matter(texts, rows):
    base = {r["letter"]: r["n"] for r in letter_counts(texts(rows)).collect()}
    swap = str.maketrans("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
    swapped = [t.translate(swap) if t is not None else None for t in reversed(rows)]
    assert {r["letter"]: r["n"] for r in letter_counts(texts(swapped)).collect()} == base


@SETTINGS
@given(rows=texts_strategy)
def test_folded_ascii_histogram_equals_letter_counts(texts, rows):
    df = texts(rows)
    folded = {r["letter"]: r["n"] for r in fold_histogram(ascii_histogram(df)).collect()}
    assert folded == {r["letter"]: r["n"] for r in letter_counts(df).collect()}


@SETTINGS
@given(rows=texts_strategy)
def test_unicode_fold_only_adds_i_and_k(texts, rows):
    df = texts(rows)
    ascii_fold = {r["letter"]: r["n"] for r in letter_counts(df).collect()}
    unicode_fold = {r["letter"]: r["n"] for r in letter_counts(df, fold="unicode").collect()}
    for letter in set(ascii_fold) | set(unicode_fold):
        assert unicode_fold.get(letter, 0) >= ascii_fold.get(letter, 0)
        if letter not in "ik":
            assert unicode_fold.get(letter, 0) == ascii_fold.get(letter, 0)


@SETTINGS
@given(rows=texts_strategy, parts=st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_matter(texts, rows, parts):
    df = texts(rows)
    base = sorted(tuple(r) for r in letter_frequency(df, dense=True).collect())
    spread = sorted(tuple(r) for r in letter_frequency(df.repartition(parts), dense=True).collect())
    assert spread == base


@SETTINGS
@given(blobs=st.lists(st.one_of(st.none(), st.binary(max_size=40)), max_size=10))
def test_folded_byte_histogram_equals_letter_counts_of_latin1_text(spark, blobs):
    from pyspark.sql import functions as F

    from charstats.operators.histograms import byte_histogram

    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b in blobs], "content binary")
    folded = {r["letter"]: r["n"] for r in fold_histogram(byte_histogram(df)).collect()}
    latin1 = df.select(F.decode("content", "ISO-8859-1").alias("text"))
    assert folded == {r["letter"]: r["n"] for r in letter_counts(latin1).collect()}
    expected = Counter(chr(b).lower() for blob in blobs if blob for b in blob if 65 <= b <= 90 or 97 <= b <= 122)
    assert folded == dict(expected)
