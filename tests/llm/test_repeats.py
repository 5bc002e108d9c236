import random
from collections import Counter

import pytest

from charstats.llm.repeats import without_repeats


def brute_force(texts, threshold):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + threshold] for d in data for i in range(len(d) - threshold + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - threshold + 1):
            if seen[d[i : i + threshold]] > 1:
                gone[i : i + threshold] = b"\1" * threshold
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        rows.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return rows


def made_up_texts(seed):
    """Texts of few letters, so that repeats of every length and overlap occur, with copied and edited passages."""
    r = random.Random(seed)
    texts = ["".join(r.choices("ab cé", k=r.randrange(0, 300))) for _ in range(60)]
    for _ in range(40):
        source, target = r.choice(texts), r.randrange(len(texts))
        start = r.randrange(len(source) + 1)
        cut = r.randrange(len(texts[target]) + 1)
        texts[target] = texts[target][:cut] + source[start : start + r.randrange(120)] + texts[target][cut:]
    return texts + [None, "", "a" * 500, "a" * 90, "ab" * 200, texts[0], texts[0], texts[1][:-1]]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("threshold", [40, 61])
def test_removes_exactly_the_bytes_of_repeated_strings(spark, seed, threshold):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "id")
    rows = without_repeats(docs, threshold, doc_id="id").orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == brute_force(texts, threshold)


def test_rows_with_equal_or_missing_ids(spark):
    long = "the same words again and again in every row of it"
    docs = spark.createDataFrame([(1, long, "x"), (1, long, "y"), (None, long + " but", "z"), (None, "short", None)], "doc_id long, text string, spans string")
    rows = without_repeats(docs, 40).collect()
    assert sorted((r.n_bytes, bytes(r.kept)) for r in rows) == [(5, b"short"), (len(long), b""), (len(long), b""), (len(long) + 4, b" but")]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
