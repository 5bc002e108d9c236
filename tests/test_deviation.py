import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from charstats.operators import deviation
from charstats.operators.deviation import mix_deviation
from charstats.plans import corpus_lines

import compare


def test_deviation_from_the_overall_mix(spark):
    rows = [("x", "aaAb"), ("y", "b1"), ("y", "bcc"), ("none", "12"), ("null", None)]
    found = {r["file"]: (r["total"], r["deviation"]) for r in mix_deviation(spark.createDataFrame(rows, "file string, text string"), "text", "file").collect()}
    # Overall: a, b 3 of 8, c 2 of 8.
    assert found == {"x": (4, 37.5), "y": (4, 37.5)}
    one = mix_deviation(spark.createDataFrame([("x", "Some text")], "file string, text string"), "text", "file").collect()
    assert [tuple(r) for r in one] == [("x", 8, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_deviation_of_the_corpus_files(spark, scale):
    tables = compare.data_dir(scale)
    counts = defaultdict(Counter)
    for row in pq.read_table(f"{tables}/corpus_lines.parquet", columns=["file", "text"]).to_pylist():
        counts[row["file"]].update(c.lower() for c in re.findall("[A-Za-z]", row["text"] or ""))
    overall = sum(counts.values(), Counter())
    share = lambda c, letter: 100 * c[letter] / c.total()
    expected = {f: (c.total(), sum(abs(share(c, x) - share(overall, x)) for x in ascii_lowercase) / 2) for f, c in counts.items() if c}
    rows = corpus_lines.file_letter_mix_deviation(spark, tables).collect()
    assert {r["file"]: r["total"] for r in rows} == {f: total for f, (total, _) in expected.items()}
    assert all(r["deviation"] == pytest.approx(expected[r["file"]][1]) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_from_the_month_before(spark, scale):
    tables = compare.data_dir(scale)
    counts = defaultdict(Counter)
    for row in pq.read_table(f"{tables}/line_versions.parquet", columns=["file", "written", "text"]).to_pylist():
        counts[row["file"], row["written"].date().replace(day=1)].update(c.lower() for c in re.findall("[A-Za-z]", row["text"] or ""))
    months = sorted(key for key, c in counts.items() if c)
    share = lambda key, letter: 100 * counts[key][letter] / counts[key].total()
    expected = {}
    for before, now in zip(months, months[1:]):
        if before[0] == now[0]:
            apart = sum(abs(share(now, x) - share(before, x)) for x in ascii_lowercase) / 2
            expected[now] = (before[1], counts[now].total(), pytest.approx(apart))
    rows = corpus_lines.line_version_month_deviation(spark, tables).collect()
    assert {(r["file"], r["month"]): (r["previous"], r["total"], r["deviation"]) for r in rows} == expected and len(rows) == len(expected)


def plain_change_points(lines):
    """The best cut of each file, trying every line."""

    def information(c):
        return sum(n * math.log(n / c.total()) for n in c.values() if n)

    files = defaultdict(list)
    for file, offset, text in sorted(lines, key=lambda line: line[:2]):
        files[file].append((offset, Counter(c.lower() for c in re.findall("[A-Za-z]", text or ""))))
    found = {}
    for file, parts in files.items():
        whole, before, gains = sum((c for _, c in parts), Counter()), Counter(), []
        for offset, c in parts:
            after = whole - before
            gains.append((information(before) + information(after) - information(whole), offset, before, after))
            before = before + c
        best = max(gain for gain, *_ in gains)
        if whole and best > 13 * math.log(whole.total()):
            gain, offset, before, after = next(g for g in gains if g[0] >= best * (1 - 1e-9))
            apart = sum(abs(before[x] / before.total() - after[x] / after.total()) for x in ascii_lowercase) * 50
            found[file] = (offset, pytest.approx(gain), pytest.approx(apart))
    return found


def test_change_points_match_every_cut(spark, monkeypatch):
    r = random.Random(2)
    texts = ["the quick brown fox", "und der schnelle Fuchs", "zzz xx qq"]
    lines = []
    for file in range(12):
        first, second = r.sample(texts, 2)
        size = [1, 60, 300, 500][file % 4]
        parts = [first if i < size // 3 or file % 3 == 0 else second for i in range(size)]
        lines += [(str(file), 20 * i, r.choice([part, part, "", None, "12"])) for i, part in enumerate(parts)]
    expected = plain_change_points(lines)
    assert 3 < len(expected) < 12
    df = spark.createDataFrame(lines, "file string, offset long, text string").repartition(3)
    for segment in (deviation._SEGMENT_BYTES, 700):
        monkeypatch.setattr(deviation, "_SEGMENT_BYTES", segment)
        rows = deviation.change_points(df).collect()
        assert {x.file: (x.offset, x.gain, x.deviation) for x in rows} == expected and len(rows) == len(expected)
    assert deviation.change_points(df.limit(0)).count() == 0
