import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from charstats.llm.components import connected_components
from charstats.llm.simhash import linked_fingerprints, near_duplicate_groups, one_per_group, simhash


def plain_simhash(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t ", "one", "Two\x0bwords", "Ünï code ÀB c d", "a b c a b c a b c", "A b  C\r\nd", "w " * 70_000 + "x"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) == plain_simhash(text)


def groups_of(values, linked):
    """Brute force: the smallest index that each index reaches."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("crowded", [2, 10_000])
@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_reach_what_all_pairs_reach(spark, radius, crowded):
    r = random.Random(radius)
    values = {0, 2**64 - 1, *(r.getrandbits(64) for _ in range(30))}
    for _ in range(300):
        value = r.choice(sorted(values))
        for _ in range(r.randrange(1, 4)):
            value ^= 1 << r.randrange(64)
        values.add(value)
    values = sorted(values)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(3)
    found = {r.node: r.component for r in connected_components(linked_fingerprints(df, radius=radius, crowded=crowded)).collect()}
    expected = groups_of(values, lambda a, b: (a ^ b).bit_count() <= radius)
    got = [found.get(v, v) for v in signed]
    assert [got.index(g) for g in got] == [expected.index(g) for g in expected]


def test_long_chain_is_one_component(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(5, 5), (900, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 200), 0), 901: 900} | {k: v for k, v in found.items() if k == v}


def test_rows_with_nulls_ties_and_clashing_columns(spark):
    rows = [(3, "the same text here", "x"), (1, "the same text here", "y"), (7, None, "z"), (5, " ", None), (None, "the same text here", "n"), (9, "quite another text", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = near_duplicate_groups(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in groups.collect()) == [(0, 1), (1, 1), (3, 1), (5, 5), (7, 5), (9, 9)]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where(F.col("doc_id").isNotNull()).collect()) == [1, 5, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    same, other = "the same text here", "quite another text"
    rows = [(1, same, "a"), (1, same, "b"), (2, same, "c"), (2, other, "d"), (3, "a third text", "e"), (3, "the fourth one", "f"), (None, same, "g"), (None, "no id here", "h"), (None, "no id here", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = one_per_group(docs).collect()
    expected = [(1, same), (2, other), (3, "a third text"), (3, "the fourth one"), (None, "no id here")]
    assert sorted((r.doc_id or 9, r.text) for r in kept) == sorted((i or 9, text) for i, text in expected)
    assert {tuple(r) for r in kept} <= set(rows)
