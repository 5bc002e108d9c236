import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from charstats.llm.urls import ListedRule, address_parts, judged, mined_rules

RULES = [ListedRule("allow", "org", "/"), ListedRule("block", "example.org", "/es/"), ListedRule("block", "com", "/de/")]


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://A.Example.ORG/es/1?x=/de/", "a.example.org", "/es/1", "example.org/es/"),
        ("https://example.org/esx", "example.org", "/esx", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://x.org", "x.org", "", None),
        ("http://x.com/de/?y", "x.com", "/de/", "com/de/"),
        ("a?b=http://\u00c4B.com#/de/", "\u00c4b.com", "", None),
        ("com/de/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_listed_rules(spark, url, host, path, rule):
    row = judged(spark.createDataFrame([(1, url, "old")], "page_id long, url string, verdict string"), RULES).collect()
    assert [(r.page_id, r.url, r.host, r.path, r.rule) for r in row] == [(1, url, host, path, rule)]


def test_mined_rules_judge_what_the_list_leaves_open(spark):
    """Made-up addresses: pills are always blocked where the list has a say, news never."""
    urls = [f"http://cheap-pills.s{i % 7}.com/de/{i}" for i in range(60)] + [f"http://news.s{i % 7}.org/en/{i}" for i in range(60)]
    new = ["http://cheap-pills.net/en/5", "http://news.net/xx/9", "http://other.net/", None]
    pages = spark.createDataFrame([(u,) for u in urls + new], "url string")
    found = {r.url: r.verdict for r in judged(pages, RULES, default="allow").collect()}
    assert [found[u] for u in new] == ["block", "allow", "allow", "allow"]


def test_support_and_confidence_are_exact(spark):
    rows = [("http://a.b/x/", "block")] * 9 + [("http://a.c/x/", "allow")] + [("http://d.e/y/", "allow")] * 10
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    labelled = labelled.select(address_parts(F.regexp_extract("url", "//([^/]*)", 1), F.regexp_extract("url", "//[^/]*(.*)", 1)).alias("parts"), "verdict")
    rules = {(frozenset(r.parts), r.verdict): r.confidence for r in mined_rules(labelled, support=0.1, confidence=0.9).collect()}
    assert rules[frozenset(["word:a", "folder:x"]), "block"] == 0.9 and rules[frozenset(["word:b"]), "block"] == 1.0
    assert all("word:c" not in parts for parts, _ in rules)


def test_mined_verdicts_match_every_combination_of_parts(spark):
    """All combinations of parts counted one by one, on made-up addresses."""
    r = random.Random(7)
    hosts, folders = ["a-b", "b-c", "c", "a-d"], ["x", "y", "z"]
    urls = [f"http://{r.choice(hosts)}.{r.choice(['com', 'org', 'net'])}/{r.choice(['de', 'es', 'en'])}/{r.choice(folders)}/{i}" for i in range(300)]
    rows = [(r["url"], r["rule"], r["verdict"], frozenset(r["parts"])) for r in judged(spark.createDataFrame([(u,) for u in urls], "url string"), RULES, support=0.05, confidence=0.8).withColumn("parts", address_parts("host", "path")).collect()]
    known = [(parts, verdict) for _, rule, verdict, parts in rows if rule]
    together, alone = Counter(), Counter()
    for parts, verdict in known:
        for size in range(1, len(parts) + 1):
            for some in map(frozenset, combinations(sorted(parts), size)):
                together[some, verdict] += 1
                alone[some] += 1
    mined = [(n / alone[some], len(some), verdict, some) for (some, verdict), n in together.items() if n >= 0.05 * len(known) and n >= 0.8 * alone[some]]
    decided = 0
    for _, rule, verdict, parts in rows:
        if not rule:
            fitting = [rule[:3] for rule in mined if rule[3] <= parts]
            assert verdict == (max(fitting)[2] if fitting else "allow")
            decided += bool(fitting)
    assert decided > 20
