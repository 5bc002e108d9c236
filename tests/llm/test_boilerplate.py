import random
from collections import Counter

from pyspark.sql import functions as F

from charstats.llm.boilerplate import html_lines, without_boilerplate


def test_visible_lines(spark):
    html = "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><!-- a\n --><body><P>one <b>two</b><br>three\n four</p><ul><li> <a href='/x'>five</a></li></ul>"
    rows = spark.createDataFrame([(html,), ("",), (None,), ("plain",)], "html string").coalesce(1).select(html_lines("html")).collect()
    assert [r[0] for r in rows] == [["T", "one two", "three", "four", "five"], [], None, ["plain"]]


def test_drops_lines_by_their_share_of_a_host_s_pages(spark):
    r = random.Random(5)
    pages = [(i, r.choice(["big", "big", "mid", "small", None]), r.choices([f"l{n}" for n in range(12)], k=r.randrange(8))) for i in range(200)]
    pages += [(200, "two", ["a"]), (201, "two", ["a", "b"]), (202, "big", None), (203, "big", ["l1", "l1"])]
    totals, containing = Counter(p[1] for p in pages), Counter((p[1], line) for p in pages for line in set(p[2] or ()))
    keep = lambda host, line: containing[host, line] < 2 or containing[host, line] <= 0.3 * totals[host]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, host string, lines array<string>, site string")
    found = without_boilerplate(df)
    assert found.columns == [*df.columns, "n_dropped"]
    expected = {p[0]: None if p[2] is None else [line for line in p[2] if keep(p[1], line)] for p in pages}
    assert {f.page_id: f.lines for f in found.collect()} == expected
    assert found.agg(F.sum("n_dropped")).first()[0] == sum(len(p[2] or ()) - len(expected[p[0]] or ()) for p in pages) > 0
    assert without_boilerplate(df.limit(0)).count() == 0


def test_small_hosts_lose_what_their_pages_share(spark):
    pages = [(1, "two", ["menu", "a"]), (2, "two", ["menu", "b"]), (3, "one", ["menu", "c"])]
    pages += [(4, "four", ["menu", "d"]), (5, "four", ["menu", "e"]), (6, "four", ["f"]), (7, "four", ["g"])]
    found = without_boilerplate(spark.createDataFrame(pages, "page_id long, host string, lines array<string>"))
    assert {r.page_id: r.lines for r in found.collect()} == {1: ["a"], 2: ["b"], 3: ["menu", "c"], 4: ["d"], 5: ["e"], 6: ["f"], 7: ["g"]}
