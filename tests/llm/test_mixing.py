from collections import Counter, defaultdict

from pyspark.sql import functions as F

from charstats.llm.mixing import leaf_budgets, mix


def plain_budgets(leaves, weights, budget, epochs, path=()):
    """Brute force: hand out what is left among the branches with room, until nothing or no room is left."""
    depth = len(path)
    below = defaultdict(int)
    for leaf, tokens in leaves.items():
        if leaf[:depth] == path:
            below[leaf[: depth + 1]] += tokens * epochs
    if list(below) == [path]:
        return {path: min(budget, below[path])}
    share, open_nodes = dict.fromkeys(below, 0.0), {n for n, room in below.items() if room}
    left = float(budget)
    while left > 1e-6 and open_nodes:
        total = sum(weights(n) for n in open_nodes)
        given = {n: min(left * weights(n) / total, below[n] - share[n]) for n in open_nodes}
        for n, x in given.items():
            share[n] += x
            left -= x
        open_nodes = {n for n in open_nodes if below[n] - share[n] > 1e-6}
    result = {}
    for n in below:
        result |= {n: share[n]} if depth + 1 == 2 else plain_budgets(leaves, weights, share[n], epochs, n)
    return result


def test_shortages_go_to_siblings_first(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 50, ("b", "y"): 60, ("c", "z"): 3000}
    language = {"x": 3.0, "y": 1.0, "z": 1.0}
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "top string, low string, tokens long")
    for share in (0.1, 0.4, 1.0, 1.7):
        got = {(r.top, r.low): r.budget for r in leaf_budgets(df, ["top", "low"], {"low": language}, share, 2).collect()}
        expected = plain_budgets(leaves, lambda n: language[n[1]] if len(n) == 2 else 1.0, int(share * sum(leaves.values())), 2)
        assert all(abs(got[k] - expected[k]) <= 3 for k in leaves), (got, expected)


def test_no_budget_is_lost_to_branches_of_weight_0(spark):
    leaves = {("a", "x"): 500, ("a", "y"): 5, ("b", "x"): 400, ("b", "y"): 100}
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "top string, low string, tokens long")
    got = {(r.top, r.low): r.budget for r in leaf_budgets(df, ["top", "low"], {"low": {"x": 0.0, "y": 1.0}}, 0.09, 4).collect()}
    # The budget of 90 tokens: ("a", "y") has room for 20, and what it leaves over goes to its aunt's branch.
    assert got == {("a", "y"): 20, ("b", "y"): 70}
    wanted = {k: v for k, v in leaves.items() if k[1] == "y"}
    for share in (0.02, 0.2, 0.4, 1.0):
        got = {(r.top, r.low): r.budget for r in leaf_budgets(df, ["top", "low"], {"low": {"x": 0.0, "y": 1.0}}, share, 4).collect()}
        expected = plain_budgets(wanted, lambda n: 1.0, int(share * sum(leaves.values())), 4)
        assert all(abs(got[k] - expected[k]) <= 2 for k in wanted), (got, expected)


def words(n):
    return " ".join(["w"] * n)


def test_mix_reads_whole_epochs_and_a_prefix(spark):
    rows = [(i, words(1 + i % 7), "big" if i % 3 else "small", "x") for i in range(900)] + [(900, None, "small", "x"), (901, " ", None, "x"), (902, "lone word", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    mixed = mix(docs, {"source": F.col("source")}, {}, budget_share=1.0, max_epochs=2)
    assert mixed.columns == ["doc_id", "text", "source", "epoch"]
    taken = Counter()
    for r in mixed.collect():
        taken[r.source, r.doc_id] += 1
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    total = sum(size.values())
    by_source = Counter()
    for (source, doc_id), n in taken.items():
        assert 1 <= n <= 2 and size[doc_id]
        by_source[source] += n * size[doc_id]
    # The branch without a source uses up its two epochs and leaves the rest to the others.
    assert by_source[None] == 4
    assert all(0 <= (total - 4) / 2 - by_source[s] < 8 for s in ("small", "big"))
    again = Counter((r.source, r.doc_id) for r in mix(docs.repartition(5), {"source": F.col("source")}, {}, max_epochs=2).collect())
    assert again == taken
    assert mix(docs, {"source": F.col("source")}, {}, seed=1, max_epochs=2).count() and mix(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_the_last_epoch_takes_the_documents_that_come_first(spark):
    """Documents walked one by one in the order of their hash."""
    rows = [(i, words(1 + i * 7 % 23), "abc"[i % 3]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = {i: len(text.split()) for i, text, _ in rows}
    weights = {"a": 5.0, "b": 1.0, "c": 2.0}
    taken = Counter(r.doc_id for r in mix(docs, {"source": F.col("source")}, {"source": weights}, budget_share=0.9, max_epochs=3, seed=4).collect())
    tokens = {s: sum(size[i] for i, _, source in rows if source == s) for s in "abc"}
    budgets = {r.top: r.budget for r in leaf_budgets(spark.createDataFrame(list(tokens.items()), "top string, tokens long"), ["top"], {"top": weights}, 0.9, 3).collect()}
    for source in "abc":
        epochs, rest = divmod(budgets[source], tokens[source])
        placed = docs.where(F.col("source") == source).select("doc_id", F.xxhash64(F.lit(4), F.lit(epochs).cast("long"), "doc_id").alias("place"))
        expected = Counter()
        for doc in sorted(placed.collect(), key=lambda d: d.place):
            rest -= size[doc.doc_id]
            expected[doc.doc_id] = epochs + (rest >= 0)
        assert {i: n for i, n in expected.items() if n} == {i: n for i, n in taken.items() if i % 3 == "abc".index(source)}
