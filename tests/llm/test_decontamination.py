import random
import re
from collections import Counter

from charstats.llm.decontamination import leaked_items, without_leaks


def grams(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def plain_matches(docs, items, least=0.8):
    found = set()
    for doc_id, text in docs:
        all_grams = grams(text)
        for item_id, item in items:
            wanted = grams(item)
            for i in range(len(all_grams)) if wanted else ():
                window = all_grams[i : i + len(wanted)]
                shared = sum((Counter(window) & Counter(wanted)).values())
                if shared >= least * (len(window) + len(wanted) - shared):
                    found.add((doc_id, item_id))
    return found


def test_finds_what_all_windows_find(spark):
    """Made-up items, copied whole, with words changed, or in part."""
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(r.choices(vocabulary, k=r.randrange(5, 60)))) for i in range(25)] + [(25, "too short"), (26, None), (27, "")]
    docs = []
    for i in range(150):
        words = r.choices(vocabulary, k=r.randrange(0, 120))
        if i % 3:
            copied = (r.choice(items[:25])[1]).split()
            for _ in range(r.choice([0, 0, 1, 2])):
                copied[r.randrange(len(copied))] = "changed"
            at = r.randrange(len(words) + 1)
            words[at:at] = copied[: r.randrange(len(copied) * 7 // 8, len(copied) + 1)]
        docs.append((i, ", ".join(words).title()))
    docs += [(500, None), (501, ""), (None, "No Item: " + items[0][1].upper())]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_matches(docs, items)
    assert len(expected) > 30
    assert {(m.doc_id, m.item_id) for m in leaked_items(df, bench).collect()} == expected
    kept = without_leaks(df, bench)
    assert kept.columns == df.columns
    assert {k.doc_id for k in kept.collect()} == {d[0] for d in docs} - {d for d, _ in expected}
    assert leaked_items(df.limit(0), bench).count() == 0 and without_leaks(df, bench.limit(0)).count() == len(docs)


def test_finds_items_whose_parts_are_in_another_order(spark):
    """Made-up items with their halves swapped or their sentences shuffled."""
    r = random.Random(11)
    items, docs = [], []
    for i in range(12):
        words = [f"w{r.randrange(500)}" for _ in range(r.choice([60, 100, 200]))]
        items.append((i, " ".join(words)))
        size = r.choice([len(words) // 2, len(words) // 3, 20])
        parts = [words[at : at + size] for at in range(0, len(words), size)]
        r.shuffle(parts)
        docs.append((i, " ".join(["before"] * r.randrange(40) + sum(parts, []) + ["after"] * r.randrange(40))))
    # A very long document with an item near its end, and one that repeats an item's shingle many times.
    docs += [(50, "and so on " * 60_000 + items[0][1] + " the end"), (51, " ".join(items[1][1].split()[:5] * 3000))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(m.doc_id, m.item_id) for m in leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert found == plain_matches(docs[:12], items) | {(50, 0)} and len(found) > 6
