import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from charstats.llm.language import gram_counts, language_column, learn_profiles, nearest_language


def plain_grams(text):
    text = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    text = " " + " ".join(text.split()) + " "
    return Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1) if text[i : i + n].strip())


@pytest.mark.parametrize("text", ["a", "Ab, c!", "Ünïcode  ÀB 12 c'd", "x" * 50, "one two one two"])
def test_gram_counts_match_plain_python(text):
    grams, counts = gram_counts(text)
    decoded = {"".join(" " if c == 1 else chr(c) for c in ((int(g) >> s) & 0x1FFFFF for s in (0, 21, 42)) if c): int(n) for g, n in zip(grams, counts)}
    assert decoded == dict(plain_grams(text))


def test_slices_of_a_long_text_add_up():
    text = "the quick brown fox, jumps. " * 60_000
    grams, counts = gram_counts(text)
    plain = plain_grams(text)
    assert len(grams) == len(plain) and abs(int(counts.sum()) - sum(plain.values())) <= 12


def test_held_out_accuracy(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    profiles = learn_profiles(docs.where("doc_id % 4 != 2"))
    held = [r for r in pq.read_table(path).to_pylist() if r["doc_id"] % 4 == 2]
    right = sum(nearest_language(r["text"], profiles)[0] == r["lang"] for r in held)
    assert right >= 0.98 * len(held)


def test_texts_without_a_language(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "xx"), ("abc", None)], "text string, lang string")
    profiles = learn_profiles(known)
    assert profiles.languages == ["en", "fr"]
    texts = spark.createDataFrame([(t,) for t in (None, "", "12 !?", "the dog")], "text string")
    found = [r[0] for r in texts.coalesce(1).select(language_column("text", profiles)).collect()]
    assert [f.lang for f in found] == ["und", "und", "und", "en"] and all(0 <= f.score <= 1 for f in found)
    nothing = learn_profiles(known.limit(0))
    assert nearest_language("some text", nothing) == ("und", 0.0)


def test_copies_of_a_text_count_once(spark):
    different = [(f"{word} und {word}er", "de") for word in ("haus", "baum", "wald", "feld", "berg", "stein", "wind", "bild")]
    different += [("the cat and the dog", "en"), ("immer gleich", "de")]
    copied = spark.createDataFrame(different + [("immer gleich", "de")] * 3000, "text string, lang string")
    expected = learn_profiles(spark.createDataFrame(different, "text string, lang string"), sample=9)
    found = learn_profiles(copied, sample=9)
    assert found.languages == expected.languages == ["de", "en"]
    assert (found.grams == expected.grams).all() and (found.places == expected.places).all()


def test_distance_is_that_of_the_ranked_lists(spark):
    """Both lists ranked and compared n-gram by n-gram."""
    size = 20
    known = {"en": "the cat and the dog and the other cat", "fr": "le chat et le chien et les autres", "de": "der hund und die katze und der andere"}

    def ranked(text):
        number = lambda gram: sum((1 if c == " " else ord(c)) << 21 * i for i, c in enumerate(gram))
        return [gram for gram, _ in sorted(plain_grams(text).items(), key=lambda g: (-g[1], number(g[0])))][:size]

    profiles = learn_profiles(spark.createDataFrame([(t, lang) for lang, t in known.items()], "text string, lang string"), size=size)
    lists = {lang: ranked(text) for lang, text in known.items()}
    for text in ("the dog", "la katze et le dog", "un chat noir et un chien", "andere hunde", "zzz", "a cat, le chat, die katze"):
        own = ranked(text)
        apart = {lang: sum(abs(i - places.index(g)) if g in places else size for i, g in enumerate(own)) for lang, places in lists.items()}
        best = min(sorted(apart), key=apart.get)
        assert nearest_language(text, profiles) == (best, pytest.approx(1 - apart[best] / (size * len(own))))
