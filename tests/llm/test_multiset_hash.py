import hashlib
import math
import random

import numpy as np

from charstats.llm.multiset_hash import EXACT, SIGNS, WIDTH, _units, combined, fingerprint, fingerprint_column, likeness, likeness_column, without


def made_up_paragraphs(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh ", k=r.randrange(20, 120))).strip() + "x." for _ in range(n)]


def test_order_does_not_matter_and_paragraphs_add_up():
    parts = made_up_paragraphs(1, 40)
    whole = fingerprint("\n".join(parts))
    assert (whole == fingerprint("  \n\n".join(reversed(parts)))).all()
    assert (whole == combined(fingerprint("\n".join(parts[:13])), fingerprint(" ".join(parts[13:])))).all()
    assert (without(whole, fingerprint(parts[7])) == fingerprint("\n".join(parts[:7] + parts[8:]))).all()
    assert (whole != fingerprint("\n".join(parts + parts[:1]))).any()


def test_repeats_never_cancel_out():
    """Powers of two would, if entries were multiples of small numbers."""
    prints = [fingerprint("word. " * n).tobytes() for n in (0, 1, 32_768, 65_536, 131_072)]
    assert len(set(prints)) == len(prints)


def test_equals_the_sum_of_the_paragraphs_one_by_one():
    parts = made_up_paragraphs(9, 30)
    parts += parts[:4]
    exact, signs = [0] * EXACT, [0] * SIGNS
    for unit in (u.strip() for part in parts for u in _units(part)):
        digest = hashlib.blake2b(unit.encode(), digest_size=64).digest()
        for i in range(EXACT):
            exact[i] += int.from_bytes(digest[32 + 8 * i : 40 + 8 * i], "little")
        for i in range(SIGNS):
            signs[i] += math.isqrt(len(unit)) * (1 if digest[i // 8] >> 7 - i % 8 & 1 else -1)
    found = fingerprint("\n".join(parts)).tolist()
    assert [x % 2**64 for x in found] == [x % 2**64 for x in exact + signs]


def test_likeness_follows_the_shared_share_of_text():
    for shared in (0, 10, 25, 40, 50):
        a, b = made_up_paragraphs(2, 50), made_up_paragraphs(3, 50)
        b[:shared] = a[:shared]
        expected = sum(map(len, a[:shared])) * 2 / sum(map(len, a + b))
        assert abs(float(likeness(fingerprint("\n".join(a)), fingerprint("\n".join(b)))) - expected) < 0.2
    assert likeness(fingerprint("same"), fingerprint("same")) == 1


def test_texts_without_sentences_are_alike_by_what_they_share():
    r = random.Random(4)
    for alphabet in ("abcdefgh ", "abcdefgh"):
        a, b = ("".join(r.choices(alphabet, k=6000)) for _ in range(2))
        assert 0.3 < likeness(fingerprint(a), fingerprint(a[:3000] + b[:3000])) < 0.7
        assert likeness(fingerprint(a), fingerprint("new words " + a)) > 0.9
        assert likeness(fingerprint(a), fingerprint(b)) < 0.2
    assert likeness(fingerprint("a" * 30_000), fingerprint("a" * 20_000)) > 0.5


def test_columns_with_null_blank_and_long_texts(spark):
    rows = [(None, ""), ("", " \n "), ("a b. c", "c a b."), ("word. " * 20_000, "word. " * 19_999), ("x", None)]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    found = df.select(fingerprint_column("a").alias("fa"), fingerprint_column("b").alias("fb")).select("fa", "fb", likeness_column("fa", "fb").alias("near")).collect()
    assert all(len(r.fa) == 8 * WIDTH for r in found)
    assert [r.near for r in found[:2]] == [1, 1] and found[3].near > 0.99 and found[4].near == 0
    assert not np.frombuffer(found[0].fa, "<i8").any()
    assert df.limit(0).select(fingerprint_column("a")).count() == 0
