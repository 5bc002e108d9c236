"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo 2^64. The order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its
vector, without reading the rest. The first entries are random numbers of full
width, so that different texts have different sums, however often a paragraph
repeats. The others are random signs times the paragraph's weight, so the squared
length of a difference estimates how much text two documents do not share; they
stay far below 2^64.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Entries that tell texts apart, and entries that show how much two have in common.
EXACT = 4
SIGNS = 256
WIDTH = EXACT + SIGNS
LANE = np.dtype("<i8")
_SLICE = 4096
#: A paragraph ends at a line break; long ones are cut after each sentence.
_PARAGRAPH = re.compile(r"[^\n.!?]*(?:[.!?]+|\n|$)\s*")
#: Paragraphs are also cut where the hash of the last characters has this many leading zero bits.
_CUT_BITS = 6
_WINDOW = 8
_LONGEST = 1024
_TEXT_SLICE = 1 << 20


def _cuts(text: str) -> Iterator[int]:
    """The places, in ascending order, that the ``_WINDOW`` characters before them mark as cuts."""
    for start in range(0, len(text), _TEXT_SLICE):
        first = max(start - _WINDOW + 1, 0)
        hashes = np.frombuffer(text[first : start + _TEXT_SLICE].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xD1342543DE82EF95), (4, 0xBF58476D1CE4E5B9)):
            hashes = hashes[step:] * np.uint64(factor) + (hashes[:-step] ^ hashes[:-step] >> np.uint64(29))
        marked = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - _CUT_BITS) == 0
        yield from (np.flatnonzero(marked) + first + _WINDOW).tolist()


def _units(text: str) -> Iterator[str]:
    """The paragraphs of a text, cut at places that depend only on the characters around them.

    So a text without sentences still shares most units with a version that
    keeps a part of it. Where nothing marks a cut, as in a run of one character,
    a unit ends after ``_LONGEST`` characters.
    """
    cuts, end = _cuts(text), 0
    cut = next(cuts, len(text))
    for paragraph in _PARAGRAPH.findall(text):
        start, end = end, end + len(paragraph)
        last = start + len(paragraph.rstrip())
        start = end - len(paragraph.lstrip())
        begin = start
        while cut < end:
            if start + _WINDOW <= cut < last:
                yield from (text[i : min(i + _LONGEST, cut)] for i in range(begin, cut, _LONGEST))
                begin = cut
            cut = next(cuts, len(text))
        yield from (text[i : min(i + _LONGEST, last)] for i in range(begin, last, _LONGEST))


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint of one text: ``WIDTH`` numbers, all zero for a NULL or blank text.

    White space at either end of a paragraph does not count.
    """
    parts = [p for p in map(str.strip, _units(text or "")) if p]
    total = np.zeros(WIDTH, LANE)
    for i in range(0, len(parts), _SLICE):
        piece = parts[i : i + _SLICE]
        digests = b"".join([blake2b(p.encode("utf-8", "replace"), digest_size=64).digest() for p in piece])
        hashes = np.frombuffer(digests, np.uint8).reshape(-1, 64)
        total[:EXACT] += np.ascontiguousarray(hashes[:, 32:]).view(LANE).sum(axis=0)
        ones = np.unpackbits(hashes[:, :32], axis=1)
        # The root of the length as weight makes squared lengths add up to text lengths.
        weights = np.array([math.isqrt(len(p)) for p in piece], np.float64)
        total[EXACT:] += (2 * (weights @ ones) - weights.sum()).astype(np.int64)
    return total


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of the paragraphs of both."""
    return a + b


def without(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of the paragraphs of ``a`` after deleting those of ``b``."""
    return a - b


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of text that each pair of fingerprints has in common, from 0 to 1.

    Equal fingerprints have likeness 1, those of blank texts too.
    """
    apart, own, other = ((x[..., EXACT:].astype(np.float64) ** 2).sum(axis=-1) for x in (a - b, a, b))
    return np.where((a == b).all(axis=-1), 1.0, np.clip(1 - apart / np.maximum(own + other, 1), 0, 1))


def fingerprint_column(col: Column | str) -> Column:
    """The fingerprint of a text column, as ``8 * WIDTH`` bytes."""

    @arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()).tobytes() for t in texts], pa.binary())

    return fingerprints(col)


def likeness_column(a: Column | str, b: Column | str) -> Column:
    """The likeness of two fingerprint columns."""

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), LANE).reshape(-1, WIDTH) for x in (left, right))
        return pa.array(likeness(a, b))

    return compare(a, b)
