"""Language identification by rank-order profiles.

A profile is the list of a text's most frequent letter n-grams, most frequent
first. A document belongs to the language whose profile is nearest by
out-of-place distance: the sum, over the document's n-grams, of how many places
apart the n-gram stands in the two lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

UNDETERMINED = "und"
_BOUNDARY = 1
_CHAR_BITS = 21
_SLICE = 1 << 20


class Profiles(NamedTuple):
    """Every known n-gram in ascending order, and its place in each language's list (``size`` if absent)."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int


@lru_cache(1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or the word boundary if it is no letter."""
    table = np.full(0x110000, _BOUNDARY, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def gram_counts(text: str, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams (n = 1 to ``longest``, at most 3) as integers, and their counts.

    Words are runs of letters; an n-gram may begin or end with one word boundary.
    """
    parts, boundary = [], np.uint64(_BOUNDARY)
    for start in range(0, len(text), _SLICE):
        # Slices overlap by what an n-gram needs of its neighbours.
        piece = text[max(start - longest + 1, 0) : start + _SLICE]
        letters = _folded()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        letters = np.concatenate(([boundary] if not start else [], letters, [boundary] if start + _SLICE >= len(text) else [])).astype(np.uint64)
        keep = letters != _BOUNDARY
        keep[1:] |= letters[:-1] != _BOUNDARY
        letters = letters[keep] if keep[0] else np.concatenate(([boundary], letters[keep]))
        grams, found = letters, [letters[letters != _BOUNDARY]]
        for n in range(1, longest):
            grams = grams[:-1] | letters[n:] << np.uint64(_CHAR_BITS * n)
            found.append(grams)
        parts.append(np.unique(np.concatenate(found), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    grams, where = np.unique(np.concatenate([g for g, _ in parts] or [np.zeros(0, np.uint64)]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([c for _, c in parts] or [np.zeros(0)]), len(grams)).astype(np.int64)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language at the least out-of-place distance, and 1 minus that distance's share of the possible most.

    ``("und", 0.0)`` for a NULL text, one without letters, or without any
    known language. Ties go to the language that sorts first.
    """
    grams, counts = gram_counts(text or "")
    if not len(profiles.languages) or len(grams) == 0 or not (grams > _BOUNDARY | (_BOUNDARY << _CHAR_BITS)).any():
        return UNDETERMINED, 0.0
    top = grams[np.argsort(-counts, kind="stable")[: profiles.size]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    places = np.where((profiles.grams[at] == top)[:, None], profiles.places[at], profiles.size)
    apart = np.where(places < profiles.size, np.abs(places - np.arange(len(top))[:, None]), profiles.size).sum(axis=0)
    best = int(np.argmin(apart))
    return profiles.languages[best], float(1 - apart[best] / (profiles.size * len(top)))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = 400, sample: int = 4000) -> Profiles:
    """Profiles of the ``size`` most frequent n-grams of each language in ``labelled``.

    About ``sample`` different texts of each language are read (all, if there
    are fewer), chosen by their hash. Copies of a text count once, so they
    neither crowd out the others nor outweigh them. Rows with a NULL language
    or text teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("mark"))
    rows = rows.where("text is not null and lang is not null")
    share = {r["lang"]: sample / r["count"] for r in rows.select("lang", "mark").distinct().groupBy("lang").count().collect()}
    if not share:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64), size)
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.pmod("mark", F.lit(1_000_000)) < wanted * 1_000_000).dropDuplicates(["lang", "mark"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for language, text in zip(rows["lang"].to_pylist(), rows["text"]):
                grams, counts = gram_counts(text.as_py())
                columns = [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])

    totals = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = totals.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place").collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.int64).view(np.uint64))
    places = np.full((len(grams), len(languages)), size, np.int64)
    for r in top:
        places[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["lang"])] = r["place"]
    return Profiles(languages, grams, places, size)


def language_column(col: Column | str, profiles: Profiles) -> Column:
    """``struct(lang string, score double)``: the predicted language of each text."""

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [nearest_language(t.as_py(), profiles) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], names=["lang", "score"]
        )

    return predict(col)
