"""Removing long byte strings that occur more than once in a corpus.

No suffix array is sorted, and no ranks are doubled. Instead, positions are
sampled and substrings compared by fingerprints at fixed lengths. Where strings
of threshold length agree, they also agree on the position within them whose
half-length string has the least hash. So only those positions are compared
(about one in a hundred), each on behalf of all strings it is the least position
of: first by the half-length string, then by longer ones, then by strings of
threshold length. Those whose string is unique leave at each step. Spark
groups equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charstats.llm.stored import stored, working_tables

_SLICE = 1 << 19
_PLACE_BITS = np.uint64(20)
_PLACE = np.uint64((1 << 20) - 1)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: Starts that are ranked together before they are ranked one by one.
_BLOCK = 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(8)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(count, base % 2**64, np.uint64))), dtype=np.uint64)


class Fingerprints:
    """Fingerprints of any substring of ``data``, by sums over its prefixes."""

    def __init__(self, data: np.ndarray, lanes: int = 2):
        size = 1 << max(len(data), 1).bit_length()
        self._sums, self._inverse = [], []
        for base in _BASES[:lanes]:
            values = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(base))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(values[data] * _powers(base, size)[: len(data)], out=sums[1:])
            self._sums.append(sums)
            self._inverse.append(_powers(pow(base, -1, 2**64), size))

    def lane(self, i: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        sums = self._sums[i]
        return _mixed((sums[stops] - sums[starts]) * self._inverse[i][starts])


def least_positions(data: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, least, rank)``: runs of strings of threshold length with the same least position.

    Strings starting at ``first`` to ``last`` have the half-length string of
    least hash, ``rank``, at ``least``, the leftmost if it occurs repeatedly.
    """
    half = threshold // 2
    width = threshold - half + 1
    sums = Fingerprints(data, lanes=1)
    at = np.arange(len(data) - half + 1)
    ranks = sums.lane(0, at, at + half)
    keys = (ranks >> _PLACE_BITS) << _PLACE_BITS | at.astype(np.uint64)
    # The least key of each window is the lesser of a suffix and a prefix minimum of aligned blocks.
    blocks = np.concatenate((keys, np.full(-len(keys) % width, ~np.uint64(0)))).reshape(-1, width)
    prefix = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(data) - threshold + 1
    least = (np.minimum(suffix[:strings], prefix[width - 1 : width - 1 + strings]) & _PLACE).astype(np.int64)
    turns = np.flatnonzero(np.diff(least)) + 1
    first, last = np.concatenate(([0], turns)), np.concatenate((turns, [strings])) - 1
    return first, last, least[first], ranks[least[first]]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _runs(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """A row for each run of :func:`least_positions`, with the fingerprint of all that its strings cover."""
    names = ["doc_id", "text_hash", "first", "last", "back", "rank", "whole_a", "whole_b"]
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in names[2:]]
        rows, counts = [], []
        for row, text in enumerate(batch["text"]):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            for start in range(0, len(data) - threshold + 1, _SLICE):
                part = data[start : start + _SLICE + threshold - 1]
                first, last, least, rank = least_positions(part, threshold)
                sums = Fingerprints(part)
                # Equal wholes must also have the least position, and so the number of strings, alike.
                wholes = [sums.lane(i, first, last + threshold) + _mixed((least - first).astype(np.uint64)) for i in (0, 1)]
                for column, values in zip(columns, (first + start, last + start, least - first, rank, *wholes)):
                    column.append(values)
                rows.append(row)
                counts.append(len(first))
        if rows:
            owner = pa.array(np.repeat(rows, counts))
            arrays = [pa.array(np.concatenate(c).astype(np.int64, copy=False)) if i < 3 else _signed(np.concatenate(c)) for i, c in enumerate(columns)]
            yield pa.record_batch([batch["doc_id"].take(owner), batch["text_hash"].take(owner), *arrays], names=names)


def _blocks(batches: Iterator[pa.RecordBatch], threshold: int, block: int) -> Iterator[pa.RecordBatch]:
    """Cut the strings of each row into blocks, counted back from the least position.

    ``core`` fingerprints what all strings of a full block have in common, and
    ``whole`` what the block's strings cover together. For blocks of one string
    both are the string itself.
    """
    for batch in batches:
        out: list[list[np.ndarray]] = [[] for _ in range(7)]
        for run, first, last, back, context in zip(*(batch[n].to_numpy(zero_copy_only=False) for n in ("run", "first", "last", "back")), batch["context"]):
            sums = Fingerprints(np.frombuffer(context.as_buffer(), np.uint8))
            # All positions count from the start of the context, which holds only these strings.
            number = np.arange((back - (last - first)) // block, back // block + 1)
            starts = np.maximum(back - number * block - block + 1, 0)
            stops = np.minimum(back - number * block, last - first)
            wholes = [sums.lane(i, starts, stops + threshold) + _mixed((back - starts).astype(np.uint64)) for i in (0, 1)]
            core = sums.lane(0, back - number * block, back - number * block - block + 1 + threshold) if block > 1 else wholes[0]
            for column, values in zip(out, (np.full(len(number), run), starts + first, stops + first, back - starts, core, *wholes)):
                column.append(values)
        if out[0]:
            arrays = [pa.array(np.concatenate(c).astype(np.int64, copy=False)) if i < 4 else _signed(np.concatenate(c)) for i, c in enumerate(out[:7])]
            yield pa.record_batch(arrays, names=["run", "first", "last", "back", "core", "whole_a", "whole_b"])


def _often(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``keys`` that two rows or more have; stored, so that a join with them can split a key that very many have."""
    return stored(rows.groupBy(*keys).count().where("count > 1").select(*keys), "often")


def _with_repeated(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a column ``name``: whether another row has the same ``keys``."""
    often = _often(rows, keys).withColumn(name, F.lit(True))
    return rows.join(often, list(keys), "left").withColumn(name, F.coalesce(name, F.lit(False)))


def _undecided(rows: DataFrame, rank: str) -> DataFrame:
    """The rows that are not repeated as a whole, and one of each repeated whole that shares a ``rank`` with them.

    The latter stand for all their copies, which may repeat a part of the others.
    """
    partly = rows.where("not repeated")
    models = rows.where("repeated").dropDuplicates(["whole_a", "whole_b"]).join(partly.select(rank).distinct(), rank, "left_semi")
    return partly.unionByName(models)


def repeated_strings(docs: DataFrame, threshold: int = 400) -> DataFrame:
    """``(doc_id, text_hash, first, last)``: ranges of starts whose string of ``threshold`` bytes starts elsewhere too.

    ``docs`` has ``doc_id``, ``text`` and ``text_hash``; texts are taken as
    UTF-8. Ranges may overlap.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, first long, last long, back long, rank long, whole_a long, whole_b long"
    runs = stored(docs.mapInArrow(lambda b: _runs(b, threshold), schema), "runs")
    ranked = _with_repeated(runs.join(_often(runs, ["rank"]), "rank", "left_semi"), ["whole_a", "whole_b"], "repeated")
    ranked = stored(ranked.withColumn("run", F.monotonically_increasing_id()), "ranked")

    # Few runs are repeated in part: those at either end of a repeated passage.
    partly = _undecided(ranked, "rank").select("run", F.col("doc_id").alias("owner"), F.col("text_hash").alias("owner_hash"), "first", "last", "back")
    partly = stored(partly, "partly")
    covered = F.substring(F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + threshold).cast("int"))
    same = (F.col("text_hash") == F.col("owner_hash")) & F.col("doc_id").eqNullSafe(F.col("owner"))
    contexts = stored(docs.join(partly, same).select("run", "first", "last", "back", covered.alias("context")).dropDuplicates(["run"]), "contexts")

    schema = "run long, first long, last long, back long, core long, whole_a long, whole_b long"
    blocks = contexts.mapInArrow(lambda b: _blocks(b, threshold, _BLOCK), schema)
    blocks = _with_repeated(stored(blocks, "blocks"), ["whole_a", "whole_b"], "repeated")
    blocks = stored(_with_repeated(blocks, ["core"], "open").where("open"), "blocks")
    context = contexts.select("run", F.col("first").alias("from"), "context")
    part = F.substring("context", (F.col("first") - F.col("from") + 1).cast("int"), (F.col("last") - F.col("first") + threshold).cast("int"))
    parts = _undecided(blocks, "core").join(context, "run").select("run", "first", "last", "back", part.alias("context"))
    strings = _with_repeated(stored(parts.mapInArrow(lambda b: _blocks(b, threshold, 1), schema), "strings"), ["whole_a", "whole_b"], "repeated")

    found = blocks.where("repeated").select("run", "first", "last").union(strings.where("repeated").select("run", "first", "last"))
    found = found.join(partly.select("run", F.col("owner").alias("doc_id"), F.col("owner_hash").alias("text_hash")), "run")
    return ranked.where("repeated").select("doc_id", "text_hash", "first", "last").union(found.select("doc_id", "text_hash", "first", "last"))


def _kept(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, end, removed, n_spans = [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                if first > end or not n_spans:
                    kept.append(data[end:first])
                    n_spans += 1
                    removed += last + threshold - first
                    end = last + threshold
                elif last + threshold > end:
                    removed += last + threshold - end
                    end = last + threshold
            kept.append(data[end:])
            rows.append((len(data), removed, n_spans, b"".join(kept)))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame, threshold: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text without the bytes of repeated strings.

    A byte goes if any string of ``threshold`` bytes over it also starts
    anywhere else in ``docs``, in the same text or another; no string runs
    from one text into the next. All copies are removed, overlapping strings
    are removed together, and ``n_spans`` counts the gaps. ``kept`` holds bytes,
    since a cut can fall inside a character. One row per input row; a NULL text
    is an empty one.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    with working_tables(docs.sparkSession):
        strings = stored(repeated_strings(texts, threshold), "repeated-strings", outlives=True)
    spans = strings.groupBy(F.col("doc_id").alias("owner"), F.col("text_hash").alias("owner_hash")).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    joined = texts.join(spans, (F.col("text_hash") == F.col("owner_hash")) & F.col("doc_id").eqNullSafe(F.col("owner")), "left")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.select("doc_id", "text", "spans").mapInArrow(lambda b: _kept(b, threshold), schema)

