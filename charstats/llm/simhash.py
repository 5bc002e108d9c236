"""SimHash near-duplicates: 64-bit fingerprints linked by Hamming distance.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Only distinct fingerprints are compared, so exact copies cost
nothing. Two fingerprints that differ in at most ``radius`` of 64 bits agree on
at least ``blocks - radius`` of ``blocks`` equal slices of the bits; every
choice of that many slices sends each fingerprint to the shard of those that
share them. Each shard grows a BK-tree, whose children are keyed by their
distance to the parent, and a search follows only the edges that the radius
allows; crowded shards are split by further bits first. A shard reports the
groups it finds as links to one member, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from charstats.llm.components import connected_components
from charstats.llm.stored import stored

BITS = 64
_SLICE = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of one text.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than ``shingle`` is one shingle; a text without words (or
    NULL) has fingerprint zero. A bit is set when more than half of the
    shingles, repeats included, have it set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, last)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, last, _SLICE):
        part = hashes[i : i + _SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def simhash_column(col: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a (signed) ``bigint``."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle, seed) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(col)


class BKTree:
    """Distinct fingerprints, each below a parent under the key of their Hamming distance."""

    def __init__(self) -> None:
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []
        self._group: list[int] = []
        self._groups = 0

    def _find(self, i: int) -> int:
        group = self._group
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def link(self, value: int, radius: int) -> None:
        """Insert ``value`` and join its group with those of all values within ``radius``.

        The search ends early once every value of the tree is in its group.
        """
        values, children = self._values, self._children
        new = len(values)
        values.append(value)
        children.append({})
        self._group.append(new)
        self._groups += 1
        if not new:
            return
        todo = [0]
        while todo and self._groups > 1:
            node = todo.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                a, b = self._find(node), self._find(new)
                if a != b:
                    self._group[max(a, b)] = min(a, b)
                    self._groups -= 1
            for key, child in children[node].items():
                if distance - radius <= key <= distance + radius:
                    todo.append(child)
        node = 0
        while True:
            distance = (values[node] ^ value).bit_count()
            child = children[node].get(distance)
            if child is None:
                children[node][distance] = new
                return
            node = child

    def links(self) -> Iterator[tuple[int, int]]:
        """Each value that is not its group's first, with that first value."""
        for i, value in enumerate(self._values):
            first = self._find(i)
            if first != i:
                yield value, self._values[first]


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of equal shard; the rows come sorted by shard."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    shard, tree = None, BKTree()
    found: list[tuple[int, int]] = []

    def batch() -> pa.RecordBatch:
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        found.clear()
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    for rows in batches:
        masks, keys = rows["mask"].to_numpy(), rows["key"].to_numpy()
        values = rows["value"].to_numpy().view(np.uint64)
        # Most shards hold a single fingerprint and need no tree.
        starts = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])]) if len(keys) else []
        for start, end in zip(starts, np.r_[starts[1:], len(keys)].astype(int)):
            name = (masks[start], keys[start])
            if name != shard:
                found.extend(tree.links())
                shard, tree = name, BKTree()
                if end - start == 1 and end < len(keys):
                    continue
            for value in values[start:end].tolist():
                tree.link(value, radius)
        if len(found) >= _SLICE:
            yield batch()
    found.extend(tree.links())
    yield batch()


def _slice_masks(bits: Sequence[int], radius: int, blocks: int) -> list[int]:
    """Signed masks of every ``blocks - radius`` out of ``blocks`` slices of ``bits``."""
    edges = [len(bits) * i // blocks for i in range(blocks + 1)]
    slices = [sum(1 << bit for bit in bits[a:b]) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(slices, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked_fingerprints(fingerprints: DataFrame, value: str = "fingerprint", radius: int = 2, blocks: int = 4, crowded: int = 10_000) -> DataFrame:
    """``(a, b)``: links that join all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` holds distinct non-null values. Following the links reaches
    exactly the fingerprints that following all pairs within the radius would.
    A shard of more than ``crowded`` fingerprints is split by the same rule over
    the bits in which they can still differ. By default these are 32 at first
    and 16 after the split, so no task gets a tree of more than 65,536.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be at least 0 and less than blocks")
    masks = _slice_masks(range(BITS), radius, blocks)
    finer = {m: [m | n for n in _slice_masks([b for b in range(BITS) if not m >> b & 1], radius, blocks)] for m in masks}

    def sharded(rows: DataFrame, chosen: Column) -> DataFrame:
        rows = rows.select("value", F.explode(chosen).alias("mask"))
        return rows.select("mask", F.col("value").bitwiseAND(F.col("mask")).alias("key"), "value")

    rows = sharded(fingerprints.select(F.col(value).alias("value")), F.array(*map(F.lit, masks)))
    split = rows.groupBy("mask", "key").count().where(F.col("count") > crowded).select("mask", "key", F.lit(True).alias("split"))
    parts = F.create_map(*[x for m, inner in finer.items() for x in (F.lit(m), F.array(*map(F.lit, inner)))])
    rows = sharded(rows.join(split, ["mask", "key"], "left"), F.when(F.col("split"), parts[F.col("mask")]).otherwise(F.array("mask")))
    # Split shards can send a fingerprint to the same part twice.
    sorted_rows = rows.repartition("mask", "key").distinct().sortWithinPartitions("mask", "key", "value")
    return sorted_rows.mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    radius: int = 2,
    seed: int = 42,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's group of near-duplicates.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits. One row per input row; NULL, empty and blank
    texts have fingerprint 0 and form one group like any other. A row with a
    NULL id keeps its group but never names it (a group of such rows only has a
    NULL component).
    """
    hashed = docs.select(F.col(doc_id).alias("doc_id"), simhash_column(F.col(text), shingle, seed).alias("fingerprint"))
    return _grouped(stored(hashed, "simhash"), radius)


def _grouped(hashed: DataFrame, radius: int) -> DataFrame:
    """``(doc_id, fingerprint)`` with each row's group, named by the least ``doc_id`` in it."""
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    components = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius=radius))
    named = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: exactly one row of each group stays, one with the smallest id.

    Rows are told apart even if they share an id. One with a NULL id stays only
    if its whole group has none.
    """
    row = F.monotonically_increasing_id().alias("_row")
    # Numbers are given once and stored with the rows, so that they mean the same rows later.
    numbered = stored(docs.select("*", simhash_column(text, shingle).alias("_fingerprint"), row), "numbered-documents")
    place = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    groups = _grouped(numbered.select(place.alias("doc_id"), F.col("_fingerprint").alias("fingerprint")), radius)
    dropped = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)
