"""Hard negatives: vectors of another label that score almost as high as a true match.

Anchors meet all vectors in blocks. In each block the vectors lie dimension by
dimension, and an anchor reads the dimensions in which it is largest first. What
the remaining ones can still add lies between bounds known from the block's least
and greatest entries, so most vectors are ruled out before all dimensions are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from charstats.llm.stored import stored
from charstats.llm.vectors import fixed_point, is_finite, matrix

BLOCK_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 12
#: Dimensions read before vectors are ruled out again.
_STEP = 16

Undecided = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _scan(columns: np.ndarray, limits: np.ndarray, anchor: np.ndarray, undecided: Undecided) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the vectors that ``undecided``, given bounds of their scores, never rules out."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor * limits, axis=0)[:, order]
    rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
    kept = np.arange(columns.shape[1])
    scores = np.zeros(len(kept), np.int64)
    for start in range(0, max(len(order), 1), _STEP):
        step = order[start : start + _STEP]
        for d in step:
            scores += anchor[d] * (columns[d] if len(kept) == columns.shape[1] else columns[d][kept])
        least, most = rest[:, start + len(step)]
        still = undecided(scores + least, scores + most)
        kept, scores = kept[still], scores[still]
    return kept, scores


def _highest(count: int) -> Undecided:
    """Leaves the ``count`` highest scores and those equal to the last of them."""

    def undecided(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -count)[-count] if len(least) > count else np.ones(len(least), bool)

    return undecided


def _highest_within(windows: list[tuple[int, int]], count: int) -> Undecided:
    """Leaves the ``count`` highest scores in each window (both ends included) and those equal to the last of them."""

    def undecided(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        still = np.zeros(len(least), bool)
        for low, high in windows:
            possible = (most >= low) & (least <= high)
            sure = least[(least >= low) & (most <= high)]
            if len(sure) > count:
                possible &= most >= np.partition(sure, -count)[-count]
            still |= possible
        return still

    return undecided


def _by_label(rows: pa.Table, anchors: pa.Table, same: bool) -> Iterator[tuple]:
    """Each anchor's number and vector with the block's vectors of its label, or with all others."""
    columns, labels = matrix(rows["x"]), rows["label"].to_numpy()
    wanted, own = matrix(anchors["x"]), anchors["label"].to_numpy()
    # Entries that only one side has count as 0.
    width = min(len(columns), len(wanted))
    for label in np.unique(own):
        chosen = np.flatnonzero((labels == label) == same)
        if len(chosen):
            among = columns[:width, chosen]
            limits = np.stack([among.min(axis=1), among.max(axis=1)])
            for i in np.flatnonzero(own == label):
                yield i, wanted[:width, i], chosen, among, limits


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _positives(rows: pa.Table, anchors: pa.Table, count: int) -> pa.Table:
    numbers, ids, own = rows["row"].to_numpy(), rows["id"].to_numpy(), anchors["row"].to_numpy()
    found = [(np.zeros(0, np.int64),) * 4]
    for i, anchor, chosen, among, limits in _by_label(rows, anchors, same=True):
        kept, scores = _scan(among, limits, anchor, _highest(count + 1))
        kept = chosen[kept]
        other = numbers[kept] != own[i]
        kept, scores = kept[other], scores[other]
        best = _first(scores, ids[kept], count)
        found.append((np.full(len(best), own[i]), numbers[kept[best]], ids[kept[best]], scores[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor", "row", "id", "score"])


def _negatives(rows: pa.Table, anchors: pa.Table, count: int, low: int, high: int) -> pa.Table:
    ids, own, positive = rows["id"].to_numpy(), anchors["row"].to_numpy(), anchors["positive_scores"].to_pylist()
    found = [(np.zeros(0, np.int64),) * 4]
    for i, anchor, chosen, among, limits in _by_label(rows, anchors, same=False):
        # Whole numbers s with low * p <= 100 * s <= high * p.
        windows = {p: (-(-low * p // 100), high * p // 100) for p in positive[i]}
        kept, scores = _scan(among, limits, anchor, _highest_within(list(windows.values()), count))
        for p, (least, most) in windows.items():
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            best = inside[_first(scores[inside], ids[chosen[kept[inside]]], count)]
            found.append((np.full(len(best), own[i]), np.full(len(best), p), ids[chosen[kept[best]]], scores[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor", "positive_score", "id", "score"])


def _in_blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` applied to every block of rows with every block of anchors.

    Both are dealt evenly whatever their labels, so that a label that most rows
    have makes no block larger. Rows are sent once for each block of anchors, of
    which there is one for every 4,096 anchors.
    """
    blocks, groups = (max(-(-df.count() // size), 1) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    block, group = (F.pmod(F.xxhash64("row"), F.lit(n)) for n in (blocks, groups))
    left = rows.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")).alias("group"))
    right = anchors.select("*", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, schema)


def _top(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The first ``count`` rows of each key with their ``rank``: higher scores first, then smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", *(["row"] if "row" in found.columns else []))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of the vectors in fixed point (``scale`` steps to
    1). An anchor's positives are the ``positives`` other rows of its label that
    score highest. For each, the ``negatives`` highest-scoring rows of other
    labels count whose score is from ``low`` to ``high`` percent of the
    positive's: close enough to be hard, not so close as to be a missed match.
    Ties go to the smaller id.

    Rows with a NULL id, label or vector, or with a NULL, NaN or infinite entry,
    take no part. Rows that repeat an id are rows of their own, as anchors too.
    A shorter vector counts as 0 in the entries it lacks. Other columns are not
    read.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & is_finite(vector))
    numbered = usable.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        fixed_point(vector, scale).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(numbered, "vectors")
    anchors = stored(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")

    near = _in_blocks(rows, anchors, lambda r, a: _positives(r, a, positives), "anchor long, row long, id long, score long")
    near = stored(_top(near, positives, "anchor"), "positives")
    wanted = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("positive_scores"))

    schema = "anchor long, positive_score long, id long, score long"
    others = _in_blocks(rows, anchors.join(wanted, "row"), lambda r, a: _negatives(r, a, negatives, low, high), schema)
    others = _top(others, negatives, "anchor", "positive_score")
    matches = near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = others.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(matches, ["anchor", "positive_score"])
    named = named.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
