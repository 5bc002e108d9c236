import math
import random

from pyspark.sql import functions as F

from charstats.llm.hard_negatives import hard_negatives


def plain_hard_negatives(rows, k=5):
    """Every anchor (ids divisible by 10) against every row, one pair at a time."""
    usable = [(i, [math.floor(256 * c) for c in v], label) for i, v, label in rows if None not in (i, v, label) and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for anchor in usable:
        if anchor[0] % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor[1], other[1])), other[0], other[2]) for other in usable if other is not anchor)
        for minus, positive_id, _ in [s for s in scored if s[2] == anchor[2]][:k]:
            hard = [s for s in scored if s[2] != anchor[2] and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:k]
            found += [(anchor[0], positive_id, rank, s[1], -minus, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(found)


def test_matches_every_pair(spark):
    r = random.Random(3)
    centres = [[r.gauss(0, 1) for _ in range(20)] for _ in range(3)]
    rows = [(i, [c + r.gauss(0, 0.5) for c in r.choice(centres)], r.randrange(3)) for i in range(400)]
    # Equal vectors tie, under the same and under other labels.
    rows += [(i, rows[10][1], i % 3) for i in range(400, 440)]
    rows += [(440, None, 1), (450, [0.0] * 20, None), (460, [float("nan")] * 20, 1), (470, [None] + [1.0] * 19, 1), (480, [float("inf")] * 20, 1), (None, [1.0] * 20, 1), (490, [0.0] * 20, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows) != []


def test_short_vectors_repeated_ids_and_empty_tables(spark):
    rows = [(10, [1.0, 1.0], 1, "x"), (10, [1.0, 1.0], 1, "y"), (3, [0.9], 2, "z"), (4, [], 2, "z"), (5, [1.0, 0.8, 3.0], 2, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, row string")
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    score = 2 * 256 * 256
    assert [tuple(r) for r in found.collect()] == [(10, 10, 1, 5, score, 256 * (256 + 204))] * 2
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
