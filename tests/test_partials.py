"""Shard partials, their merge, and merging stored partials with attempts and copies."""

import datetime as dt
import math
import random

import pytest

from charstats import letter_frequency, merge_partials, shard_partials
from charstats.functions import ALPHABET
from charstats.operators.partials import (
    latest_partials,
    merge_stored_partials_global,
    merge_stored_partials_per_letter,
)

SHARD_ROWS = [(1, "aab"), (2, "bbc")]
SCHEMA = "shard bigint, text string"


def merged(spark, dense):
    df = spark.createDataFrame(SHARD_ROWS, SCHEMA)
    return {r["letter"]: (r["n"], r["total"]) for r in merge_partials(shard_partials(df, dense=dense)).collect()}


def test_dense_partials_merge_to_global_share(spark):
    got = merged(spark, dense=True)
    assert got["a"] == (2, 6) and got["b"] == (3, 6) and got["c"] == (1, 6)
    assert all(got[c] == (0, 6) for c in ALPHABET[3:])


def test_sparse_partials_divide_by_shards_containing_the_letter(spark):
    got = merged(spark, dense=False)
    assert got == {"a": (2, 3), "b": (3, 6), "c": (1, 3)}


def test_dense_merge_equals_global_frequency_under_any_sharding(spark):
    random.seed(3)
    words = ["".join(random.choice("abcdeXYZ .,") for _ in range(random.randint(0, 12))) for _ in range(60)]
    rows = [(random.randint(1, 7), w) for w in words]
    df = spark.createDataFrame(rows, SCHEMA)
    m = {r["letter"]: (r["n"], r["total"], r["pct"]) for r in merge_partials(shard_partials(df, dense=True)).collect()}
    g = {r["letter"]: (r["n"], r["total"], r["pct"]) for r in letter_frequency(df).collect()}
    for letter, value in g.items():
        assert m[letter] == value
    sparse = {r["letter"]: r["pct"] for r in merge_partials(shard_partials(df)).collect()}
    assert all(sparse[k] >= g[k][2] - 1e-12 for k in g)


def partial(shard, attempt, letter, n, total, ms=0):
    return (shard, attempt, letter, n, total, dt.datetime(2026, 1, 1) + dt.timedelta(milliseconds=ms))


P_SCHEMA = "shard bigint, attempt int, letter string, n bigint, total bigint, written timestamp"


def stored_example(spark):
    rows = [
        # shard 1: dense, one attempt, one row sent twice
        *[partial(1, 0, c, 1 if c in "ab" else 0, 2) for c in ALPHABET],
        partial(1, 0, "a", 1, 2),
        # shard 2: sparse; attempt 0 was partial and is replaced by attempt 1
        partial(2, 0, "#", 1, 1),
        partial(2, 0, "z", 1, 1),
        partial(2, 1, "#", 3, 3),
        partial(2, 1, "a", 2, 3),
        partial(2, 1, "c", 1, 3),
        # shard 3: sparse, no letters seen: nothing sent
    ]
    return spark.createDataFrame(rows, P_SCHEMA)


def test_latest_partials_keep_highest_attempt_once(spark):
    rows = latest_partials(stored_example(spark)).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append((r["attempt"], r["letter"]))
    assert len(by_shard[1]) == 26
    assert sorted(by_shard[2]) == [(1, "#"), (1, "a"), (1, "c")]


def test_merge_per_letter_rows(spark):
    got = {r["letter"]: (r["n"], r["total"]) for r in merge_stored_partials_per_letter(stored_example(spark)).collect()}
    assert got["a"] == (3, 5)
    assert got["c"] == (1, 5)
    assert got["b"] == (1, 2)
    assert got["z"] == (0, 2)
    assert "#" not in got


def test_merge_global_share(spark):
    rows = merge_stored_partials_global(stored_example(spark)).collect()
    got = {r["letter"]: (r["n"], r["total"], r["pct"]) for r in rows}
    assert len(got) == 26
    assert got["a"] == (3, 5, 60.0)
    assert got["z"] == (0, 5, 0.0)


def test_merge_global_share_of_nothing_is_nan(spark):
    rows = merge_stored_partials_global(spark.createDataFrame([], P_SCHEMA)).collect()
    assert len(rows) == 26 and all(r["total"] == 0 and math.isnan(r["pct"]) for r in rows)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_upsert_does_not_depend_on_batch_split_order_or_repeats(spark, workdir, seed):
    from charstats.streaming import stored_partials, upsert_partials

    rows = stored_example(spark).collect()
    rnd = random.Random(seed)
    deliveries = rows + rnd.sample(rows, 5)
    rnd.shuffle(deliveries)
    cuts = sorted(rnd.sample(range(1, len(deliveries)), 3))
    batches = [deliveries[i:j] for i, j in zip([0, *cuts], [*cuts, len(deliveries)])]
    table = f"{workdir}/partials"
    # Applying the last batch again changes nothing.
    for batch in [*batches, batches[-1]]:
        upsert_partials(spark, table, spark.createDataFrame(batch, P_SCHEMA))
    state = sorted(tuple(r) for r in stored_partials(spark, table).collect())
    expected = sorted(tuple(r) for r in latest_partials(stored_example(spark)).collect())
    assert state == expected


def test_stored_totals_attach_per_group_with_null_keys(spark):
    from charstats import letter_counts, with_total

    df = spark.createDataFrame([("x", "ab"), (None, "c")], "g string, text string")
    totals = spark.createDataFrame([("x", 10), (None, 4)], "g string, total bigint")
    got = {(r["g"], r["letter"]): r["total"] for r in with_total(letter_counts(df, by=["g"]), by=["g"], total=totals).collect()}
    assert got == {("x", "a"): 10, ("x", "b"): 10, (None, "c"): 4}
    scalar = spark.createDataFrame([(7,)], "total bigint")
    assert {r["total"] for r in with_total(letter_counts(df), total=scalar).collect()} == {7}
