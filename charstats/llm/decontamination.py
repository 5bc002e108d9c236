"""Finding benchmark items inside training documents.

A window as long as an item is laid over a document wherever enough of its word
shingles are those of items: no other window could be similar. Windows and items
get SimHash fingerprints, which are compared through an index of their bit blocks
that misses no pair within the radius; the shingles of the pairs found are then
compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charstats.llm.stored import stored

BLOCKS = 8
BLOCK_BITS = 8
#: Benchmarks up to this many shingles (about 40 bytes each) are sent to every executor.
BROADCAST_SHINGLES = 1_000_000


def word_grams(text: str, shingle: int = 5) -> Column:
    """The hash of each run of ``shingle`` words, in order; NULL with fewer words.

    Words are runs of letters and digits, compared without regard to case.
    """
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def grams(hashed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashed) - F.lit(shingle - 1))
        return F.when(F.size(hashed) >= shingle, F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, shingle))))

    # As a lambda's argument the words are hashed once, not again at every use.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), grams)[0]


def fingerprint(grams: str) -> Column:
    """The bitwise majority of an array of hashes, each counted as often as it occurs."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) ->
            if(2 * size(filter({grams}, g -> (shiftright(g, b) & 1L) = 1L)) > size({grams}), bits | shiftleft(1L, b), bits))"""
    )


def shared_weight(a: str, b: str) -> Column:
    """How many hashes two arrays share, repeats counted."""
    return F.expr(
        f"""aggregate(array_distinct({a}), 0, (n, g) ->
            n + least(size(filter({a}, x -> x = g)), size(filter({b}, x -> x = g))))"""
    )


def _blocks(value: str) -> Column:
    """``array<struct<slot, bits>>``: the fingerprint cut into blocks."""
    cut = [F.shiftrightunsigned(value, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(BLOCKS)]
    return F.array(*[F.struct(F.lit(i).alias("slot"), bits.cast("int").alias("bits")) for i, bits in enumerate(cut)])


def _index(items: DataFrame, radius: int) -> DataFrame:
    """Items under every block value that a fingerprint within ``radius`` can have in its closest block."""
    near = radius // BLOCKS
    flips = [sum(1 << bit for bit in bits) for n in range(near + 1) for bits in combinations(range(BLOCK_BITS), n)]
    entries = items.select("*", F.explode(_blocks("item_print")).alias("block"))
    values = F.array(*[F.col("block.bits").bitwiseXOR(F.lit(f)) for f in flips])
    return entries.select("item_id", "item_print", F.col("block.slot").alias("slot"), F.explode(values).alias("bits"))


def _window_starts(similarity: float) -> Column:
    """Where to lay windows of ``n_grams`` shingles, given the places ``hits`` of shingles that items of this length have.

    A similar window has at least ``similarity`` times as many shingles of its
    item. The most similar one begins with such a shingle: without it, it could
    begin later and lose nothing.
    """
    least = F.greatest(F.ceil(F.col("n_grams") * F.lit(similarity) - F.lit(1e-9)), F.lit(1)).cast("int")

    def enough(at: Column, i: Column) -> Column:
        return F.coalesce(F.get("hits", i + least - 1) < at + F.col("n_grams"), F.lit(False))

    return F.filter("hits", enough)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    radius: int = 23,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: each benchmark item found in each document.

    Similarity is the shared weight of the shingles over their joint weight,
    and the most similar window counts (the first of several). Items and
    documents with fewer words than one shingle, or a NULL text, are never
    part of a match. Rows with the same id are one document.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), word_grams(item_text, shingle).alias("item_grams")).where("item_grams is not null")
    items = stored(items.withColumn("item_print", fingerprint("item_grams")), "items")
    places = items.select(F.size("item_grams").alias("n_grams"), F.explode("item_grams").alias("gram")).distinct()
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    grams = texts.select("doc_id", F.posexplode(word_grams("text", shingle)).alias("at", "gram"))
    hits = grams.join(places, "gram").groupBy("doc_id", "n_grams").agg(F.sort_array(F.collect_set("at")).alias("hits"))
    starts = hits.select("doc_id", "n_grams", F.explode(_window_starts(similarity)).alias("first_word"))
    by_doc = starts.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_grams")).alias("windows"))
    # Once stored, its size is known, and texts need no shuffle to find their windows if it is small.
    by_doc = stored(by_doc, "window-places").withColumnRenamed("doc_id", "hit")
    found = texts.join(by_doc, F.col("doc_id").eqNullSafe(F.col("hit")))
    windows = found.select("doc_id", word_grams("text", shingle).alias("grams"), "windows").select("doc_id", "grams", F.explode("windows").alias("w"))
    windows = windows.select("doc_id", "w.first_word", F.slice("grams", F.col("w.first_word") + 1, F.col("w.n_grams")).alias("grams")).where("size(grams) > 0")
    windows = stored(windows.withColumn("print", fingerprint("grams")), "windows")

    # Copies of an item have one fingerprint, however many documents hold them.
    prints = windows.select("print").distinct().select("print", F.inline(_blocks("print")))
    near = prints.join(_index(items, radius), ["slot", "bits"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    near = stored(near.select("print", "item_id").distinct().join(items.drop("item_print"), "item_id"), "near-items")
    pairs = windows.join(near, "print")
    shared = shared_weight("item_grams", "grams")
    scored = pairs.withColumn("shared", shared).withColumn("similarity", F.col("shared") / (F.size("grams") + F.size("item_grams") - F.col("shared")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), (F.size("grams") + shingle - 1).alias("n_words")))
    matches = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best.alias("best"))
    return matches.select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words")


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = leaked_items(docs, benchmark, doc_id=doc_id, text=text, **options).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, docs[doc_id].eqNullSafe(leaked["leaked"]), "left_anti")
