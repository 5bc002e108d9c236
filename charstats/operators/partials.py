"""Per-shard partial results and their merge.

A shard is a data column (a file, a split id), never Spark's own partition id,
so that partials are the same on every run. A partial row is
``(shard, letter, n, total)``: the letter's count in the shard beside the
shard's letter total. Sparse partials hold only the letters a shard saw; dense
partials hold all 26.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charstats.functions.numbers import percent
from charstats.functions.text import ALPHABET
from charstats.operators.counts import letter_counts
from charstats.operators.frequency import with_total

# The letter value that carries a shard's total in stored sparse partials.
TOTAL_KEY = "#"


def shard_partials(
    df: DataFrame,
    col: Column | str = "text",
    shard: str = "shard",
    fold: str = "ascii",
    dense: bool = False,
) -> DataFrame:
    """``(shard, letter, n, total)``: a mergeable summary of each shard.

    Sparse partials give no row to a shard without letters; dense partials
    give it 26 zero rows.
    """
    counts = letter_counts(df, col, by=[shard], fold=fold, dense=dense)
    return with_total(counts, by=[shard]).select(shard, "letter", "n", "total")


def merge_partials(partials: DataFrame, on_empty: str = "nan") -> DataFrame:
    """``(letter, n, total, pct)``: summed counts over the summed totals of each letter's rows.

    Over dense partials this is the global share. Over sparse partials a letter
    gets only the totals of shards that contain it, so shares may add to more
    than 100; that is the behaviour of the one-pass sparse job.
    """
    merged = partials.groupBy("letter").agg(
        F.sum("n").cast("long").alias("n"), F.sum("total").cast("long").alias("total")
    )
    return merged.withColumn("pct", percent("n", "total", on_empty))


def latest_partials(stored: DataFrame) -> DataFrame:
    """The valid stored partial rows: each shard's highest attempt, each row once.

    Rows equal in ``(shard, attempt, letter)`` are re-sent copies. They are
    dropped first, with a partial aggregate in every task, so however many
    copies a row has, only one per task reaches the shuffle. The window that
    finds each shard's highest attempt then sees at most 27 rows per attempt.
    """
    distinct = stored.dropDuplicates(["shard", "attempt", "letter"])
    latest = distinct.withColumn("_last", F.max("attempt").over(Window.partitionBy("shard")))
    return latest.where(F.col("attempt") == F.col("_last")).drop("_last")


def merge_stored_partials_per_letter(stored: DataFrame) -> DataFrame:
    """``(letter, n, total, pct)`` from stored partials, as the original reducers merge them.

    Per letter: summed ``n`` over summed ``total`` of that letter's valid rows
    (a row with n = 0 counts as present). NaN when that total is 0.
    """
    letters = latest_partials(stored).where(F.col("letter").isin(*ALPHABET))
    return merge_partials(letters, on_empty="nan")


def merge_stored_partials_global(stored: DataFrame) -> DataFrame:
    """``(letter, n, total, pct)``: global shares from stored partials, always 26 rows.

    Each valid shard adds its total once (the largest ``total`` on its valid
    rows) and its count for each letter it sent. ``pct`` is 0 for letters never
    seen and NaN everywhere when the summed total is 0.
    """
    valid = latest_partials(stored)
    entry = F.when(F.col("letter").isin(*ALPHABET), F.struct("letter", "n"))
    per_shard = valid.groupBy("shard").agg(
        F.max("total").alias("_shard_total"),
        F.map_from_entries(F.collect_list(entry)).alias("_counts"),
    )
    sums = [F.coalesce(F.sum(F.col("_counts")[F.lit(c)]), F.lit(0)).cast("long").alias(c) for c in ALPHABET]
    wide = per_shard.agg(F.coalesce(F.sum("_shard_total"), F.lit(0)).cast("long").alias("total"), *sums)
    rows = F.array(*[F.struct(F.lit(c).alias("letter"), F.col(c).alias("n")) for c in ALPHABET])
    long = wide.select(F.inline(rows), "total")
    return long.select("letter", "n", "total", percent("n", "total", "nan").alias("pct"))
