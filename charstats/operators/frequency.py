"""Letter frequency: counts beside their group's total, and shares in percent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charstats.functions.numbers import percent
from charstats.operators.counts import letter_counts


def with_total(counts: DataFrame, by: Sequence[str] = (), n: str = "n", total: DataFrame | None = None) -> DataFrame:
    """Add ``total``, the group's summed count, beside each count.

    By default the total comes from the counts themselves, with a window over
    the group, so the input is scanned once. A group has at most 26 rows here.
    When ``total`` is given it is a DataFrame of ``(by..., total)`` computed or
    stored elsewhere, with one row per group, which is joined on the group
    columns (NULL keys match). Without ``by`` its rows are summed into one total.
    """
    if total is None:
        window = Window.partitionBy(*by) if by else Window.partitionBy()
        return counts.withColumn("total", F.sum(n).over(window).cast("long"))
    if not by:
        # One stored total for the whole input. Its rows (for example one per
        # saved part file) are summed into exactly one row, which is then
        # broadcast: its size is known whatever was passed in.
        scalar = total.agg(F.sum("total").cast("long").alias("total")).select(F.lit(0).alias("_k"), "total")
        keyed = counts.withColumn("_k", F.lit(0))
        return keyed.join(F.broadcast(scalar), "_k", "left").drop("_k")
    renamed = total.select(*[F.col(b).alias(f"_t_{b}") for b in by], F.col("total").cast("long").alias("total"))
    cond = None
    for b in by:
        c = counts[b].eqNullSafe(renamed[f"_t_{b}"])
        cond = c if cond is None else cond & c
    return counts.join(renamed, cond, "left").drop(*[f"_t_{b}" for b in by])


def with_percent(freq: DataFrame, on_empty: str = "zero", n: str = "n", total: str = "total") -> DataFrame:
    return freq.withColumn("pct", percent(n, total, on_empty))


def letter_frequency(
    df: DataFrame,
    col: Column | str = "text",
    by: Sequence[str] = (),
    fold: str = "ascii",
    dense: bool = False,
    on_empty: str = "zero",
    method: str = "arrow",
) -> DataFrame:
    """``(by..., letter, n, total, pct)``: each letter's share of its group's letters.

    The default reproduces the classic two-job answer: ASCII letters folded to
    lower case, only letters that occur, ``pct = (n / total) * 100``. ``fold``
    picks Unicode lower-casing instead, ``dense`` adds zero rows for absent
    letters (and keeps groups without letters), and ``on_empty`` says whether a
    zero total gives 0, NaN or NULL. ``method`` picks the counting kernel (see
    :func:`charstats.operators.counts.letter_counts`).
    """
    counts = letter_counts(df, col, by, fold, dense, method)
    return with_percent(with_total(counts, by), on_empty)


def frequency_map(freq: DataFrame, by: Sequence[str] = (), letter: str = "letter", pct: str = "pct") -> DataFrame:
    """``(by..., freq)``: a group's shares as one map from letter to percent, keys sorted.

    A group holds at most 26 letters, so the gathered list is small.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(letter), F.col(pct))))
    return freq.groupBy(*by).agg(F.map_from_entries(entries).alias("freq"))
