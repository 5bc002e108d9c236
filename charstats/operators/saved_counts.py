"""Saved ``key<TAB>count`` lines, as a counting run leaves them, read back as typed rows.

A line is well-formed when, after removing one trailing carriage return, it
splits at TAB into at least two fields and the second field is an optional
sign followed by ASCII digits within the signed 64-bit range. The first field
is the key exactly as written; later fields are ignored; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charstats.functions.numbers import percent
from charstats.functions.text import as_column

# The key under which a run saves its letter total.
TOTAL_KEY = "0"


def parse_count_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``, ``n`` and ``well_formed`` to every row; ``key`` and ``n`` are NULL when malformed."""
    raw = as_column(line)
    stripped = F.when(raw.endswith("\r"), F.expr(f"substring(`{line}`, 1, char_length(`{line}`) - 1)")).otherwise(raw)
    fields = F.split(stripped, "\t", -1)
    second = F.get(fields, 1)
    number = F.when(second.rlike("\\A[+-]?[0-9]+\\z"), second.try_cast("long"))
    ok = (F.size(fields) >= 2) & number.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return df.select(
        "*",
        F.when(ok, F.get(fields, 0)).alias("key"),
        F.when(ok, number).alias("n"),
        ok.alias("well_formed"),
    )


def well_formed_counts(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """``(keep..., key, n)``: one row per well-formed line, repeats kept."""
    parsed = parse_count_lines(df, line)
    return parsed.where("well_formed").select(*keep, "key", "n")


def malformed_count_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """``(keep..., line)``: the lines that are not well-formed, exactly as stored."""
    parsed = parse_count_lines(df, line)
    return parsed.where(~F.col("well_formed")).select(*keep, line)


def run_of(path: str = "path") -> tuple:
    """The run folder of a saved file and the kind of file it is.

    A run writes its total to ``RUN/out_temp/part-r-00000`` and its letter
    counts to files under ``RUN/counts/``.
    """
    p = F.col(path)
    run = F.regexp_extract(p, "^(.*)/(out_temp|counts)/[^/]+$", 1)
    is_total = p.rlike("/out_temp/part-r-00000$")
    is_counts = p.rlike("/counts/[^/]+$")
    return run, is_total, is_counts


def stored_total_shares(saved: DataFrame, path: str = "path", line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Per run, each key's summed count over the run's separately saved total.

    Returns ``(shares, failed)``. ``shares`` is ``(run, letter, n, total, pct)``
    with ``pct`` NULL when the total is 0; the total is taken as saved, so
    shares need not add to 100. A run with any malformed line, without its
    total file, or with a sum beyond 64 bits, fails as a whole: it has no rows
    in ``shares`` and one row in ``failed`` as ``(run, reason)``.

    The lines are scanned once. They are first aggregated per run, file kind
    and key (a partial aggregate in every task); the run-level outcome is then
    a window over those few rows per run, so a run with very many lines costs
    no more than any other.
    """
    run, is_total, is_counts = run_of(path)
    parsed = parse_count_lines(saved.select(path, line), line).select(
        run.alias("run"), is_total.alias("_is_total"), is_counts.alias("_is_counts"), "key", "n", "well_formed"
    )
    per_key = parsed.groupBy("run", "_is_total", "_is_counts", "key").agg(
        F.sum(F.col("n").cast("decimal(20,0)")).alias("n"), F.bool_or(~F.col("well_formed")).alias("_bad")
    )
    runs = Window.partitionBy("run")
    total = F.sum(F.when(F.col("_is_total"), F.col("n"))).over(runs)
    fits = F.col("n").isNull() | F.col("n").try_cast("long").isNotNull()
    per_run = per_key.withColumn("total", total).select(
        "*",
        F.bool_or("_bad").over(runs).alias("_run_bad"),
        F.bool_or("_is_total").over(runs).alias("_has_total"),
        F.bool_or(~fits | (F.col("total").isNotNull() & F.col("total").try_cast("long").isNull())).over(runs).alias("_too_large"),
    )
    ok = per_run.where(~F.col("_run_bad") & F.col("_has_total") & ~F.col("_too_large") & F.col("_is_counts"))
    shares = ok.select("run", F.col("key").alias("letter"), F.col("n").cast("long").alias("n"), F.col("total").cast("long").alias("total"))
    reason = F.when(F.col("_run_bad"), "malformed line").when(~F.col("_has_total"), "no total file").otherwise("sum beyond 64 bits")
    failed = per_run.where(F.col("_run_bad") | ~F.col("_has_total") | F.col("_too_large")).select("run", reason.alias("reason")).distinct()
    return shares.withColumn("pct", percent("n", "total", "null")), failed
