"""How far one letter mix is from another: of a group and the whole, of a month and the one before, of a file's two parts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from charstats.functions.text import ALPHABET
from charstats.operators.counts import complete_alphabet, letter_counts
from charstats.operators.frequency import with_percent, with_total
from charstats.operators.kernels import letter_vector
from charstats.plans.workspace import ensure_checkpoint_dir

#: Bytes of a file whose lines one task adds up.
_SEGMENT_BYTES = 1 << 20
#: Gains that differ by less, as a share, are equal.
_EQUAL = 1e-9
_LETTERS = pa.list_(pa.int64())
_CUTS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("gain", pa.float64()), ("before", _LETTERS), ("after", _LETTERS)])


def mix_deviation(df: DataFrame, col: str, by: str) -> DataFrame:
    """``(by, total, deviation)`` of each group with at least one letter.

    ``deviation`` is half the sum of the absolute differences between the
    group's and the overall share of each letter, in percent: 0 for the same
    mix, 100 for no letter in common. It finds text in another language, encoded
    data and damaged files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # At most 26 rows for each group, used twice.
    counts = letter_counts(df, col, by=[by]).checkpoint()
    overall = complete_alphabet(counts.groupBy("letter").agg(F.sum("n").alias("n")))
    overall = with_percent(with_total(overall)).select("letter", F.col("pct").alias("overall"))
    shares = with_percent(with_total(complete_alphabet(counts, by=[by]), by=[by])).where("total > 0")
    apart = F.sum(F.abs(F.col("pct") - F.col("overall"))) / 2
    return shares.join(F.broadcast(overall), "letter").groupBy(by, "total").agg(apart.alias("deviation"))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda n, c: n + c)


def _apart(a: Column, b: Column) -> Column:
    """Half the sum of the absolute differences of two mixes, each given as 26 letter counts, in percent."""

    def shares(counts: Column) -> Column:
        total = _total(counts)
        return F.transform(counts, lambda c: c / total * 100)

    return F.aggregate(F.zip_with(shares(a), shares(b), lambda x, y: F.abs(x - y)), F.lit(0.0), lambda n, d: n + d) / 2


def mix_change(df: DataFrame, col: str, by: str, period: str) -> DataFrame:
    """``(by, period, previous, total, deviation)``: how far a group's letter mix is from its last earlier one.

    Each of a group's periods with letters is compared with the latest one before
    it that has letters, however long ago; the first has no row. ``deviation`` is
    as in :func:`mix_deviation`.
    """
    counts = letter_counts(df, col, by=[by, period])
    found = F.map_from_entries(F.collect_list(F.struct("letter", "n")))
    mixes = counts.groupBy(by, period).agg(F.sum("n").alias("total"), found.alias("_n"))
    vector = F.transform(F.array(*map(F.lit, ALPHABET)), lambda letter: F.coalesce(F.col("_n")[letter], F.lit(0)))
    order = Window.partitionBy(by).orderBy(period)
    mixes = mixes.withColumn("_n", vector).withColumns({"previous": F.lag(period).over(order), "_before": F.lag("_n").over(order)})
    return mixes.where("previous is not null").select(by, period, "previous", "total", _apart(F.col("_n"), F.col("_before")).alias("deviation"))


def _information(counts: np.ndarray) -> np.ndarray:
    """The sum of ``x ln(x / total)`` over each row's letter counts; absent letters add 0."""
    shares = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return (counts * np.log(np.where(counts > 0, shares, 1))).sum(axis=-1)


def _best_cuts(lines: pa.Table, segment: pa.Table, penalty: float) -> pa.Table:
    """The cuts of one segment whose gain is its highest, and high enough; ``segment`` has the file's letters before it and in all."""
    size = len(ALPHABET)
    if not (lines.num_rows and segment.num_rows):
        return _CUTS.empty_table()
    offsets = lines["offset"].to_numpy()
    order = np.argsort(offsets)
    counts = lines["n"].combine_chunks().flatten().to_numpy().reshape(-1, size)[order]
    earlier, whole = (np.array(segment[name][0].as_py()) for name in ("earlier", "whole"))
    before = earlier + np.cumsum(counts, axis=0) - counts
    gain = _information(before) + _information(whole - before) - _information(whole)
    best = np.flatnonzero((gain > penalty * np.log(max(whole.sum(), 1))) & (gain >= gain.max() * (1 - _EQUAL)))
    files = lines["file"].combine_chunks().take(pa.array(np.zeros(len(best), np.int64)))
    ends = np.arange(len(best) + 1, dtype=np.int32) * size
    parts = [pa.ListArray.from_arrays(ends, part.ravel()) for part in (before[best], whole - before[best])]
    return pa.table([files, offsets[order][best], gain[best], *parts], schema=_CUTS)


def change_points(lines: DataFrame, col: str = "text", file: str = "file", offset: str = "offset", penalty: float = 13.0) -> DataFrame:
    """``(file, offset, gain, deviation)``: the line from which a file's letter mix is a different one.

    Each file is cut before the line where its two parts, each with a mix of its
    own, explain its letters best. ``gain`` is how much more likely they are so
    (as a logarithm), and files where it is at most ``penalty`` times the
    logarithm of their letters have no row: the mix is the same throughout. Of
    equal cuts the first counts. ``deviation`` is how far apart the two mixes are,
    in percent. An offset must not occur twice in a file.

    A large file's lines are not added up by one task but in segments, each of
    which starts from the letters of those before it.
    """
    segment = F.floor(F.col(offset) / _SEGMENT_BYTES).alias("segment")
    counted = lines.select(F.col(file).alias("file"), F.col(offset).cast("long").alias("offset"), segment, letter_vector(col).alias("n"))
    letters = range(len(ALPHABET))
    totals = counted.groupBy("file", "segment").agg(F.array(*[F.sum(F.col("n")[i]) for i in letters]).alias("n"))
    everywhere = Window.partitionBy("file")
    before = everywhere.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.array(*[F.coalesce(F.sum(F.col("n")[i]).over(before), F.lit(0)) for i in letters])
    totals = totals.select("file", "segment", earlier.alias("earlier"), F.array(*[F.sum(F.col("n")[i]).over(everywhere) for i in letters]).alias("whole"))
    # The totals are read again under column names of their own, as both sides come from the same lines.
    totals = totals.toDF("in_file", "in_segment", "earlier", "whole")

    schema = "file string, offset bigint, gain double, before array<bigint>, after array<bigint>"
    in_segments = counted.groupBy("file", "segment").cogroup(totals.groupBy("in_file", "in_segment"))
    cuts = in_segments.applyInArrow(lambda lines, segment: _best_cuts(lines, segment, penalty), schema)
    cuts = cuts.withColumn("best", F.max("gain").over(Window.partitionBy("file"))).where(F.col("gain") >= F.col("best") * (1 - _EQUAL))
    first = cuts.groupBy("file").agg(F.min_by(F.struct("offset", "gain", "before", "after"), "offset").alias("cut"))
    return first.select("file", "cut.offset", "cut.gain", _apart(F.col("cut.before"), F.col("cut.after")).alias("deviation"))
