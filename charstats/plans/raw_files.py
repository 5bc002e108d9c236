"""Queries over raw file listings: ``corpus_blobs`` (bytes) and ``corpus_files`` (decoded text).

Hidden paths (a component starting with '_' or '.') are listings' leftovers
such as ``_SUCCESS``; the byte histograms count them like any file, the
letter-share jobs leave them out, as a folder scan would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charstats.functions.numbers import percent
from charstats.functions.text import is_hidden_path
from charstats.operators import histograms as hist_ops
from charstats.operators.counts import complete_alphabet
from charstats.operators.frequency import frequency_map, letter_frequency, with_total
from charstats.operators.utf8 import utf8_report
from charstats.plans import jobs
from charstats.plans.tables import CORPUS_BLOBS, CORPUS_FILES, table_path
from charstats.plans.workspace import ensure_checkpoint_dir, require_new_output, scratch_path
from charstats.sinks.report import format_report
from charstats.sources.tables import read_table


def blobs_table(spark: SparkSession, tables_dir: str, columns=("path", "content")) -> DataFrame:
    return read_table(spark, table_path(tables_dir, CORPUS_BLOBS), list(columns))


def visible_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-hidden raw files with content."""
    blobs = blobs_table(spark, tables_dir)
    return blobs.where(~is_hidden_path("path") & (F.length("content") > 0))


def byte_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every byte value over the raw content of all files, hidden ones included."""
    return hist_ops.byte_histogram(blobs_table(spark, tables_dir, ["content"]), "content")


def byte_histogram_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every byte value in each raw file."""
    return hist_ops.byte_histogram(blobs_table(spark, tables_dir), "content", by=["path"])


def fold_byte_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter counts from the byte histogram: each letter's upper- plus lower-case byte counts."""
    return hist_ops.fold_histogram(byte_histogram(spark, tables_dir))


def ascii_histogram_share_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ASCII byte histogram of all visible files folded to letters, as one map of shares.

    Bytes 0x80-0xFF are skipped; each letter byte counts once in the total.
    Always 26 keys; every value is 0 when there is no letter byte. Printed too.
    """
    hist = hist_ops.byte_histogram(visible_blobs(spark, tables_dir), "content")
    ascii_only = hist.where(F.col("byte") < 128)
    counts = complete_alphabet(hist_ops.fold_histogram(ascii_only))
    freq = with_total(counts).withColumn("pct", percent("n", "total", "zero"))
    ensure_checkpoint_dir(spark)
    shares = frequency_map(freq).checkpoint(eager=True)
    for row in shares.toLocalIterator():
        print(dict(row["freq"]))
    return shares


def byte_scan_letter_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-byte job over all visible files: 26 lines like ``a: 7.827812 %``, printed in order."""
    return jobs.byte_scan_share_report(spark, table_path(tables_dir, CORPUS_BLOBS), input_format="parquet")


def byte_letter_share_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-byte job per visible non-empty file: 26 rows each, NaN shares without letter bytes."""
    freq = jobs.byte_letter_frequency(visible_blobs(spark, tables_dir), by=["path"], dense=True, on_empty="nan")
    return format_report(freq, "plain")


def utf8_validation(blobs: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """``(path, bytes, valid)`` for visible non-empty files; invalid paths optionally written out.

    The quarantine list is written as text lines, one path per line, to a
    folder that must not exist yet.
    """
    visible = blobs.where(~is_hidden_path("path") & (F.length("content") > 0))
    report = utf8_report(visible)
    if quarantine_path is not None:
        require_new_output(blobs.sparkSession, quarantine_path)
        # Two uses of one pass over the files; the report itself is small.
        ensure_checkpoint_dir(blobs.sparkSession)
        report = report.checkpoint(eager=True)
        report.where(~F.col("valid")).select("path").write.text(quarantine_path)
    return report


def utf8_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed UTF-8 check of every visible raw file, after gzip decompression."""
    return utf8_validation(blobs_table(spark, tables_dir), scratch_path(spark, "utf8-quarantine"))


def files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, table_path(tables_dir, CORPUS_FILES), ["file", "text"])
    return files.where(~is_hidden_path("file"))


def whole_file_letter_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-file job over all visible files: 26 lines like ``a: 7.83% count: N``, printed."""
    return jobs.whole_file_counts_report(spark, table_path(tables_dir, CORPUS_FILES), input_format="parquet")


def whole_file_letter_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-file job per visible file: 26 Unicode-folded rows each, with count lines."""
    freq = letter_frequency(files_table(spark, tables_dir), "text", by=["file"], fold="unicode", dense=True, on_empty="zero")
    return format_report(freq, "counts")

