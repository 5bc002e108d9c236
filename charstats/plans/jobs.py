"""End-to-end letter-frequency jobs: read an input, compute, write and print.

Each job takes an input path and an output path. Inputs are either a folder
of text files (``input_format='text'``, scanned as lines or whole files) or a
Parquet table with the text in a column (``input_format='parquet'``). The
result has at most 26 rows, so it is computed once and checkpointed to the
shared checkpoint folder; the written files and the returned DataFrame both
come from that one computation, and nothing is left beside the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charstats.functions.numbers import percent, percent_scaled_first, plain_line, tuple_line
from charstats.functions.text import is_hidden_path
from charstats.operators.counts import complete_alphabet, letter_counts
from charstats.operators.frequency import letter_frequency, with_total
from charstats.operators.partials import merge_partials, shard_partials
from charstats.plans.workspace import ensure_checkpoint_dir, require_new_output
from charstats.sinks.report import format_report, show_report, write_report
from charstats.sources.files import read_lines
from charstats.sources.ranges import read_ranges
from charstats.sources.tables import read_table


def load_lines(spark: SparkSession, input_path: str, input_format: str = "text", file: str = "file", text: str = "text") -> DataFrame:
    """``(file, text)`` from a folder of text files or a Parquet table of lines."""
    if input_format == "text":
        return read_lines(spark, input_path)
    if input_format == "parquet":
        table = read_table(spark, input_path, [file, text])
        return table.select(F.col(file).alias("file"), F.col(text).alias("text"))
    raise ValueError(f"input_format must be 'text' or 'parquet', not {input_format!r}")


def load_files(spark: SparkSession, input_path: str, input_format: str = "text", file: str = "file", text: str = "text") -> DataFrame:
    """``(file, text)``: whole files of any size, hidden paths left out.

    Files of a folder come in pieces that split no character, so that a large one
    is read by many tasks; those of a table are one row each.
    """
    if input_format == "text":
        pieces = read_ranges(spark, input_path, decompress=True, whole_characters=True)
        return pieces.select("file", F.col("content").cast("string").alias("text"))
    if input_format == "parquet":
        table = read_table(spark, input_path, [file, text])
        visible = table.where(~is_hidden_path(file))
        return visible.select(F.col(file).alias("file"), F.col(text).alias("text"))
    raise ValueError(f"input_format must be 'text' or 'parquet', not {input_format!r}")


def load_blobs(spark: SparkSession, input_path: str, input_format: str = "binary", path: str = "path", content: str = "content") -> DataFrame:
    """``(path, content)``: the bytes of non-empty files, hidden paths left out; those of a folder in pieces."""
    if input_format == "binary":
        return read_ranges(spark, input_path).select(F.col("file").alias("path"), "content")
    if input_format == "parquet":
        table = read_table(spark, input_path, [path, content])
        visible = table.where(~is_hidden_path(path) & (F.length(content) > 0))
        return visible.select(F.col(path).alias("path"), F.col(content).alias("content"))
    raise ValueError(f"input_format must be 'binary' or 'parquet', not {input_format!r}")


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def two_pass_share_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    reducers: int = 1,
    input_format: str = "text",
) -> DataFrame:
    """Each letter's share of all letters, written as ``a<TAB>7.83%`` lines.

    Classically two jobs, one for the total and one for the shares; here one
    scan, where the total comes from the counts by a window over at most 26
    rows. Lines go to at most ``reducers`` files, each sorted by letter.
    Returns ``(letter, n, total, pct, line)``.
    """
    require_new_output(spark, output_path)
    lines = load_lines(spark, input_path, input_format)
    report = _materialise(format_report(letter_frequency(lines, "text"), "tsv"))
    write_report(report, output_path, reducers)
    return report


def split_partials_share_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    reducers: int = 1,
    dense: bool = False,
    input_format: str = "text",
) -> DataFrame:
    """The one-pass job: per-shard partials (a shard is a file) merged per letter.

    Sparse partials hold the letters a shard saw beside its total, so a letter
    is divided only by the totals of shards containing it. Dense partials hold
    all 26 letters, which makes the merge the global share and the result
    always 26 rows (NaN shares when there is no letter). Written as
    ``a<TAB>7.83%`` lines; returns ``(letter, n, total, pct, line)``.
    """
    require_new_output(spark, output_path)
    lines = load_lines(spark, input_path, input_format)
    merged = merge_partials(shard_partials(lines, "text", shard="file", dense=dense), on_empty="nan")
    if dense:
        filled = complete_alphabet(merged, values=("n", "total"))
        merged = filled.withColumn("pct", percent("n", "total", "nan"))
    report = _materialise(format_report(merged.select("letter", "n", "total", "pct"), "tsv"))
    write_report(report, output_path, reducers)
    return report


def rdd_share_outputs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    out: Callable[[str], None] = print,
) -> DataFrame:
    """Shares as ``(100 * n) / total``, saved as tuple lines and printed as six-decimal lines.

    Returns ``(letter, n, total, pct, tuple_line, console_line)``.
    """
    require_new_output(spark, output_path)
    lines = load_lines(spark, input_path, input_format)
    counts = with_total(letter_counts(lines, "text"))
    freq = counts.withColumn("pct", percent_scaled_first("n", "total"))
    result = _materialise(
        freq.withColumn("tuple_line", tuple_line("letter", "pct")).withColumn("console_line", plain_line("letter", "pct"))
    )
    result.select("tuple_line").write.text(output_path)
    show_report(result, line="console_line", out=out)
    return result


def whole_file_counts_report(
    spark: SparkSession,
    input_path: str,
    input_format: str = "text",
    out: Callable[[str], None] = print,
) -> DataFrame:
    """Whole files, Unicode lower-cased, counted for all 26 letters; prints ``a: 7.83% count: N``.

    Returns ``(letter, n, total, pct, line)``; ``pct`` is 0 when there is no letter.
    """
    files = load_files(spark, input_path, input_format)
    freq = letter_frequency(files, "text", fold="unicode", dense=True, on_empty="zero")
    report = _materialise(format_report(freq, "counts"))
    show_report(report, out=out)
    return report


def byte_scan_share_report(
    spark: SparkSession,
    input_path: str,
    input_format: str = "binary",
    out: Callable[[str], None] = print,
) -> DataFrame:
    """Raw bytes: the 52 ASCII letter bytes folded to 26 letters; prints ``a: 7.827812 %``.

    Every other byte value, 0x00 and 0xFF included, is not a letter. Input files
    are only read. Returns ``(letter, n, total, pct, line)`` with NaN shares when
    there is no letter byte.
    """
    blobs = load_blobs(spark, input_path, input_format)
    freq = byte_letter_frequency(blobs, dense=True, on_empty="nan")
    report = _materialise(format_report(freq, "plain"))
    show_report(report, out=out)
    return report


def byte_letter_frequency(blobs: DataFrame, content: str = "content", by=(), dense: bool = True, on_empty: str = "nan") -> DataFrame:
    """Letter frequency over raw bytes: 0x41-0x5A and 0x61-0x7A are letters, and no others."""
    return letter_frequency(blobs, content, by=by, dense=dense, on_empty=on_empty)
