"""Queries over ``corpus_lines``: text files as read one line at a time.

Each function takes a session and the folder holding the tables, and returns
a DataFrame. A row's ``file`` is the text file it came from; NULL text adds
nothing and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from charstats.functions.text import month_start_utc
from charstats.operators import chars as char_ops
from charstats.operators import counts as count_ops
from charstats.operators import histograms as hist_ops
from charstats.operators.deviation import mix_change, mix_deviation
from charstats.operators.frequency import frequency_map, letter_frequency, with_percent, with_total
from charstats.operators.kernels import letter_pair_counts, wide_character_counts
from charstats.operators.partials import shard_partials
from charstats.operators.saved_counts import TOTAL_KEY, parse_count_lines
from charstats.plans import jobs
from charstats.plans.tables import CORPUS_LINES, LINE_VERSIONS, table_path
from charstats.plans.workspace import ensure_checkpoint_dir, require_new_output, scratch_path
from charstats.sinks.report import write_counts
from charstats.sources.files import read_count_lines, read_counts
from charstats.sources.tables import read_table


def lines_table(spark: SparkSession, tables_dir: str, columns=("file", "text")) -> DataFrame:
    return read_table(spark, table_path(tables_dir, CORPUS_LINES), list(columns))


def letter_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each letter's count and percent share of all letters in the corpus lines."""
    return letter_frequency(lines_table(spark, tables_dir, ["text"]), "text")


def letter_shares_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares of each file against the file's own letter total; letters seen only."""
    return letter_frequency(lines_table(spark, tables_dir), "text", by=["file"])


def letter_shares_by_file_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 26 letters of every file, zeros included, also for files without letters."""
    return letter_frequency(lines_table(spark, tables_dir), "text", by=["file"], dense=True, on_empty="zero")


def letter_shares_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares per UTC calendar month of file modification time."""
    lines = lines_table(spark, tables_dir, ["modified", "text"])
    monthly = lines.select(month_start_utc("modified").alias("month"), "text")
    return letter_frequency(monthly, "text", by=["month"])


def letter_shares_by_source_file_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares per file and UTC month of writing, over every version of a growing file's lines."""
    lines = read_table(spark, table_path(tables_dir, LINE_VERSIONS), ["file", "written", "text"])
    monthly = lines.select("file", month_start_utc("written").alias("month"), "text")
    return letter_frequency(monthly, "text", by=["file", "month"])


def letter_shares_arrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The letter shares of all lines, folded from one histogram of their UTF-8 bytes."""
    histogram = hist_ops.utf8_byte_histogram(lines_table(spark, tables_dir, ["text"]), "text")
    return with_percent(with_total(hist_ops.fold_histogram(histogram)))


def file_letter_mix_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each file's letters would have to change for its mix to be that of the whole corpus."""
    return mix_deviation(lines_table(spark, tables_dir), "text", "file")


def line_version_month_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each growing file's letter mix of a month is from its mix of the month before."""
    lines = read_table(spark, table_path(tables_dir, LINE_VERSIONS), ["file", "written", "text"])
    return mix_change(lines.select("file", month_start_utc("written").alias("month"), "text"), "text", "file", "month")


def letter_pair_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each pair of neighbouring letters in the corpus lines."""
    return with_percent(with_total(letter_pair_counts(lines_table(spark, tables_dir, ["text"]), "text")))


def characters_beyond_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every character that letter counting leaves out, by count, and the number of files that hold it.

    There are at most 1.1 million different characters, so ranking them takes
    one small task, whatever the size of the corpus.
    """
    by_file = wide_character_counts(lines_table(spark, tables_dir), "text", by=["file"])
    counts = by_file.groupBy("code").agg(F.sum("n").alias("n"), F.count("*").alias("files"))
    # The byte-order mark in front is dropped in decoding, so that one in the text is not.
    character = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex("code"), 8, "0"))), "UTF-32").alias("character")
    return counts.select(character, F.col("code").cast("int").alias("code"), "n", "files", F.rank().over(Window.orderBy(F.desc("n"))).alias("rank"))


def letter_shares_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares with full Unicode lower-casing before the a-z filter."""
    return letter_frequency(lines_table(spark, tables_dir, ["text"]), "text", fold="unicode")


def letter_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of ASCII letters in all line text, as one row (0 when there are none)."""
    return count_ops.letter_total(lines_table(spark, tables_dir, ["text"]), "text")


def letter_total_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of ASCII letters of each file, 0 for files without letters."""
    return count_ops.letter_total(lines_table(spark, tables_dir), "text", by=["file"])


def share_map_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's letter shares as one map from letter to percent, keys sorted."""
    freq = letter_frequency(lines_table(spark, tables_dir), "text", by=["file"])
    return frequency_map(freq, by=["file"])


def export_letter_counts(counts: DataFrame, counts_path: str, total_path: str) -> None:
    """Save letter counts and their total as ``key<TAB>count`` lines for a later job.

    The letter lines go to ``counts_path`` and the single total line (key
    ``0``) to ``total_path``; both folders must not exist yet.
    """
    spark = counts.sparkSession
    require_new_output(spark, counts_path, total_path)
    ensure_checkpoint_dir(spark)
    small = counts.select(F.col("letter").alias("key"), "n").checkpoint(eager=True)
    total = small.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).select(F.lit(TOTAL_KEY).alias("key"), "n")
    write_counts(small, counts_path)
    write_counts(total, total_path)


def export_letter_counts_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the corpus letter counts and total as ``key<TAB>count`` lines and reads them back.

    Returns ``(key, n, line)`` as parsed from the written files.
    """
    out = scratch_path(spark, "letter-counts")
    counts_path, total_path = f"{out}/counts", f"{out}/total"
    export_letter_counts(count_ops.letter_counts(lines_table(spark, tables_dir, ["text"]), "text"), counts_path, total_path)
    written = read_count_lines(spark, counts_path).unionByName(read_count_lines(spark, total_path))
    return parse_count_lines(written, "line").select("key", "n", "line")


def two_job_letter_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares in two jobs: the first saves the letter total, the second reads it back.

    The first job writes the total as a ``0<TAB>total`` line; the second counts
    the letters and attaches the stored total to every count, the way a total
    computed by an earlier run is reused. Returns ``(letter, n, total, pct)``.
    """
    text = lines_table(spark, tables_dir, ["text"])
    total_path = scratch_path(spark, "letter-total")
    total = count_ops.letter_total(text, "text").select(F.lit(TOTAL_KEY).alias("key"), F.col("total").alias("n"))
    write_counts(total, total_path)
    stored = read_counts(spark, total_path).where(F.col("well_formed") & (F.col("key") == TOTAL_KEY))
    stored_total = stored.agg(F.sum("n").cast("long").alias("total"))
    counts = count_ops.letter_counts(text, "text")
    return with_percent(with_total(counts, total=stored_total))


def explode_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code point of every line, with the line's file and offset."""
    lines = lines_table(spark, tables_dir, ["file", "offset", "text"])
    return char_ops.explode_chars(lines, "text", by=["file", "offset"])


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: letters only, letters lower-cased, ASCII only, and Unicode-folded a-z."""
    lines = lines_table(spark, tables_dir, ["file", "offset", "text"])
    return char_ops.normalize_text(lines, "text", keep=["file", "offset"])


def ascii_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive count of every ASCII character over all line text."""
    return hist_ops.ascii_histogram(lines_table(spark, tables_dir, ["text"]), "text")


def ascii_histogram_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive count of every ASCII character in each file's lines."""
    return hist_ops.ascii_histogram(lines_table(spark, tables_dir), "text", by=["file"])


def utf8_byte_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every byte value of the UTF-8 encoding of all line text."""
    return hist_ops.utf8_byte_histogram(lines_table(spark, tables_dir, ["text"]), "text")


def shard_partials_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file (the shard): each letter seen beside the file's letter total."""
    lines = lines_table(spark, tables_dir).withColumnRenamed("file", "shard")
    return shard_partials(lines, "text", shard="shard")


def shard_partials_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file (the shard): all 26 letters, zeros included, beside the file's letter total."""
    lines = lines_table(spark, tables_dir).withColumnRenamed("file", "shard")
    return shard_partials(lines, "text", shard="shard", dense=True)


def two_pass_letter_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-pass job over the corpus lines, written as ``a<TAB>7.83%`` report lines."""
    out = scratch_path(spark, "two-pass-report")
    return jobs.two_pass_share_report(spark, table_path(tables_dir, CORPUS_LINES), out, 1, input_format="parquet")


def split_partials_sparse_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-pass job with sparse per-file partials, written as report lines."""
    out = scratch_path(spark, "sparse-partials-report")
    return jobs.split_partials_share_report(spark, table_path(tables_dir, CORPUS_LINES), out, 1, dense=False, input_format="parquet")


def split_partials_dense_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-pass job with dense per-file partials, always 26 report lines."""
    out = scratch_path(spark, "dense-partials-report")
    return jobs.split_partials_share_report(spark, table_path(tables_dir, CORPUS_LINES), out, 1, dense=True, input_format="parquet")


def rdd_letter_share_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares as ``(100 * n) / total``, saved as tuple lines and printed as six-decimal lines."""
    out = scratch_path(spark, "tuple-report")
    return jobs.rdd_share_outputs(spark, table_path(tables_dir, CORPUS_LINES), out, input_format="parquet")

