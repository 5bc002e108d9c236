"""Streaming and incremental queries over the corpus tables.

Each function reads its table as a stream (every file already there arrives, in
as many micro-batches as the source makes), runs the query until all available
input is processed, and returns the state of the stored table. Working files go
below the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from charstats.plans.tables import CORPUS_LINES, LETTER_PARTIALS, LINE_VERSIONS, table_path
from charstats.plans.workspace import scratch_path
from charstats.streaming import running, upsert

SHARES_SCHEMA = "letter string, n bigint, total bigint, pct double"
FILE_SHARES_SCHEMA = "file string, letter string, n bigint, total bigint, pct double"
FILE_COUNTS_SCHEMA = "file string, letter string, n bigint, total bigint"
PARTIALS_SCHEMA = "shard bigint, attempt int, letter string, n bigint, total bigint, written timestamp"


def _run(rows: DataFrame, start: Callable, state: Callable, schema: str) -> DataFrame:
    """Stream ``rows`` into a new stored table and return its state, also if there were none."""
    spark = rows.sparkSession
    base = scratch_path(spark, "streamed")
    start(rows, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    result = state(spark, f"{base}/table")
    return spark.createDataFrame([], schema) if result is None else result


def _stream(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    return running.read_line_stream(spark, table_path(tables_dir, table)).select(*columns)


def streaming_letter_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running letter shares over the corpus lines read as a stream."""
    lines = _stream(spark, tables_dir, CORPUS_LINES, "text")
    return _run(lines, running.start_letter_shares, running.letter_shares, SHARES_SCHEMA)


def streaming_letter_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file letter counts and shares kept current over the corpus lines read as a stream."""
    lines = _stream(spark, tables_dir, CORPUS_LINES, "file", "text")
    return _run(lines, running.start_letter_counts_by_file, running.file_letter_shares, FILE_SHARES_SCHEMA)


def incremental_file_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-file letter counts over delivered lines, each (file, offset) counted once."""
    lines = _stream(spark, tables_dir, CORPUS_LINES, "file", "offset", "text")
    return _run(lines, running.start_distinct_line_counts, running.distinct_line_counts, FILE_COUNTS_SCHEMA)


def revised_file_letter_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's letter shares over its lines as last edited, kept current while edits arrive."""
    lines = _stream(spark, tables_dir, LINE_VERSIONS, "file", "line_no", "version", "text")
    return _run(lines, running.start_revised_lines, running.revised_file_shares, FILE_SHARES_SCHEMA)


def upsert_shard_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered shard partials merged into a stored table, the latest attempt of each shard kept."""
    partials = _stream(spark, tables_dir, LETTER_PARTIALS, *upsert.PARTIAL_COLUMNS)
    return _run(partials, upsert.start_partials_upsert, upsert.stored_partials, PARTIALS_SCHEMA)
