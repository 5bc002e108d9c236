"""Letter counts kept current over lines read as a stream.

The running counts live in Structured Streaming's state store, which is
checkpointed together with the source offsets, so a stopped query resumes where
it stopped with no line lost or counted twice. After each micro-batch the counts
that changed are appended to a :class:`ChangeTable`. A running count only grows,
so the largest stored one is the current one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from charstats.functions.text import ALPHABET
from charstats.operators.counts import complete_alphabet
from charstats.operators.frequency import with_percent, with_total
from charstats.operators.kernels import letter_vector, partial_letter_counts
from charstats.plans.workspace import is_folder
from charstats.streaming.changes import ChangeTable, stream_id

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Neighbouring lines whose state is one entry.
_PAGE_LINES = 64


def read_line_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema=None,
    recursive: bool = False,
) -> DataFrame:
    """Parquet files of lines arriving in the folder ``path``, as a stream.

    ``path`` can also be a single file, which is then all that the stream reads.
    ``recursive`` also picks up files in sub-folders (each delivery in a folder
    of its own). The schema is taken from the files already there unless it is
    given.
    """
    options = {"recursiveFileLookup": str(recursive).lower()}
    folder = path.rstrip("/")
    if not is_folder(spark, path):
        folder, _, options["pathGlobFilter"] = folder.rpartition("/")
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if schema is None:
        schema = spark.read.options(**options).parquet(folder).schema
    return spark.readStream.options(**options).schema(schema).parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on disk, for state with an entry for every line."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_appending(
    rows: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    mode: str = "append",
    merge: Callable[[DataFrame, DataFrame | None, int], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of ``rows`` to the stored table, once.

    ``merge`` makes the rows to append from the batch, what this stream has
    stored before (None at first) and the batch's number.
    """
    spark = rows.sparkSession
    table = ChangeTable(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = stream_id(spark, checkpoint_dir)
        table.append(merge(batch, table.changes(writer=writer), batch_id) if merge else batch, writer, batch_id)

    writer = rows.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(table: ChangeTable, by: list[str]) -> DataFrame | None:
    """``(by..., letter, n)``: the running counts of the stream that wrote last.

    A stream with a new checkpoint starts to count again from nothing, so its
    counts replace those of the stream before it.
    """
    changes = table.changes(last_writer=True)
    return None if changes is None else changes.groupBy(*by, "letter").agg(F.max("n").alias("n"))


def start_letter_shares(lines: DataFrame, table_path: str, checkpoint_dir: str, col: str = "text", **trigger) -> StreamingQuery:
    """Keep letter counts over a stream of lines current in a stored table."""
    counts = partial_letter_counts(lines, col).groupBy("letter").agg(F.sum("n").alias("n"))
    return start_appending(counts, table_path, checkpoint_dir, "update", **trigger)


def letter_shares(spark: SparkSession, table_path: str) -> DataFrame | None:
    """``(letter, n, total, pct)`` from the table of :func:`start_letter_shares`; None before its first batch."""
    counts = current_counts(ChangeTable(spark, table_path), [])
    return None if counts is None else with_percent(with_total(counts))


def start_letter_counts_by_file(lines: DataFrame, table_path: str, checkpoint_dir: str, col: str = "text", **trigger) -> StreamingQuery:
    """Keep letter counts per ``file`` over a stream of lines current in a stored table.

    No row is dropped for being late: counts have no event-time window. A batch
    stores only the counts that it changed.
    """
    counts = partial_letter_counts(lines, col, by=["file"]).groupBy("file", "letter").agg(F.sum("n").alias("n"))
    return start_appending(counts, table_path, checkpoint_dir, "update", **trigger)


def file_letter_shares(spark: SparkSession, table_path: str) -> DataFrame | None:
    """``(file, letter, n, total, pct)`` from the table of :func:`start_letter_counts_by_file`."""
    counts = current_counts(ChangeTable(spark, table_path), ["file"])
    return None if counts is None else with_percent(with_total(counts, by=["file"]))


def start_distinct_line_counts(
    lines: DataFrame, table_path: str, checkpoint_dir: str, col: str = "text", key=("file", "offset"), **trigger
) -> StreamingQuery:
    """Keep letter counts per ``file`` over lines delivered in batches, each line counted once.

    A line is identified by ``key``; one delivered again, in the same or any
    later batch, is not counted again. The keys seen are kept in the state
    store, on disk: one entry for every line.
    """
    spark = lines.sparkSession
    counts = partial_letter_counts(lines.dropDuplicates(list(key)), col, by=["file"], keep_groups=True)
    with state_on_disk(spark):
        return start_appending(counts.groupBy("file", "letter").agg(F.sum("n").alias("n")), table_path, checkpoint_dir, "update", **trigger)


def distinct_line_counts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """``(file, letter, n, total)``, 26 rows per file, from the table of :func:`start_distinct_line_counts`."""
    counts = current_counts(ChangeTable(spark, table_path), ["file"])
    return None if counts is None else with_total(complete_alphabet(counts, by=["file"]), by=["file"])


def _change_of_page(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How the new versions of a page's lines change its file's letter counts; the state is each line's last version."""
    lines, versions, counts = (np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"",) * 3))
    last = dict(zip(lines.tolist(), zip(versions.tolist(), counts.reshape(-1, len(ALPHABET)))))
    change = np.zeros(len(ALPHABET), np.int64)
    for rows in batches:
        for line, version, now in zip(rows["line_no"], rows["version"], rows["counts"]):
            known, before = last.get(line, (None, 0))
            if known is None or version > known:
                change += now - before
                last[line] = version, now
    held = list(last), [version for version, _ in last.values()], [now for _, now in last.values()]
    state.update(tuple(np.array(part, np.int64).tobytes() for part in held))
    yield pd.DataFrame({"file": [key[0]], "n": [change]})


def _new_counts(changes: DataFrame, stored: DataFrame | None, batch_id: int) -> DataFrame:
    """The counts of the files that a batch changed: the stored ones and what the batch adds to them."""
    changes = changes.groupBy("file").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(ALPHABET))]).alias("n"))
    if stored is not None:
        before = latest_counts(stored).select("file", F.col("n").alias("before"))
        added = F.when(F.col("before").isNull(), F.col("n")).otherwise(F.zip_with("n", "before", lambda a, b: a + b))
        changes = changes.join(before, "file", "left").select("file", added.alias("n"))
    return changes.select("file", F.lit(batch_id).cast("long").alias("batch"), "n")


def start_revised_lines(lines: DataFrame, table_path: str, checkpoint_dir: str, col: str = "text", **trigger) -> StreamingQuery:
    """Keep each file's letter counts over its lines as last edited, of ``(file, line_no, version, text)`` read as a stream.

    Versions may arrive in any order and any number of times; NULL text removes
    a line. The stream's state remembers the last version of each line and its
    counts, so a new version only sends on the difference. The stored table gets
    the new counts of the files that a batch changed.
    """
    page = F.floor(F.col("line_no") / _PAGE_LINES).alias("page")
    counted = lines.select("file", page, "line_no", "version", letter_vector(col).alias("counts"))
    state = "lines binary, versions binary, counts binary"
    changes = counted.groupBy("file", "page").applyInPandasWithState(_change_of_page, "file string, n array<bigint>", state, "update", "NoTimeout")
    with state_on_disk(lines.sparkSession):
        return start_appending(changes, table_path, checkpoint_dir, "update", merge=_new_counts, **trigger)


def latest_counts(stored: DataFrame) -> DataFrame:
    """``(file, batch, n)``: the counts of each file as last stored by :func:`start_revised_lines`."""
    return stored.groupBy("file").agg(F.max("batch").alias("batch"), F.max_by("n", "batch").alias("n"))


def revised_file_shares(spark: SparkSession, table_path: str) -> DataFrame | None:
    """``(file, letter, n, total, pct)``, 26 rows per file, over the current lines in the table of :func:`start_revised_lines`."""
    stored = ChangeTable(spark, table_path).changes(last_writer=True)
    if stored is None:
        return None
    letters = latest_counts(stored).select("file", F.posexplode("n").alias("at", "n"))
    return with_percent(with_total(letters.select("file", F.char(F.col("at") + ord("a")).alias("letter"), "n"), by=["file"]))
