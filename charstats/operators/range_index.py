"""Letter counts of any part of a file from stored running totals.

The index holds, for each block of a file, the letters before it. The letters in
a range are those before its end less those before its start, so it costs two
look-ups and the reading of two partial blocks, however long the range is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from charstats.functions.text import ALPHABET
from charstats.operators.frequency import with_percent, with_total
from charstats.plans.workspace import ensure_checkpoint_dir, require_new_output
from charstats.sources.ranges import read_ranges
from charstats.sources.storage import located

BLOCK_BYTES = 1 << 16
#: Blocks whose totals run on from one another in one task.
_SEGMENT = 1024


def _letters(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return counts[65:91] + counts[97:123]


def _vectors(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(ALPHABET), rows.ravel())


def _running(*keys: str, order: str) -> Column:
    """The sum of the vectors in ``n`` over all earlier rows of a key, letter by letter."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.array(*[F.coalesce(F.sum(F.col("n")[i]).over(earlier), F.lit(0)) for i in range(len(ALPHABET))])


def write_range_index(spark: SparkSession, path: str, index_path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Store the running letter totals of every file under ``path`` at ``index_path``, which must not exist.

    Letters are the bytes of A-Z and a-z. The files are read once, large ones by
    many tasks, and the index has 26 numbers for each block of ``block_bytes``
    (a power of 2 up to 4 MB).
    """
    require_new_output(spark, index_path)
    ensure_checkpoint_dir(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, content in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), batch["content"]):
                data = content.as_buffer()
                counts = np.array([_letters(data[at : at + block_bytes]) for at in range(0, len(data), block_bytes)])
                blocks = start // block_bytes + np.arange(len(counts))
                yield pa.record_batch([pa.array([file] * len(counts)), pa.array(blocks), _vectors(counts)], names=["file", "block", "n"])

    counts = read_ranges(spark, path).mapInArrow(count, "file string, block bigint, n array<bigint>")
    counts = counts.withColumn("segment", F.floor(F.col("block") / _SEGMENT)).checkpoint()
    # No task adds up all blocks of a large file: blocks run on within a segment, and segments within the file.
    within = counts.select("file", "segment", "block", _running("file", "segment", order="block").alias("within"))
    segments = counts.groupBy("file", "segment").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(ALPHABET))]).alias("n"))
    segments = segments.select("file", "segment", _running("file", order="segment").alias("earlier"))
    before = F.zip_with("within", "earlier", lambda a, b: a + b).alias("before")
    within.join(segments, ["file", "segment"]).select("file", "block", F.lit(block_bytes).alias("block_bytes"), before).write.parquet(index_path)


def _with_partial_blocks(edges: DataFrame) -> DataFrame:
    """Each edge's letters before its position: those before its block and those of the block up to it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file: tuple = (None, None)
        for batch in batches:
            found = []
            for file, at, block, size, before in zip(*(batch[c].to_pylist() for c in ("file", "at", "block", "block_bytes", "before"))):
                if file != open_file[0]:
                    store, path = located(file)
                    open_file = file, store.open_input_file(path)
                found.append(np.array(before) + _letters(open_file[1].read_at(at - block * size, block * size)))
            kept = [batch[c] for c in ("file", "start", "stop", "sign")]
            if found:
                yield pa.record_batch([*kept, _vectors(np.array(found))], names=["file", "start", "stop", "sign", "n"])

    return edges.mapInArrow(read, "file string, start bigint, stop bigint, sign int, n array<bigint>")


def range_letter_shares(index: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(file, start, stop, letter, n, total, pct)``: the letters in each of the ``ranges`` ``(file, start, stop)``.

    A range holds the bytes from ``start`` (the first byte of a file is 0) up to,
    not including, ``stop``. Equal ranges are one; one without letters, empty or
    not within an indexed file has no row. Files must be as they were when the
    index (read from where :func:`write_range_index` wrote it) was made.
    """
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(sign).alias("sign")) for c, sign in (("start", -1), ("stop", 1))])
    wanted = ranges.where("0 <= start and start < stop").select("file", "start", "stop").distinct()
    edges = wanted.select("*", F.explode(ends).alias("end")).select("file", "start", "stop", "end.*")
    size = index.select("block_bytes").first()
    if size is None:
        return ranges.sparkSession.createDataFrame([], "file string, start bigint, stop bigint, letter string, n bigint, total bigint, pct double")
    # An end at a block's border belongs to the block before it, which is there even at the end of the file.
    edges = edges.withColumn("block", F.floor(F.greatest(F.col("at") - 1, F.lit(0)) / size.block_bytes))
    placed = edges.join(index, ["file", "block"]).sortWithinPartitions("file", "at")
    letters = _with_partial_blocks(placed).select("file", "start", "stop", "sign", F.posexplode("n").alias("at", "n"))
    counts = letters.groupBy("file", "start", "stop", "at").agg(F.sum(F.col("sign") * F.col("n")).alias("n"), F.count("*").alias("ends"))
    counts = counts.where("ends = 2 and n > 0").select("file", "start", "stop", F.char(F.col("at") + ord("a")).alias("letter"), "n")
    return with_percent(with_total(counts, by=["file", "start", "stop"]))
