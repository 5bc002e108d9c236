"""Token sequences stored in the order in which training reads them.

Documents are tokenized and packed into sequences of equal length. A keyed
permutation of all numbers that a sequence can have gives each its place in one
global order, so the tokens are shuffled once and never counted beforehand. The
order is cut into ranges, and one task writes each range as a file of fixed
stride; slots number the sequences through all files. Training reads the files
from front to back and can resume at any slot by a seek.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from charstats.llm.shared_files import files_in, open_file, whole_file
from charstats.llm.stored import stored

TOKEN = np.dtype("<u2")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROUNDS = 4
_BATCH = 2048
#: More sequences than any input split can hold.
_PER_SPLIT = 1 << 32


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index below ``size``: a keyed permutation of 0 to ``size - 1``.

    A Feistel network permutes the numbers of an even count of bits; a result
    that is no slot goes through it again until it is one.
    """
    half = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = index.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for step in range(_ROUNDS):
            mixed = (right + np.uint64((key * _ROUNDS + step) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _packed(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int) -> Iterator[pa.RecordBatch]:
    """The sequences of one input split, in the order of its documents."""
    encoding = _encoding(ranks)
    end = encoding.n_vocab
    if end > np.iinfo(TOKEN).max:
        raise ValueError("token ids must fit in 16 bits")
    part, done = TaskContext.get().partitionId(), 0
    tokens, owners, taken = np.zeros(0, TOKEN), np.zeros(0, np.int64), 0
    sources: list = []

    def sequences(count: int, real: int) -> pa.RecordBatch:
        nonlocal tokens, owners, done, sources
        rows = tokens[: count * length].reshape(count, length)
        held = owners[: count * length].reshape(count, length)
        firsts = np.concatenate((np.ones((count, 1), bool), held[:, 1:] != held[:, :-1]), axis=1)
        ids = [[sources[i] for i in row[first]] for row, first in zip(held, firsts)]
        lengths = np.full(count, length)
        lengths[-1] = real
        columns = {
            "part": pa.array(np.full(count, part)),
            "at": pa.array(np.arange(done, done + count)),
            "n_tokens": pa.array(lengths),
            "doc_ids": pa.array(ids, pa.list_(pa.int64())),
            "tokens": pa.array([row.tobytes() for row in rows], pa.binary()),
        }
        batch = pa.RecordBatch.from_pydict(columns)
        tokens, owners, done = tokens[count * length :], owners[count * length :], done + count
        if len(owners):
            sources, owners = sources[owners[0] :], owners - owners[0]
        else:
            sources = []
        return batch

    pending: list[np.ndarray] = []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            encoded = encoding.encode_to_numpy(text.as_py(), disallowed_special=()).astype(TOKEN)
            pending.append(np.append(encoded, TOKEN.type(end)))
            sources.append(doc_id)
            taken += len(pending[-1])
            if taken >= _BATCH * length or len(pending) >= _BATCH:
                first = len(sources) - len(pending)
                owners = np.concatenate([owners, np.repeat(np.arange(first, len(sources)), [len(p) for p in pending])])
                tokens, pending, taken = np.concatenate([tokens, *pending]), [], 0
                if len(tokens) >= length:
                    yield sequences(len(tokens) // length, length)
    first = len(sources) - len(pending)
    owners = np.concatenate([owners, np.repeat(np.arange(first, len(sources)), [len(p) for p in pending])]).astype(np.int64)
    tokens = np.concatenate([tokens, *pending])
    if len(tokens):
        real = (len(tokens) - 1) % length + 1
        fill = length - real
        tokens = np.append(tokens, np.full(fill, end, TOKEN))
        owners = np.append(owners, np.full(fill, owners[-1]))
        yield sequences(len(tokens) // length, real)


def packed_sequences(docs: DataFrame, vocabulary: str, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(part, at, n_tokens, doc_ids, tokens)``: documents packed into sequences of ``length`` tokens.

    ``vocabulary`` is a file of byte-pair ranks; the first id it leaves free
    ends each document. Documents follow each other across sequences; only the
    last sequence of an input split is filled up with end tokens, which
    ``n_tokens`` leaves out. ``part`` and ``at`` number the splits and their
    sequences. NULL and empty texts give nothing.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text != ''")
    return rows.mapInArrow(lambda batches: _packed(batches, ranks.value, length), "part long, at long, n_tokens long, doc_ids array<long>, tokens binary")


def _write_range(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the one range of the order that a task holds, and pass on where each sequence lies."""
    batches = (b for b in batches if b.num_rows)
    batch = next(batches, None)
    if batch is None:
        return
    number, written = TaskContext.get().partitionId(), 0
    with whole_file(f"{folder}/{_file_name(number)}") as out:
        while batch is not None:
            for tokens in batch["tokens"]:
                out.write(tokens.as_buffer())
            at = np.arange(written, written + batch.num_rows)
            columns = [pa.array(np.full(len(at), number)), pa.array(at), batch["n_tokens"], batch["doc_ids"]]
            yield pa.record_batch(columns, names=["number", "at", "n_tokens", "doc_ids"])
            written += batch.num_rows
            batch = next(batches, None)


def _file_name(number: int) -> str:
    return f"sequences-{number:08d}.bin"


def write_training_order(
    docs: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    length: int = 2048,
    files: int | None = None,
    key: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write ``docs`` to ``folder`` as sequences in training order, and return where each one lies.

    The result has a row per sequence: ``slot`` (0, 1, 2, ... in reading
    order), ``file``, ``offset`` in bytes, ``n_tokens`` and the ``doc_ids`` of the
    documents it holds parts of. A sequence has ``length`` little-endian 16-bit
    ids. There are about as many ``files`` as asked for, by default as many as
    the input has splits, of about equal size. ``vocabulary`` defaults to a file
    of the folder that TOKENIZER_DIR names. ``folder`` must be on a file system
    that every task can open. No text, no file.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    sequences = packed_sequences(docs, vocabulary, length, doc_id, text)
    splits = max(sequences.rdd.getNumPartitions(), 1)
    files = files or splits
    size = splits * _PER_SPLIT

    @arrow_udf("long")
    def place(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), size, key))

    placed = sequences.select(place(F.col("part") * _PER_SPLIT + F.col("at")).alias("place"), "n_tokens", "doc_ids", "tokens")
    ranges = placed.repartitionById(files, F.expr(f"cast(place div {-(-size // files)} as int)")).sortWithinPartitions("place")
    written = stored(ranges.mapInArrow(lambda batches: _write_range(batches, folder), "number long, at long, n_tokens long, doc_ids array<long>"), "slots")
    # A row for each file.
    counts = written.groupBy("number").agg(F.count("*").alias("n"))
    starts = counts.select("number", (F.sum("n").over(Window.orderBy("number")) - F.col("n")).alias("start"))
    name = F.format_string("sequences-%08d.bin", "number")
    return written.join(starts, "number").select(
        (F.col("start") + F.col("at")).alias("slot"), name.alias("file"), (F.col("at") * (length * TOKEN.itemsize)).alias("offset"), "n_tokens", "doc_ids"
    )


def read_sequences(folder: str, start: int = 0, length: int = 2048) -> Iterator[np.ndarray]:
    """The tokens of all sequences from slot ``start`` on, read front to back."""
    stride = length * TOKEN.itemsize
    for path, size in files_in(folder):
        if start * stride < size:
            with open_file(path) as file:
                file.seek(start * stride)
                while tokens := file.read(stride):
                    yield np.frombuffer(tokens, TOKEN)
        start = max(start - size // stride, 0)
