"""Counting the bytes of Arrow batches with NumPy, the fast path for histograms and letters.

Each batch of a text or binary column is counted byte by byte from its value
buffer, a few MB at a time. It yields a few rows for each group it holds, and
Spark adds up these partial counts with an ordinary aggregate, so the work is
partitioned and shuffled by Spark as usual.

Counting UTF-8 bytes counts ASCII characters exactly, since every byte of a
longer sequence is 0x80 or above. Lower-casing by Unicode rules makes ASCII
letters of only two more characters, which are found by their bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charstats.functions.text import as_column

# Shipped to Python workers by value: executors need only NumPy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE = "_value"
_SLICE = 4 << 20
_ALPHABET = [chr(c) for c in range(ord("a"), ord("z") + 1)]
#: The letter's place in the alphabet for each byte; 26 for all others.
_LETTER_CODES = np.array([_ALPHABET.index(chr(b).lower()) if b < 128 and chr(b).isalpha() else 26 for b in range(256)])
#: Characters beyond ASCII whose lower-case form has an ASCII letter: Kelvin sign, capital I with dot.
_UNICODE_LETTERS = {"k": "\u212a".encode(), "i": "\u0130".encode()}


def _bytes_of(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated value bytes and the position where each row ends; NULL counts as empty."""
    if array.null_count:
        array = pc.fill_null(array, "" if pa.types.is_string(array.type) or pa.types.is_large_string(array.type) else b"")
    large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    offsets = np.frombuffer(array.buffers()[1], dtype=np.int64 if large else np.int32)[array.offset : array.offset + len(array) + 1]
    buffer = array.buffers()[2]
    data = np.zeros(0, np.uint8) if buffer is None else np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[1:].astype(np.int64) - offsets[0]


def _groups_of(batch: pa.RecordBatch, by: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group number, and a row of each group. NULL is a value like any other."""
    codes = np.zeros(batch.num_rows, np.int64)
    for name in by:
        values = pc.dictionary_encode(batch[name], null_encoding="encode")
        codes = np.unique(codes * max(len(values.dictionary), 1) + values.indices.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    _, rows, groups = np.unique(codes, return_index=True, return_inverse=True)
    return groups, rows


def _slices(data: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The data a few MB at a time: where the slice starts, its bytes, and the group of each byte."""
    starts = np.concatenate(([0], ends[:-1]))
    for start in range(0, len(data), _SLICE):
        stop = min(start + _SLICE, len(data))
        rows = slice(np.searchsorted(ends, start, "right"), np.searchsorted(starts, stop, "left"))
        lengths = np.minimum(ends[rows], stop) - np.maximum(starts[rows], start)
        yield start, data[start:stop], np.repeat(groups[rows], lengths)


def _byte_counts(data: np.ndarray, ends: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    counts = np.zeros(n_groups * 256, np.int64)
    for _, part, owners in _slices(data, ends, groups):
        counts += np.bincount(owners * 256 + part if n_groups > 1 else part, minlength=len(counts))
    return counts.reshape(n_groups, 256)


def _letter_counts(data: np.ndarray, ends: np.ndarray, groups: np.ndarray, n_groups: int, unicode: bool) -> np.ndarray:
    counts = _byte_counts(data, ends, groups, n_groups)
    letters = counts[:, 65:91] + counts[:, 97:123]
    for letter, sequence in _UNICODE_LETTERS.items() if unicode else ():
        at = np.flatnonzero(data[: len(data) - len(sequence) + 1] == sequence[0])
        for i, byte in enumerate(sequence[1:], 1):
            at = at[data[at + i] == byte]
        letters[:, _ALPHABET.index(letter)] += np.bincount(groups[np.searchsorted(ends, at, "right")], minlength=n_groups)
    return letters


def _pair_counts(data: np.ndarray, ends: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Counts of two letters that follow each other in a row; the last byte of a slice is paired with the next slice's first."""
    size = len(_ALPHABET)
    counts = np.zeros(n_groups * size**2, np.int64)
    for start, part, owners in _slices(data, ends, groups):
        codes = _LETTER_CODES[data[start : start + len(part) + 1]]
        first, second = codes[:-1], codes[1:]
        joined = (first < size) & (second < size)
        last = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, start + len(joined), "right")] - 1 - start
        joined[last] = False
        counts += np.bincount((owners[: len(joined)] * size**2 + first * size + second)[joined], minlength=len(counts))
    return counts.reshape(n_groups, size**2)


def _wide_characters(data: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups, code points and counts of the characters beyond ASCII, a few MB of text at a time."""
    for start, part, owners in _slices(data, ends, groups):
        at = np.flatnonzero(part >= 0xC0)
        lead = part[at].astype(np.int64)
        codes = lead & np.where(lead < 0xE0, 0x1F, np.where(lead < 0xF0, 0x0F, 0x07))
        for i, smallest in enumerate((0xC0, 0xE0, 0xF0), 1):
            follows = lead >= smallest
            codes[follows] = codes[follows] << 6 | data[start + at[follows] + i] & 0x3F
        found, n = np.unique(owners[at] << 21 | codes, return_counts=True)
        yield found >> 21, found & 0x1FFFFF, n


def _count_batches(
    batches: Iterator[pa.RecordBatch], by: list[str], count: Callable, labels: pa.Array, names: list[str], keep_groups: bool
) -> Iterator[pa.RecordBatch]:
    """Rows ``(by..., label, n)`` of the counts above zero; with ``keep_groups`` a group without any has a NULL label."""
    for batch in batches:
        if batch.num_rows:
            data, ends = _bytes_of(batch[_VALUE])
            groups, rows = _groups_of(batch, by)
            counts = count(data, ends, groups, len(rows))
            owner, label = np.nonzero(counts)
            n = counts[owner, label]
            found = labels.take(pa.array(label))
            if keep_groups:
                empty = np.flatnonzero(~counts.any(axis=1))
                owner, n = np.concatenate((owner, empty)), np.concatenate((n, np.zeros(len(empty), np.int64)))
                found = pa.concat_arrays([found, pa.nulls(len(empty), labels.type)])
            keys = [batch[name].take(pa.array(rows[owner])) for name in by]
            yield pa.record_batch([*keys, found, pa.array(n)], names=names)


def _partial_counts(
    df: DataFrame, col: Column | str, by: Sequence[str], count: Callable, labels: pa.Array, label: T.StructField, keep_groups: bool = False
) -> DataFrame:
    by = list(by)
    narrowed = df.select(*by, as_column(col).alias(_VALUE))
    schema = T.StructType([*(narrowed.schema[b] for b in by), label, T.StructField("n", T.LongType())])
    return narrowed.mapInArrow(lambda batches: _count_batches(batches, by, count, labels, schema.names, keep_groups), schema)


def arrow_byte_histogram(df: DataFrame, col: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., byte, n)``: how often each byte value occurs in a binary column or a text's UTF-8 form."""
    labels = pa.array(range(256), pa.int32())
    partial = _partial_counts(df, col, by, _byte_counts, labels, T.StructField("byte", T.IntegerType()))
    return partial.groupBy(*by, "byte").agg(F.sum("n").alias("n"))


def partial_letter_counts(df: DataFrame, col: Column | str, by: Sequence[str] = (), fold: str = "ascii", keep_groups: bool = False) -> DataFrame:
    """``(by..., letter, n)``: letter counts per batch, not yet added up; groups and letters can repeat.

    With ``keep_groups`` a group whose rows in a batch hold no letter has one
    row with the letter '' and n 0, so that it is not lost.
    """
    unicode = fold == "unicode"
    partial = _partial_counts(
        df, col, by, lambda *args: _letter_counts(*args, unicode), pa.array(_ALPHABET), T.StructField("letter", T.StringType()), keep_groups
    )
    return partial.withColumn("letter", F.coalesce("letter", F.lit(""))) if keep_groups else partial


def letter_vector(col: Column | str) -> Column:
    """Each row's own counts of a to z, as an array of 26 numbers; all zero for NULL."""

    @F.arrow_udf("array<long>")
    def count(values: pa.Array) -> pa.Array:
        data, ends = _bytes_of(values)
        counts = _letter_counts(data, ends, np.arange(len(values)), len(values), unicode=False)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(_ALPHABET), counts.ravel())

    return count(as_column(col))


def arrow_letter_counts(df: DataFrame, col: Column | str, by: Sequence[str] = (), fold: str = "ascii", keep_groups: bool = False) -> DataFrame:
    """``(by..., letter, n)``: the added-up counts of :func:`partial_letter_counts`."""
    return partial_letter_counts(df, col, by, fold, keep_groups).groupBy(*by, "letter").agg(F.sum("n").alias("n"))


def letter_pair_counts(df: DataFrame, col: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., pair, n)``: how often each two letters A-Z stand next to each other in a value, case ignored.

    Any other character between two letters separates them, and so does the end
    of the value. Pairs overlap: 'aaa' holds 'aa' twice.
    """
    pairs = pa.array([a + b for a in _ALPHABET for b in _ALPHABET])
    partial = _partial_counts(df, col, by, _pair_counts, pairs, T.StructField("pair", T.StringType()))
    return partial.groupBy(*by, "pair").agg(F.sum("n").alias("n"))


def wide_character_counts(df: DataFrame, col: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., code, n)``: how often each code point above U+007F occurs in a text column; nothing is normalised."""
    by = list(by)
    narrowed = df.select(*by, as_column(col).alias(_VALUE))
    schema = T.StructType([*(narrowed.schema[b] for b in by), T.StructField("code", T.LongType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                groups, rows = _groups_of(batch, by)
                for owner, code, n in _wide_characters(*_bytes_of(batch[_VALUE]), groups):
                    keys = [batch[name].take(pa.array(rows[owner])) for name in by]
                    yield pa.record_batch([*keys, pa.array(code), pa.array(n)], names=schema.names)

    return narrowed.mapInArrow(count, schema).groupBy(*by, "code").agg(F.sum("n").alias("n"))
