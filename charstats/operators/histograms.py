"""Histograms of characters and bytes, and their fold to letter counts.

Without Python workers, bytes are counted by decoding them as ISO-8859-1, which
maps each of the 256 byte values to the code point of the same number, so that
Spark's character functions count bytes exactly, including 0x00 and 0xFF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charstats.functions.text import as_column, keep_ascii
from charstats.operators.chars import char_rows
from charstats.operators.kernels import arrow_byte_histogram


def ascii_histogram(df: DataFrame, col: Column | str = "text", by: Sequence[str] = (), method: str = "arrow") -> DataFrame:
    """``(by..., ch, n)``: case-sensitive count of every ASCII character (U+0000-U+007F).

    Characters above U+007F are not counted; absent characters have no row.
    By default the UTF-8 bytes below 0x80 are counted, which are exactly the
    ASCII characters; ``method='builtin'`` needs no Python workers and makes a
    row of every character.
    """
    if method == "arrow":
        codes = arrow_byte_histogram(df, col, by).where(F.col("byte") < 128)
        return codes.select(*by, F.char("byte").alias("ch"), "n")
    rows = char_rows(df, col, by, transform=keep_ascii, name="ch")
    return rows.groupBy(*by, "ch").agg(F.count(F.lit(1)).alias("n"))


def byte_histogram(df: DataFrame, col: Column | str = "content", by: Sequence[str] = (), method: str = "arrow") -> DataFrame:
    """``(by..., byte, n)``: count of every byte value 0-255 of a binary column.

    Absent values have no row; empty and NULL values add nothing.
    ``method='builtin'`` needs no Python workers and makes a row of every byte.
    """
    if method == "arrow":
        return arrow_byte_histogram(df, col, by)
    latin1 = char_rows(df, col, by, transform=lambda piece: F.decode(piece, "ISO-8859-1"), name="_c", binary=True)
    return latin1.groupBy(*by, F.ascii("_c").alias("byte")).agg(F.count(F.lit(1)).alias("n"))


def utf8_byte_histogram(df: DataFrame, col: Column | str = "text", by: Sequence[str] = (), method: str = "arrow") -> DataFrame:
    """``(by..., byte, n)``: count of every byte value of the text's UTF-8 encoding."""
    if method == "arrow":
        return arrow_byte_histogram(df, col, by)
    encoded = df.select(*by, F.encode(as_column(col), "UTF-8").alias("_utf8"))
    return byte_histogram(encoded, "_utf8", by, method)


def fold_histogram(hist: DataFrame, by: Sequence[str] = (), code: str | None = None, n: str = "n") -> DataFrame:
    """``(by..., letter, n)``: letter counts from a character or byte histogram.

    Each letter's count is the sum of its upper-case (65-90) and lower-case
    (97-122) entries; everything else is ignored. ``code`` names an integer
    column of code points or byte values; by default ``byte`` is used if present,
    else the one-character column ``ch``. Letters with a zero count have no row.
    """
    if code is None:
        code_col = F.col("byte") if "byte" in hist.columns else F.ascii("ch")
    else:
        code_col = F.col(code)
    letters = hist.where(code_col.between(65, 90) | code_col.between(97, 122)).select(
        *by, F.lower(F.char(code_col)).alias("letter"), F.col(n).alias("_n")
    )
    folded = letters.groupBy(*by, "letter").agg(F.sum("_n").cast("long").alias("n"))
    return folded.where(F.col("n") > 0)
