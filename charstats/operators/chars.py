"""Character streams: one row per character or per letter of a text column.

Long values are first cut into pieces of at most ``PIECE`` characters, so that
splitting a line of 200,000 characters, or a whole file, never builds one huge
array in a task. Pieces are cut on character positions (code points for text,
bytes for binary), so no character is ever split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charstats.functions.text import FOLDS, as_column, fold_letters, keep_ascii, keep_letters, unicode_fold_letters

PIECE = 65_536


def pieces(col: Column | str, size: int = PIECE, binary: bool = False) -> Column:
    """The value as an array of consecutive pieces of at most ``size`` characters.

    Short values (the usual case) become a one-element array without further
    work. Longer strings are cut with a regular expression, which Spark compiles
    into its generated code; binary values (``binary=True``) are cut by byte
    position. NULL gives NULL.
    """
    value = as_column(col)
    length = F.length(value)
    if binary:
        starts = F.sequence(F.lit(0), F.floor((length - 1) / F.lit(size)).cast("int"))
        cut = F.transform(starts, lambda i: F.substring(value, i * F.lit(size) + F.lit(1), F.lit(size)))
    else:
        cut = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{size}}}"), 0)
    return F.when(length <= F.lit(size), F.array(value)).otherwise(cut)


def piece_rows(
    df: DataFrame, col: Column | str, by: Sequence[str] = (), keep_groups: bool = False, binary: bool = False
) -> DataFrame:
    """``(by..., _piece)``: each value cut into pieces, one row per piece.

    With ``keep_groups`` a NULL value still yields one row (with a NULL piece),
    so that groups made only of NULL values are not lost.
    """
    explode = F.explode_outer if keep_groups else F.explode
    return df.select(*by, explode(pieces(col, binary=binary)).alias("_piece"))


def char_rows(
    df: DataFrame,
    col: Column | str,
    by: Sequence[str] = (),
    transform=None,
    name: str = "ch",
    binary: bool = False,
) -> DataFrame:
    """``(by..., name)``: one row per character of ``transform(col)``.

    ``transform`` is applied to each piece (for example a character filter or
    a decoding of bytes). Empty and NULL values give no rows.
    """
    rows = piece_rows(df, col, by, binary=binary)
    piece = F.col("_piece")
    text = transform(piece) if transform is not None else piece
    # split('', '') is [''], so an empty piece would yield one empty "character".
    exploded = rows.select(*by, F.explode(F.split(text, "")).alias(name))
    return exploded.where(F.col(name) != "")


def letter_rows(
    df: DataFrame,
    col: Column | str,
    by: Sequence[str] = (),
    fold: str = "ascii",
    keep_groups: bool = False,
) -> DataFrame:
    """``(by..., letter)``: one row per letter occurrence, lower-cased by ``fold``.

    Each piece is split into characters and a character is kept when it lies in
    A-Z or a-z (a comparison of its UTF-8 bytes, so no non-ASCII character
    passes). Malformed bytes are not letters and never hide one. With the
    Unicode fold the piece is lower-cased first and only a-z is kept. With
    ``keep_groups`` every other character becomes the '' marker instead of
    being dropped, so that groups without letters survive.
    """
    if fold not in FOLDS:
        raise ValueError(f"fold must be one of {FOLDS}, not {fold!r}")
    rows = piece_rows(df, col, by, keep_groups)
    # Text read from files may hold malformed UTF-8. Splitting such bytes into
    # characters could fold an ASCII letter into a broken sequence, so broken
    # sequences become U+FFFD first; valid text is left as it is.
    piece = F.make_valid_utf8(F.col("_piece"))
    text = F.lower(piece) if fold == "unicode" else piece
    explode = F.explode_outer if keep_groups else F.explode
    chars = rows.select(*by, explode(F.split(text, "")).alias("_c"))
    c = F.col("_c")
    lower_case = (c >= F.lit("a")) & (c <= F.lit("z"))
    if fold == "ascii":
        is_letter = lower_case | ((c >= F.lit("A")) & (c <= F.lit("Z")))
        letter = F.lower(c)
    else:
        is_letter = lower_case
        letter = c
    if keep_groups:
        return chars.select(*by, F.when(is_letter, letter).otherwise(F.lit("")).alias("letter"))
    return chars.where(is_letter).select(*by, letter.alias("letter"))


def explode_chars(df: DataFrame, col: Column | str = "text", by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """``(by..., ch)``: one row per code point of the text, kept exactly as it is.

    Empty and NULL text give no rows and no row holds an empty string. In text
    read from files, a malformed byte sequence gives one U+FFFD character
    instead of merging with the character after it. ``partitions`` deals the
    rows out to so many tasks first, for a source that too few tasks can read.
    """
    if partitions is not None:
        df = df.repartition(partitions)
    return char_rows(df, col, by, transform=F.make_valid_utf8)


def normalize_text(df: DataFrame, col: Column | str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The normalised forms of each row's text, one output row per input row.

    ``letters`` keeps A-Z and a-z, ``folded`` lower-cases those, ``ascii`` drops
    everything above U+007F, and ``unicode_folded`` lower-cases by Unicode rules
    before keeping a-z.
    """
    text = as_column(col)
    return df.select(
        *keep,
        keep_letters(text).alias("letters"),
        fold_letters(text).alias("folded"),
        keep_ascii(text).alias("ascii"),
        unicode_fold_letters(text).alias("unicode_folded"),
    )
