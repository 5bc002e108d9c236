"""Column expressions that normalise text before anything is counted.

Every function takes a column (or a column name) and returns a new column, so
they can be used inside any ``select`` and stay inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 letters that results are reported for, in report order.
ALPHABET = "abcdefghijklmnopqrstuvwxyz"

FOLDS = ("ascii", "unicode")


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def keep_letters(col: Column | str) -> Column:
    """Keep only A-Z and a-z. Accented letters are dropped, not transliterated."""
    return F.regexp_replace(as_column(col), "[^A-Za-z]+", "")


def fold_letters(col: Column | str) -> Column:
    """Letters only, lower-cased: the ASCII fold that counting uses by default.

    The filter runs before ``lower`` so that the Kelvin sign (U+212A) and the
    dotted capital I (U+0130), which lower-case to ASCII letters, are not counted.
    """
    return F.lower(keep_letters(col))


def unicode_fold_letters(col: Column | str) -> Column:
    """Lower-case by full Unicode rules first, then keep only a-z.

    Here U+212A counts as ``k`` and U+0130 as ``i``.
    """
    return F.regexp_replace(F.lower(as_column(col)), "[^a-z]+", "")


def keep_ascii(col: Column | str) -> Column:
    """Drop every character above U+007F and keep everything else as it is."""
    return F.regexp_replace(as_column(col), "[^\\x00-\\x7F]+", "")


def normalize(col: Column | str, fold: str = "ascii") -> Column:
    """The lower-case letters of a text under the chosen fold."""
    if fold == "ascii":
        return fold_letters(col)
    if fold == "unicode":
        return unicode_fold_letters(col)
    raise ValueError(f"fold must be one of {FOLDS}, not {fold!r}")


def is_hidden_path(col: Column | str) -> Column:
    """True when a component of the path starts with '_' or '.'.

    These are the names that Spark's and Hadoop's folder scans skip, such as
    ``_SUCCESS``, ``_temporary/`` and ``.crc`` files.
    """
    return as_column(col).rlike("(^|/)[_.]")


def month_start_utc(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date.

    Computed from the epoch so that the session time zone does not matter.
    """
    days = F.floor(F.unix_micros(as_column(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
