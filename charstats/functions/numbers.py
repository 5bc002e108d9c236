"""Shares and the text forms they are reported in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from charstats.functions.text import as_column

ON_EMPTY = ("zero", "nan", "null")


def _fallback(share: Column, on_empty: str) -> Column:
    if on_empty == "zero":
        return F.coalesce(share, F.lit(0.0))
    if on_empty == "nan":
        return F.coalesce(share, F.lit(float("nan")))
    if on_empty == "null":
        return share
    raise ValueError(f"on_empty must be one of {ON_EMPTY}, not {on_empty!r}")


def percent(n: Column | str, total: Column | str, on_empty: str = "zero") -> Column:
    """``(n / total) * 100`` in doubles.

    A zero total gives 0, NaN or NULL according to ``on_empty``; ``try_divide``
    keeps ANSI mode from raising on it.
    """
    share = F.try_divide(as_column(n).cast("double"), as_column(total)) * F.lit(100.0)
    return _fallback(share, on_empty)


def percent_scaled_first(n: Column | str, total: Column | str, on_empty: str = "zero") -> Column:
    """``(100 * n) / total`` in doubles: the other order, which can differ in the last bit."""
    share = F.try_divide(as_column(n).cast("double") * F.lit(100.0), as_column(total))
    return _fallback(share, on_empty)


def tsv_line(letter: Column | str, pct: Column | str) -> Column:
    """``a<TAB>3.13%``: two decimals, rounded half up from the shortest decimal form."""
    return F.format_string("%s\t%.2f%%", as_column(letter), as_column(pct))


def plain_line(letter: Column | str, pct: Column | str) -> Column:
    """``a: 7.827812 %``: six decimals, correctly rounded (ties to even)."""
    return F.concat(as_column(letter), F.lit(": "), F.format_number(as_column(pct), 6), F.lit(" %"))


def counts_line(letter: Column | str, pct: Column | str, n: Column | str) -> Column:
    """``a: 7.83% count: 144416``: two decimals, correctly rounded (ties to even)."""
    return F.concat(
        as_column(letter),
        F.lit(": "),
        F.format_number(as_column(pct), 2),
        F.lit("% count: "),
        as_column(n).cast("string"),
    )


def tuple_line(letter: Column | str, pct: Column | str) -> Column:
    """``('a', 7.827811561437447)``: the shortest decimal that reads back as the value."""
    return F.format_string("('%s', %s)", as_column(letter), as_column(pct).cast("string"))
