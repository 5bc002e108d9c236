"""Report lines, and writing results as text part files.

Writers use Spark's default save mode, which fails when the output folder
already exists, so a finished result is never overwritten by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charstats.functions.numbers import counts_line, plain_line, tsv_line, tuple_line

STYLES = ("tsv", "plain", "counts", "tuple")


def report_line(style: str, letter: str = "letter", pct: str = "pct", n: str = "n"):
    """The column expression of one report line in ``style``.

    ``tsv``: ``a<TAB>3.13%`` (half up from the shortest decimal form);
    ``plain``: ``a: 7.827812 %`` and ``counts``: ``a: 7.83% count: 1``
    (correctly rounded, ties to even); ``tuple``: ``('a', 3.125)`` (shortest
    decimal that reads back as the value).
    """
    if style == "tsv":
        return tsv_line(letter, pct)
    if style == "plain":
        return plain_line(letter, pct)
    if style == "counts":
        return counts_line(letter, pct, n)
    if style == "tuple":
        return tuple_line(letter, pct)
    raise ValueError(f"style must be one of {STYLES}, not {style!r}")


def format_report(freq: DataFrame, style: str = "tsv", name: str = "line") -> DataFrame:
    """``freq`` with one more column, the report line in ``style``."""
    return freq.withColumn(name, report_line(style))


def write_report(report: DataFrame, path: str, num_files: int = 1, key: str = "letter", line: str = "line") -> None:
    """Write the report lines as text part files in a new folder ``path``.

    The lines are spread over at most ``num_files`` files by ``key``, each key
    in exactly one file and each file sorted by key. Fails if ``path`` exists.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    spread = report.repartition(num_files, key).sortWithinPartitions(key)
    spread.select(line).write.text(path)


def write_counts(counts: DataFrame, path: str, key: str = "key", n: str = "n", num_files: int = 1) -> None:
    """Save ``key<TAB>count`` lines that :func:`charstats.sources.read_counts` reads back.

    Counts are written in plain decimal digits. Fails if ``path`` exists.
    """
    lines = counts.select(F.col(key).cast("string").alias("_k"), F.concat_ws("\t", F.col(key), F.col(n).cast("string")).alias("line"))
    lines.repartition(num_files, "_k").sortWithinPartitions("_k").select("line").write.text(path)


def show_report(report: DataFrame, order: Sequence[str] = ("letter",), line: str = "line", out=print) -> None:
    """Print the report lines in ``order`` on the driver.

    Meant for small final results such as the 26 letter lines; rows are
    fetched one partition at a time.
    """
    for row in report.orderBy(*order).select(line).toLocalIterator():
        out(row[line])
