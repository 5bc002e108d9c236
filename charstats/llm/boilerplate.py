"""Removing the lines that a site repeats on its pages.

A line is boilerplate on a host when the share of the host's pages that contain
it exceeds a ratio. Navigation, notices and footers go, and a sentence that many
sites quote stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charstats.llm.stored import stored
from charstats.llm.urls import url_host

_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
#: Tags that start or end a block of text.
_BLOCKS = (
    "address article aside blockquote body br div footer form h[1-6] head header hr html li main nav ol p pre section table td th title tr ul"
)
_BREAK = rf"(?i)\n|</?(?:{_BLOCKS.replace(' ', '|')})\b[^>]*>"


def html_lines(html: Column | str) -> Column:
    """The visible lines of a page: its text cut at line breaks and at tags that start a new block."""
    lines = F.split(F.regexp_replace(html, _HIDDEN, ""), _BREAK)

    def plain(line: Column) -> Column:
        return F.btrim(F.when(F.contains(line, F.lit("<")), F.regexp_replace(line, "<[^>]*>", "")).otherwise(line), F.lit(" \t\r\n"))

    return F.filter(F.transform(lines, plain), lambda line: line != "")


def without_boilerplate(
    pages: DataFrame, lines: str = "lines", host: str = "host", ratio: float = 0.3, least_pages: int = 2
) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of its array column ``lines``, and their number as ``n_dropped``.

    A line goes from all pages of a host if more than ``ratio`` of them contain
    it, and at least ``least_pages`` do: a line of a single page is not repeated,
    however few pages its host has. Rows with a NULL host are one host. A NULL array stays NULL, and its page still
    counts as one of the host's.
    """
    hosts = pages.select(F.coalesce(host, F.lit("")).alias("site"), F.transform(lines, lambda line: F.xxhash64(line)).alias("marks"))
    totals = hosts.groupBy("site").agg(F.count("*").alias("n_pages"))
    containing = hosts.select("site", F.explode(F.array_distinct("marks")).alias("mark")).groupBy("site", "mark").agg(F.count("*").alias("n"))
    often = containing.where(F.col("n") >= least_pages).join(totals, "site").where(F.col("n") > ratio * F.col("n_pages"))
    # At most 1 / ratio times as many as a page has lines, however large the host.
    marks = often.groupBy(F.col("site").alias("_boilerplate_site")).agg(F.collect_set("mark").alias("_boilerplate"))

    sited = pages.withColumn("_boilerplate_site", F.coalesce(host, F.lit("")))
    joined = sited.join(stored(marks, "boilerplate"), "_boilerplate_site", "left")
    cleaned = F.filter(lines, lambda line: ~F.array_contains("_boilerplate", F.xxhash64(line)))
    kept = F.when(F.col("_boilerplate").isNull(), F.col(lines)).otherwise(cleaned)
    result = joined.withColumn("_boilerplate_kept", kept)
    columns = [F.col("_boilerplate_kept").alias(c) if c == lines else F.col(c) for c in pages.columns if c != "n_dropped"]
    return result.select(*columns, (F.size(lines) - F.size("_boilerplate_kept")).alias("n_dropped"))


def page_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, host, lines)`` of raw web pages."""
    return pages.select("page_id", url_host(url).alias("host"), html_lines(html).alias("lines"))
