"""Judging web addresses by a list of rules, and by rules mined from the addresses it judges.

A listed rule covers a host with all its subdomains and the paths that start
with the rule's. Addresses that no listed rule covers are judged by association
rules: combinations of address parts that went together with one verdict often
and reliably enough among those that the list does cover.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charstats.llm.stored import stored

_VERDICT = "verdict="


class ListedRule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_verdict(host: str, path: str, rules: Sequence[ListedRule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that covers the address; NULL without one."""
    covering = [
        F.when(
            F.endswith(F.concat(F.lit("."), F.col(host)), F.lit(f".{r.host}")) & F.startswith(F.col(path), F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    ]
    return F.coalesce(*covering, F.lit(None).cast("struct<rule: string, verdict: string>"))


def address_parts(host: Column | str, path: Column | str) -> Column:
    """The distinct parts of an address: its host's words and its folders.

    Digits are left out of folders, so that numbered pages share a part.
    """
    words = F.transform(F.split(host, r"[.\-]"), lambda word: F.concat(F.lit("word:"), word))
    folders = F.transform(F.split(F.regexp_replace(path, r"\d+", ""), "/"), lambda folder: F.concat(F.lit("folder:"), folder))
    return F.array_distinct(F.filter(F.concat(words, folders), lambda part: ~F.endswith(part, F.lit(":"))))


def mined_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """``(id, verdict, confidence, parts)``: part combinations of ``labelled`` (``parts, verdict``) that predict a verdict.

    A combination occurs together with its verdict in at least ``support`` of
    all rows, and in at least ``confidence`` of those that have the
    combination.
    """
    baskets = labelled.select(F.array_append("parts", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT)))
    verdict = F.replace(F.col("consequent")[0], F.lit(_VERDICT), F.lit(""))
    return rules.select(F.xxhash64("antecedent").alias("id"), verdict.alias("verdict"), "confidence", F.col("antecedent").alias("parts"))


def judged(
    pages: DataFrame,
    rules: Sequence[ListedRule],
    default: str = "allow",
    support: float = 0.01,
    confidence: float = 0.9,
    url: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added, in place of any columns of these names.

    ``rule`` is the listed rule that decided, or NULL. Otherwise the mined rule
    with the highest confidence decides (of equals the one of most parts, then
    the verdict that sorts last), or ``default`` if none fits. An address without
    ``://``, or a NULL one, has an empty host and path.
    """
    located = pages.withColumns({"host": url_host(url), "path": url_path(url)}).withColumn("_judged_listed", listed_verdict("host", "path", rules))
    known = located.select(address_parts("host", "path").alias("parts"), "_judged_listed.verdict")
    mined = stored(mined_rules(known.where("verdict is not null"), support, confidence), "mined-rules")

    # An inverted index from parts to rules: a rule fits if all its parts are found.
    index = mined.select("id", "verdict", "confidence", F.size("parts").alias("size"), F.explode("parts").alias("part"))
    # Pages of one site and folder differ in numbers only, and are judged once.
    open_parts = known.where("verdict is null").select("parts").distinct().select("parts", F.explode("parts").alias("part"))
    fitting = open_parts.join(index, "part").groupBy("parts", "id", "verdict", "confidence", "size").agg(F.count("*").alias("found")).where("found = size")
    best = fitting.groupBy(F.col("parts").alias("_judged_parts")).agg(F.max(F.struct("confidence", "size", "verdict"))["verdict"].alias("_judged_mined"))

    located = located.withColumn("_judged_parts", F.when(F.col("_judged_listed").isNull(), address_parts("host", "path")))
    matched = located.join(stored(best, "mined-verdicts"), "_judged_parts", "left")
    verdict = F.coalesce("_judged_listed.verdict", "_judged_mined", F.lit(default))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return matched.select(*kept, "host", "path", F.col("_judged_listed.rule").alias("rule"), verdict.alias("verdict"))
