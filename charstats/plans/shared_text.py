"""Letter shares of other text tables: documents, conversation turns and web pages.

Group values are compared exactly (case and spaces matter) and a NULL group
value forms a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from charstats.operators.frequency import letter_frequency
from charstats.operators.groups import letter_mix_groups
from charstats.plans.tables import CONVERSATIONS, DOCUMENTS, PAGES, table_path
from charstats.sources.tables import read_table


def document_letter_shares_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares per document language: a letter-share fingerprint of each language."""
    docs = read_table(spark, table_path(tables_dir, DOCUMENTS), ["lang", "text"])
    return letter_frequency(docs, "text", by=["lang"])


def document_letter_shares_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares per document source."""
    docs = read_table(spark, table_path(tables_dir, DOCUMENTS), ["source", "text"])
    return letter_frequency(docs, "text", by=["source"])


def document_letter_shares_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 26 letters of every document, zeros included; a repeated id's texts count together."""
    docs = read_table(spark, table_path(tables_dir, DOCUMENTS), ["doc_id", "text"])
    return letter_frequency(docs, "text", by=["doc_id"], dense=True, on_empty="zero")


def conversation_letter_shares_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares of conversation turns per speaker role, repeated turns included."""
    turns = read_table(spark, table_path(tables_dir, CONVERSATIONS), ["role", "text"])
    return letter_frequency(turns, "text", by=["role"])


def page_html_letter_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter shares over raw page HTML, markup and entity names included."""
    pages = read_table(spark, table_path(tables_dir, PAGES), ["html"])
    return letter_frequency(pages, "html")


def document_letter_mix_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sorted into four groups of similar letter mix, which tends to show their language."""
    docs = read_table(spark, table_path(tables_dir, DOCUMENTS), ["doc_id", "text"])
    return letter_mix_groups(docs, "doc_id", groups=4)
