"""The training-data operators applied to a folder of tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charstats.llm import boilerplate, decontamination, language, mixing, repeats, simhash, token_counts, training_order, urls, vectors, whitening
from charstats.plans.tables import DOCUMENTS, PAGES, table_path
from charstats.plans.workspace import scratch_path

BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
WHITENED_COMPONENTS = 4

LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
LONG_DOCUMENT_WORDS = 1000
ADDRESS_RULES = [
    urls.ListedRule("allow", "org", "/"),
    urls.ListedRule("block", "example.org", "/es/"),
    urls.ListedRule("block", "example.org", "/en/1"),
    urls.ListedRule("allow", "com", "/fr/"),
    urls.ListedRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that language profiles never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = _table(spark, tables_dir, DOCUMENTS)
    profiles = language.learn_profiles(docs.where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), language.language_column("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, DOCUMENTS), shingle=3, radius=2)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def document_mix(docs: DataFrame) -> DataFrame:
    """Documents mixed by length, then language, then source, long ones as much as short ones."""
    length = F.when(mixing.count_words("text") >= LONG_DOCUMENT_WORDS, "long").otherwise("short")
    levels = {"domain": length, "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, {"lang": LANGUAGE_WEIGHTS})


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of the mix, once for every epoch that a document is read in."""
    return document_mix(_table(spark, tables_dir, DOCUMENTS)).select("doc_id", "epoch", "lang", "source")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return decontamination.leaked_items(_table(spark, tables_dir, DOCUMENTS), _table(spark, tables_dir, BENCHMARK))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere too are removed.

    In ``text``, what a cut leaves of a character shows as U+FFFD; the hash is
    that of the exact bytes.
    """
    rows = repeats.without_repeats(_table(spark, tables_dir, DOCUMENTS), threshold=400)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def documents_in_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token sequences in training order; a row for each sequence."""
    return training_order.write_training_order(_table(spark, tables_dir, DOCUMENTS), scratch_path(spark, "training-order"))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page without the lines that its site repeats."""
    pages = boilerplate.without_boilerplate(boilerplate.page_text(_table(spark, tables_dir, PAGES)))
    return pages.select("page_id", "host", "n_dropped", F.array_join("lines", "\n").alias("text"))


def judged_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its address alone."""
    pages = _table(spark, tables_dir, PAGES).select("page_id", "url")
    return urls.judged(pages, ADDRESS_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it is too long for the context.

    ``vocabularies`` is the folder with the tokenizer's file, by default ``$TOKENIZER_DIR``.
    """
    model = os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    counted = token_counts.with_token_counts(_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text"), model)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens").withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every embedding, with its squared distance from the mean times n squared.

    A distance that does not fit in 64 bits is NULL. A component along which
    all vectors agree has no whitened value (NULL).
    """
    embeddings = _table(spark, tables_dir, EMBEDDINGS).where(vectors.is_finite("embedding"))
    rows = embeddings.select("vec_id", vectors.fixed_point("embedding").alias("x"))
    fitted = whitening.fit_whitening(rows)
    n, sums = F.lit(fitted.n), F.array(*map(F.lit, fitted.sums)).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda c, s: (n * F.coalesce(c, F.lit(0)) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained[:WHITENED_COMPONENTS]]).cast("array<double>")
    parts = F.arrays_zip(fitted.column("x", WHITENED_COMPONENTS).alias("whitened"), explained.alias("explained"))
    found = rows.select("vec_id", deviation.try_cast("bigint").alias("deviation"), F.posexplode(parts).alias("at", "part"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.cast("long").alias("n"),
        "deviation",
        F.nanvl("part.whitened", F.lit(None)).alias("whitened"),
        "part.explained",
        F.lit(fitted.identity_error(WHITENED_COMPONENTS)).alias("identity_error"),
    )
