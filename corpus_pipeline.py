"""From raw documents to token sequences in training order, in five stages.

Each stage is stored before the next one reads it, so a stage that fails can be
run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charstats.llm import decontamination, language, simhash, training_order
from charstats.llm.queries import BENCHMARK, document_mix, is_held_out
from charstats.llm.stored import stored, working_tables
from charstats.plans.tables import DOCUMENTS, table_path
from charstats.plans.workspace import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and name the language of those that have no label.

    A text that shares no n-gram with any known language has score 0.
    """
    profiles = language.learn_profiles(docs.where(~is_held_out()))
    found = F.array(language.language_column("text", profiles))
    # A filter on the prediction would have it made twice; an empty array drops the row as well.
    recognised = docs.select("*", F.explode(F.filter(found, lambda f: f["score"] > 0)).alias("_found"))
    return recognised.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle=3, radius=2)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(tables_dir, BENCHMARK)))


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the target weights; one that is read in several epochs appears as often."""
    return document_mix(docs).select(*docs.columns)


def token_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token sequences, and return where each one lies."""
    return training_order.write_training_order(docs, scratch_path(spark, "training-order"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmark_items),
    ("mix", target_mix),
    ("token sequences", token_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; only what each stage returns is kept, not its working tables."""
    docs = spark.read.parquet(table_path(tables_dir, DOCUMENTS))
    for name, stage in STAGES:
        with working_tables(spark):
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"), outlives=True)
    return docs
