"""Queries over ``letter_partials``: per-shard summaries sent by counting tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from charstats.operators import partials as partial_ops
from charstats.plans.tables import LETTER_PARTIALS, table_path
from charstats.sources.tables import read_table

PARTIAL_COLUMNS = ["shard", "attempt", "letter", "n", "total", "written"]


def partials_table(spark: SparkSession, tables_dir: str, columns=("shard", "attempt", "letter", "n", "total")) -> DataFrame:
    return read_table(spark, table_path(tables_dir, LETTER_PARTIALS), list(columns))


def merge_partials_per_letter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per letter: summed counts over the summed totals on that letter's valid rows."""
    return partial_ops.merge_stored_partials_per_letter(partials_table(spark, tables_dir))


def merge_partials_global_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global shares: summed counts over the summed totals of all valid shards, 26 rows."""
    return partial_ops.merge_stored_partials_global(partials_table(spark, tables_dir))
