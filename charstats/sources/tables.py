"""Reading tables of text, pruned to the columns a job needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A Parquet table with only ``columns`` read."""
    df = spark.read.parquet(path)
    return df if columns is None else df.select(*columns)
