"""Queries over ``saved_counts``: the ``key<TAB>count`` lines earlier runs left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from charstats.operators import saved_counts as saved_ops
from charstats.plans.tables import SAVED_COUNTS, table_path
from charstats.plans.workspace import require_new_output, scratch_path
from charstats.sources.tables import read_table


def saved_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, SAVED_COUNTS), ["path", "line"])


def parse_saved_counts(saved: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """``(path, key, n)`` for the well-formed lines; malformed ones optionally written aside.

    The quarantine output is a Parquet folder of ``(path, line)`` that must not
    exist yet.
    """
    if quarantine_path is not None:
        require_new_output(saved.sparkSession, quarantine_path)
        saved_ops.malformed_count_lines(saved).write.parquet(quarantine_path)
    return saved_ops.well_formed_counts(saved)


def read_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the well-formed saved lines, malformed lines written to a quarantine folder."""
    return parse_saved_counts(saved_table(spark, tables_dir), scratch_path(spark, "saved-counts-quarantine"))


def validate_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed saved lines, the ones that would stop a run reading them."""
    return saved_ops.malformed_count_lines(saved_table(spark, tables_dir))


def stored_total_shares_of(saved: DataFrame, failed_path: str | None = None) -> DataFrame:
    """Per run, shares of its saved counts over its saved total; failed runs optionally written aside.

    The failed runs go to a Parquet folder of ``(run, reason)`` that must not
    exist yet.
    """
    shares, failed = saved_ops.stored_total_shares(saved)
    if failed_path is not None:
        require_new_output(saved.sparkSession, failed_path)
        failed.write.parquet(failed_path)
    return shares


def stored_total_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run, letter shares from its saved counts over its separately saved total."""
    return stored_total_shares_of(saved_table(spark, tables_dir), scratch_path(spark, "failed-runs"))
