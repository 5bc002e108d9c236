"""Intermediate results written once to the shared folder and read back.

Reading a written table cuts the lineage: a lost executor costs a re-read, not
a recomputation, and a result used twice is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from charstats.plans.workspace import remove_made, scratch_path

#: The tables written in each of the open :func:`working_tables` blocks, outermost first.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def stored(df: DataFrame, name: str, outlives: bool = False) -> DataFrame:
    """``df`` written as Parquet below the shared working folder, then read from there.

    In a :func:`working_tables` block the table is removed at its end;
    ``outlives`` keeps it beyond the innermost one.
    """
    path = scratch_path(df.sparkSession, name)
    blocks = _blocks.get()[: -1 if outlives else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored inside once the block ends.

    They stay until then, so that work lost with an executor can be done again.
    Whatever is used afterwards must be stored with ``outlives`` or written
    elsewhere.
    """
    made: list[str] = []
    token = _blocks.set((*_blocks.get(), made))
    try:
        yield
    finally:
        _blocks.reset(token)
        remove_made(spark, made)
