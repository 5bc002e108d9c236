"""Upserts of delivered shard partials into a stored table keyed by shard and letter.

For each shard the table's state is exactly the rows of the highest attempt
delivered: a later attempt replaces all of the shard's earlier rows, also letters
it did not send; a lower attempt arriving later replaces nothing; re-sent rows
change nothing. So the state does not depend on how rows were split into batches,
on their order or on repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from charstats.operators.partials import latest_partials
from charstats.streaming.changes import ChangeTable
from charstats.streaming.running import start_appending

PARTIAL_COLUMNS = ["shard", "attempt", "letter", "n", "total", "written"]


def upsert_partials(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Apply one batch of partials to the stored table at ``table_path``; doing it again changes nothing."""
    ChangeTable(spark, table_path).append(batch.select(*PARTIAL_COLUMNS))


def start_partials_upsert(partials: DataFrame, table_path: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Upsert a stream of delivered partials into the stored table, one micro-batch at a time."""
    return start_appending(partials.select(*PARTIAL_COLUMNS), table_path, checkpoint_dir, **trigger)


def stored_partials(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table's current state: the latest attempt of each shard, each (shard, letter) once."""
    changes = ChangeTable(spark, table_path).changes()
    return None if changes is None else latest_partials(changes)
