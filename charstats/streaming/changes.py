"""A stored table kept as appended changes, for exactly-once batch merges.

Each batch appends only its changed rows, in a folder of its own that Spark's
job commit completes with ``_SUCCESS``; a folder without it is an interrupted
write and is ignored. The folder's name holds the table's own version and which
batch of which writer it is, so a batch that is replayed after a stop changes
nothing, and batches of any other writer are never taken for it. What the
changes add up to is resolved when the table is read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from charstats.plans.workspace import list_dir, path_exists

_NAME = re.compile(r"v(\d{12})-([0-9a-f]{16})-(\d+)-(changes|whole)-[0-9a-f]{12}")


class Commit(NamedTuple):
    version: int
    writer: str
    batch: int
    kind: str
    name: str


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a stream keeps across restarts, and that a new checkpoint changes."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def _key(writer: str) -> str:
    return hashlib.sha256(writer.encode()).hexdigest()[:16]


class ChangeTable:
    """A table at ``path``, written by one batch after another."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> list[Commit]:
        """The completed writes since the table was last compacted, oldest first."""
        found = []
        for name in list_dir(self.spark, self.path):
            m = _NAME.fullmatch(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(Commit(int(m[1]), m[2], int(m[3]), m[4], name))
        return sorted(found)

    def _write(self, rows: DataFrame, writer: str, batch: int, kind: str) -> None:
        version = max((c.version for c in self.commits()), default=-1) + 1
        rows.write.parquet(f"{self.path}/v{version:012d}-{writer}-{batch}-{kind}-{uuid.uuid4().hex[:12]}")

    def append(self, rows: DataFrame, writer: str | None = None, batch: int = 0) -> bool:
        """Add ``rows``; False, and nothing written, if ``writer`` has already added this batch.

        Without a writer the rows are always added. One batch is written at a
        time.
        """
        key = _key(writer or uuid.uuid4().hex)
        if any((c.writer, c.batch) == (key, batch) for c in self.commits()):
            return False
        self._write(rows, key, batch, "changes")
        return True

    def changes(self, last_writer: bool = False, writer: str | None = None) -> DataFrame | None:
        """All stored rows, or None before the first write.

        ``last_writer`` leaves out those of writers before the latest one, and
        ``writer`` those of all others.
        """
        commits = self.commits()
        whole = max((i for i, c in enumerate(commits) if c.kind == "whole"), default=0)
        commits = commits[whole:]
        if last_writer:
            commits = [c for c in commits if c.writer == commits[-1].writer]
        if writer is not None:
            commits = [c for c in commits if c.writer == _key(writer)]
        return self.spark.read.parquet(*[f"{self.path}/{c.name}" for c in commits]) if commits else None

    def compact(self, resolve: Callable[[DataFrame], DataFrame], last_writer: bool = False) -> None:
        """Store ``resolve(changes)`` as the one state that later changes build on.

        ``resolve`` must keep the columns and give the same result when applied
        again together with later changes. The folders it replaces are no longer
        read, and can be removed once no reader uses them. Run it while no
        stream writes to the table.
        """
        last = self.commits()[-1]
        self._write(resolve(self.changes(last_writer)), last.writer, last.batch, "whole")
