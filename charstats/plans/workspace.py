"""Where jobs put their outputs and working files, and small file-system checks.

Working files go below the shared folder the cluster names in
``spark.checkpoint.dir``, never in a machine-local temporary folder. Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A local session with neither gets a fresh temporary folder, which is also
    made its checkpoint folder. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="charstats-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/charstats/{name}-{uuid.uuid4().hex[:12]}"


def remove_made(spark: SparkSession, paths: list[str]) -> None:
    """Remove working folders that the caller got from :func:`scratch_path` and wrote itself in this run."""
    for path in paths:
        hpath, fs = _fs(spark, path)
        fs.delete(hpath, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, written as Spark's binary file reader writes paths."""
    hpath, fs = _fs(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in ``path``; empty when it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def require_new_output(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output folder already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")
