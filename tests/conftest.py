import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="charstats-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("charstats-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        # No shared folder configured: use a fresh one for this test run.
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def workdir():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="charstats-test-")


@pytest.fixture
def texts(spark):
    """A DataFrame of ``text string`` rows from a Python list."""

    def make(rows, schema="text string"):
        return spark.createDataFrame([(r,) if not isinstance(r, tuple) else r for r in rows], schema)

    return make
