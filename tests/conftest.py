from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mailyard-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mailyard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mailyard-run-")


def mail_rows(spark, files: dict[str, bytes | str], modified: dt.datetime | None = None):
    """A ``mail_files`` DataFrame from path → content."""
    when = modified or dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for path, content in files.items():
        data = content.encode("latin-1") if isinstance(content, str) else content
        rows.append((path, when, len(data), bytearray(data)))
    return spark.createDataFrame(
        rows, "path string, modified timestamp, length bigint, content binary"
    )
