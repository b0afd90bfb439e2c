"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("messages", "statuses", "message_updates", "quality_rules")


@pytest.fixture(scope="session")
def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="relaylog-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("relaylog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="relaylog-test-run-")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import math

    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (1, f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    if isinstance(v, dict):
        return (1, repr(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "isoformat"):
        return (1, v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    return (1, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    got = df.collect()
    res = con.execute(sql)
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert len(got) == len(expected)
    assert normalized(got) == normalized(expected)
