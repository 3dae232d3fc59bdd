"""Shared fixtures: one local Spark session per test run, the test data folders and a
DuckDB connection with every table of a data folder registered as a view."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("salesmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-test-"))
    yield session


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _plain(v):
    """Comparable form: time-zone-aware instants as naive UTC, lists as tuples."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(type(x).__name__), _norm(x) if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                     tol: float = 0.0):
    """Rows equal, floats up to ``tol`` and a billionth of their size."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
