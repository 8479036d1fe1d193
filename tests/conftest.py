"""Shared fixtures: one local Spark session, the test tables and a DuckDB twin.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from tablewise.session import build_session
from tablewise.sources.schemas import SCHEMAS


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablewise-test-")
    session = build_session(
        "local[8]",
        app="tablewise-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.tablewise.workspace": scratch + "/workspace",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, Decimal):
        return ("n", round(float(value), 4))
    if isinstance(value, float):
        return ("n", round(value, 4))
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def assert_matches_sql(df, duck, sql: str, ordered: bool = False):
    got = rows_of(df)
    want = [tuple(norm(v) for v in row) for row in duck.execute(sql).fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    for g, w in zip(got, want):
        assert g == w, (g, w)
