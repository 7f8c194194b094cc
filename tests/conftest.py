"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from runlens.session import build_session

TABLES = ["training_runs", "run_metrics", "run_upload_lines", "model_registry", "run_reviews", "run_epochs"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="runlens-tests-")
    s = build_session(app="runlens-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(work)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return data_root("odd")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    def one(x):
        if isinstance(x, float):
            x = round(x, 6) + 0.0
        return (x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
    return tuple(one(x) for x in r)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, tol: float = 1e-6):
    """Compare two row lists: as multisets, or in order when ``ordered``."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float) and a != b:
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"row {i}: {g} != {w}"
            else:
                assert a == b, f"row {i}: {g} != {w}"
