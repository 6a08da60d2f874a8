"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

METER_TABLES = ("meter_readings", "meters", "reading_feed", "export_lines", "reading_corrections")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    # Each test session keeps job outputs and stream state in its own fresh
    # folder, so no state from an earlier session is resumed.
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    builder = (SparkSession.builder.master("local[4]")
               .appName("meterlytics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in METER_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql, ordered=False, rel=1e-9):
    """Compare a Spark DataFrame with DuckDB SQL: same columns, same rows (floats to a tolerance)."""
    got_rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = [tuple(r) for r in res.fetchall()]
    assert df.columns == want_cols, (df.columns, want_cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
        want_rows = sorted(want_rows, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    for g, w in zip(got_rows, want_rows):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert _norm(a) == _norm(b), (g, w)
