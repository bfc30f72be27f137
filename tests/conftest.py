"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("berth-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="berth-test-"))
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v)) if v is None else "", v if not isinstance(v, tuple) else str(v)) for v in row)


def sorted_rows(rows):
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(tables: str, sql: str, names: list[str]):
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows, float_tol: float = 1e-9):
    got = sorted_rows([tuple(r) for r in spark_df.collect()])
    want = sorted_rows([tuple(r) for r in expected_rows])
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, w)
            else:
                assert a == b, (g, w)
