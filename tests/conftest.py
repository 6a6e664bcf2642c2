"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

BRONZE_TABLES = ["tick_bronze", "trade_bronze", "avro_messages", "json_messages", "schema_registry"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return value


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_dir(), "sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each table of ``root`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in BRONZE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _normal_value(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _normal(series: pd.Series) -> pd.Series:
    return series.map(_normal_value)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, float_cols=None, rtol=1e-9):
    """Compare two results as multisets of rows; floats within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    float_cols = set(float_cols or [c for c in cols if actual[c].dtype.kind == "f" or expected[c].dtype.kind == "f"])
    keyed = [c for c in cols if c not in float_cols]

    def prep(df: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({c: _normal(df[c].astype(object)).map(lambda v: "<null>" if v is None else str(v))
                            if c not in float_cols else pd.to_numeric(df[c], errors="coerce").astype(float)
                            for c in cols})
        return out.sort_values(keyed + [c for c in cols if c in float_cols], na_position="first").reset_index(drop=True)

    a, b = prep(actual), prep(expected)
    for c in cols:
        if c in float_cols:
            ok = np.isclose(a[c].to_numpy(), b[c].to_numpy(), rtol=rtol, atol=1e-12, equal_nan=True)
        else:
            ok = (a[c] == b[c]).to_numpy()
        assert ok.all(), f"column {c}: {(~ok).sum()} rows differ\n{a[~ok].head(5)}\n{b[~ok].head(5)}"


def spark_vs_sql(spark, root: str, query, sql: str, float_cols=None, rtol=1e-9):
    actual = query(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert_frames_match(actual, expected, float_cols, rtol)
    return actual
