"""Shared fixtures: one local Spark session and DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["invoice_lines", "competitor_quotes", "segment_feed", "holidays",
          "sales_files", "sales_workbooks", "product_costs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("tillwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)]


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            return str(a)[:10] == str(b)[:10] and str(a)[11:19] in ("", "00:00:00") \
                and str(b)[11:19] in ("", "00:00:00")
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """Compare a Spark result with an expected frame, row for row, floats with tolerance."""
    actual = spark_df.toPandas()
    columns = list(actual.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    sort_cols = key or columns

    def sort_key(row, cols=columns):
        return tuple((v is None, str(v)) for v, c in zip(row, cols) if c in sort_cols)

    got = sorted(_rows(actual, columns), key=sort_key)
    want = sorted(_rows(expected, columns), key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(x, y, rel=rel) for x, y in zip(g, w)), (g, w)
