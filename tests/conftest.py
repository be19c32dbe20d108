from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["tick_log", "tick_messages", "history_csv", "instruments", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tickscope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return tables_dir("odd")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def run_sql(tables: str, sql: str) -> pd.DataFrame:
    return duck(tables).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compare two result frames by key, with a float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys, kind="stable").reset_index(drop=True) if keys else actual
    e = expected.sort_values(keys, kind="stable").reset_index(drop=True) if keys else expected
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col], e[col])):
            x, y = _norm(x), _norm(y)
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, i, x, y, a.iloc[i].to_dict())
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (col, i, x, y)
                for p, q in zip(x, y):
                    if isinstance(p, float):
                        assert math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol), (col, i, x, y)
                    else:
                        assert p == q, (col, i, x, y)
            else:
                assert x == y, (col, i, x, y, a.iloc[i].to_dict())


def assert_matches_sql(df, tables: str, sql: str, keys: list[str], **tol):
    actual = df.toPandas()
    expected = run_sql(tables, sql)
    expected.columns = actual.columns if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same(actual, expected, keys, **tol)
