"""Shared fixtures: one local Spark session, the table folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("invoice_lines", "api_pages", "workbooks")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnwise-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over the Parquet tables of a folder, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-9):
    """Same columns and rows (as a multiset), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    sort_cols = list(keys) if keys else list(actual.columns)

    def norm(df):
        out = df.copy()
        for c in out.columns:
            if pd.api.types.is_datetime64_any_dtype(out[c]) or out[c].map(
                lambda v: hasattr(v, "year") and hasattr(v, "hour")
            ).any():
                out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if out[c].notna().any() else out[c]
        return out.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)

    a, e = norm(actual), norm(expected)
    for c in a.columns:
        av, ev = a[c].to_numpy(), e[c].to_numpy()
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            af = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
            ef = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(af, ef, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} {af[~ok][:5]} vs {ef[~ok][:5]}"
        else:
            bad = [i for i, (x, y) in enumerate(zip(av, ev)) if not (x == y or (pd.isna(x) and pd.isna(y)))]
            assert not bad, f"column {c}: rows {bad[:5]}: {av[bad[:5]]} vs {ev[bad[:5]]}"
