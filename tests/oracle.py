"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "invoices", "payments", "payment_lines", "payment_notices", "residents", "houses", "house_credentials",
    "staff", "quotes", "log_lines", "basket_events", "rides", "flights", "documents", "conversations",
]


def _connect(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as plain Python values (None for NULL)."""
    return _connect(base_dir).execute(sql).fetchall()


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v.astimezone(dt.timezone.utc).replace(tzinfo=None)) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def _key(v):
    if isinstance(v, float) and v.is_integer():
        return repr(int(v))
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return repr(v)


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: repr(tuple(_key(v) for v in r)))


def _close(a, b, rel) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same column names and the same bag of rows (order ignored, floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
