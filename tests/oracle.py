"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("products", "price_history", "pricing_requests", "demand_history", "score_log", "landing_lines")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def _norm(value):
    if isinstance(value, (np.ndarray, list, tuple)):
        return [_norm(v) for v in value]
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None and hasattr(value, "astimezone"):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (list, dict)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if value is pd.NaT:
        return None
    return value


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def rows(frame):
        out = [tuple(_norm(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
        idx = [cols.index(k) for k in (key or cols)]
        return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx)))

    for a, e in zip(rows(actual), rows(expected)):
        for c, x, y in zip(cols, a, e):
            assert _same(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r} in rows {a} vs {e}"


def assert_matches_sql(df, sql: str, data_dir: str, key: list[str] | None = None, **tol) -> None:
    assert_same_rows(spark_frame(df), duckdb_frame(sql, data_dir), key, **tol)
