"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ("movement", "store_lookup", "product_lookup", "policy_configs", "workbook_rows")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, tol: float = 1e-6):
    a, b = normalized(actual), normalized(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                assert abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v))), (x, y)
            else:
                assert u == v, (x, y)


def duckdb_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def spark_utc_rows(df):
    """Collected rows with timestamps as naive UTC (the test session runs in UTC)."""
    return df.collect()
