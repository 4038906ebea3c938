"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql, digits=9):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    assert sorted(cols) == sorted(df.columns), f"columns spark={df.columns} duckdb={cols}"
    a = rows_of_spark(df.select(*cols), digits)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in rel.fetchall()), key=_key)
    assert len(a) == len(b), f"row count spark={len(a)} duckdb={len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), \
            f"first difference:\n spark  {x}\n duckdb {y}"


def _close(u, v):
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b) for a, b in zip(u, v))
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return math.isclose(float(u), float(v), rel_tol=1e-7, abs_tol=1e-9)
    return u == v
