"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def _raw(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_raw(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _raw(v.item())
    return v


def rows_equal(spark_rows, duck_rows, columns, rel=1e-6):
    """Sort both sides on values rounded to 6 decimals, then compare the raw values with a
    relative tolerance (floats) or exactly (everything else)."""
    a = [tuple(r[c] for c in columns) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    a = sorted(a, key=lambda r: _key(tuple(_norm(x) for x in r)))
    b = sorted(b, key=lambda r: _key(tuple(_norm(x) for x in r)))
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            u, v = _raw(u), _raw(v)
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{c}: {u} != {v} in {x} vs {y}"
            elif u != v:
                return False, f"{c}: {u!r} != {v!r} in {x} vs {y}"
    return True, ""


def compare(df, sql: str, base_dir: str):
    rows = df.collect()
    con = duck(base_dir)
    got = con.execute(sql).fetchall()
    return rows_equal(rows, got, df.columns)
