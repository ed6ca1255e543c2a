"""Comparing a Spark result with DuckDB over the same tables, order-insensitive with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(folder: str, sql: str, tables=("trip_records", "trip_records_drift", "taxi_zones")) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date, dt.datetime)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", round(v, 4) if isinstance(v, float) else v) for v in row)


def values_match(a, b, places_tol: float | None = None) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        tol = max(ABS_TOL, REL_TOL * max(abs(fa), abs(fb)))
        if places_tol is not None:
            tol = max(tol, places_tol)
        return abs(fa - fb) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_match(x, y, places_tol) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, places_tol: float | None = None) -> tuple[bool, str]:
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for i, (x, y) in enumerate(zip(s, d)):
        if not values_match(x, y, places_tol):
            return False, f"row {i} differs:\n spark  {x}\n duckdb {y}"
    return True, ""
