"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["taxi_trips", "zones", "boroughs", "vendor_codes", "payment_codes", "rate_codes",
          "quote_requests", "fare_queries"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows: Counter, duck_rows: Counter) -> bool:
    """Equal as multisets, allowing float columns to differ in their last digits."""
    a = list((spark_rows - duck_rows).elements())
    b = list((duck_rows - spark_rows).elements())
    if len(a) != len(b):
        return False
    for row in a:
        match = next((i for i, other in enumerate(b) if _close(row, other)), None)
        if match is None:
            return False
        b.pop(match)
    return True


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    a = spark_rows - duck_rows
    b = duck_rows - spark_rows
    return f"only in spark ({sum(a.values())}): {list(a)[:limit]}\nonly in duckdb ({sum(b.values())}): {list(b)[:limit]}"
