"""Run reference SQL on DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("notifications", "municipalities", "health_units", "unit_pages", "geocodes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(df, con, sql: str, ordered: bool = False, limit: int = 5) -> str | None:
    """None when Spark's ``df`` and DuckDB's ``sql`` hold the same rows, else a description."""
    res = con.sql(sql)
    want_cols = list(res.columns)
    got_cols = list(df.columns)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns differ: spark={got_cols} duckdb={want_cols}"
    want = _rows(res.fetchall())
    got = _rows(df.collect())
    if ordered:
        if got != want:
            first = next(i for i, (a, b) in enumerate(zip(got + [None] * len(want), want + [None] * len(got))) if a != b)
            return f"order or rows differ at {first}: spark={got[first:first + 1]} duckdb={want[first:first + 1]}"
        return None
    g, w = Counter(got), Counter(want)
    if g == w:
        return None
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"spark {len(got)} rows, duckdb {len(want)}; only spark: {extra}; only duckdb: {missing}"
