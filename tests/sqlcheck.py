"""Compare a Spark DataFrame with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

FEED_TABLES = ("txn_lines", "product_master", "product_refresh", "customer_master", "product_delivery")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, float):
        return ("num", float(f"{v:.15g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**52 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalized(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False, limit_diff: int = 5):
    """Same columns and the same rows (as a multiset, or in order)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if ordered:
        assert got == want, f"order or rows differ: first got {got[:3]}, want {want[:3]}"
        return
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:limit_diff]
        missing = list((w - g).elements())[:limit_diff]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
