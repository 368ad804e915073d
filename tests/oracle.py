"""Compare a Spark result with reference SQL run by DuckDB on the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ratings", "movies", "users", "occupations", "hotel_reviews", "stopwords",
          "shop_orders", "customer_list", "order_lines", "products", "order_reviews"]


def run_sql(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def compare(df, base: str, sql: str, columns: list[str] | None = None) -> None:
    """Assert the Spark frame and the SQL hold the same rows (as multisets)
    on the SQL's columns, which must all exist in the frame."""
    cols, expected = run_sql(base, sql)
    if columns is None:
        columns = cols
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    got = normalise(tuple(r) for r in df.select(*cols).collect())
    want = normalise(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
