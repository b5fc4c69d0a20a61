"""Compare a Spark result with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

RAW = ["branches", "reps", "products", "price_changes", "quotas", "accounts",
       "account_updates", "leads", "activities", "invoices", "invoice_lines"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "f" and b[0] in ("f", "d") and len(a) == 2:
            x, y = float(a[1]), float(b[1])
            return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
        if a and a[0] == "d" and b[0] == "f" and len(a) == 2:
            return math.isclose(float(a[1]), b[1], rel_tol=rel, abs_tol=1e-9)
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def _key(row):
    return tuple((x is None, "" if isinstance(x, tuple) and x and x[0] == "f" else str(x))
                 for x in row)


def assert_same(df, con, sql, key=None):
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
