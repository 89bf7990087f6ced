"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["trade_log", "product_ledger", "product_pages", "ranking_pages", "wanted_ids", "trend_monthly",
          "embeddings"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols, digits):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in data), key=repr)


def _close(x, y, tol):
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=tol, abs_tol=tol):
                return False
        elif a != b:
            return False
    return True


def compare(df, con, sql, digits: int = 9, tol: float = 1e-6):
    """Multiset difference of the two results; rows left over on both sides are paired
    when their floats agree within ``tol`` (rounding alone can split equal values)."""
    cols, a = rows_of_spark(df, digits)
    b = rows_of_duck(con, sql, cols, digits)
    ca, cb = Counter(a), Counter(b)
    extra = sorted((ca - cb).elements(), key=repr)
    missing = sorted((cb - ca).elements(), key=repr)
    unmatched = []
    for r in extra:
        hit = next((i for i, m in enumerate(missing) if _close(r, m, tol)), None)
        if hit is None:
            unmatched.append(r)
        else:
            missing.pop(hit)
    return len(a), len(b), unmatched[:5], missing[:5]
