"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "subscription_events", "subscriptions", "business_subscriptions", "card_subscriptions", "wallet_payments",
    "card_payments", "wallet_subscribers", "failed_payments", "recovery_subscriptions", "expired_checkouts",
    "onboardings", "fx_quotes",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-6, limit=5):
    """None when equal as multisets (floats within tolerance), else a message."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    a, b = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"column count {len(x)} != {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (int, float)):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
        if len(bad) >= limit:
            break
    return None if not bad else "mismatch: " + "; ".join(f"{x} vs {y}" for x, y in bad)
