"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["movies", "ratings", "tags", "users", "api_requests", "rating_log", "perf_lines", "access_lines",
          "server_lines", "perf_docs", "server_docs", "dc_load"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(("f", round(x[1], 6)) if isinstance(x, tuple) and len(x) == 2 and x[0] == "f"
                      else x for x in row))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[:1] == ("f",) and b[:1] == ("f",):
            x, y = a[1], b[1]
            if x is None or y is None:
                return x is y
            if math.isnan(x) and math.isnan(y):
                return True
            return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f" and isinstance(b, int):
        return _close(a, ("f", float(b)), tol)
    if isinstance(b, tuple) and len(b) == 2 and b[0] == "f" and isinstance(a, int):
        return _close(("f", float(a)), b, tol)
    return a == b


def differences(spark_df, sql: str, con, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Rows that differ between the Spark result and the SQL result (as multisets)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if not _close(a, b, tol):
            out.append(f"spark {a!r}\n   sql {b!r}")
            if len(out) >= limit:
                break
    return out
