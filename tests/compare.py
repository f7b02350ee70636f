"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["listings", "listing_csv", "price_requests"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return (1, float(f"{v:.6g}"))
        if v is None:
            return (0, "")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def differences(spark_rows: list, duck_rows: list, limit: int = 5) -> list[str]:
    """Human-readable differences between two multisets of rows; empty when equal."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} duckdb {len(right)}"]
    out = []
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a!r}\n duckdb {b!r}")
            if len(out) >= limit:
                break
    return out
