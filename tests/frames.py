"""Comparing a Spark result with rows from DuckDB, as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("clickstream_feed", "txn_feed", "landed_lines", "rate_fetches", "run_history", "file_arrivals", "click_arrivals")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _match_with_tolerance(a: Counter, b: Counter) -> bool:
    """Rows equal up to a relative float tolerance (sums may differ in the last digits
    with the order of addition)."""
    ra = sorted(a.elements(), key=_coarse)
    rb = sorted(b.elements(), key=_coarse)
    return len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))


def diff(spark_result, duck_result, show: int = 5) -> str | None:
    """None when both results hold the same columns and the same rows, else a report."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b or _match_with_tolerance(a, b):
        return None
    only_s = list((a - b).elements())[:show]
    only_d = list((b - a).elements())[:show]
    return (
        f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )
