"""Run a job on Spark and reference SQL on DuckDB over the same feed tables, and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEED_TABLES = ["store_rows", "store_docs", "item_lines", "holiday_rows", "traffic_rows", "train_rows", "event_rows"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _split(row):
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def diff(spark_rows, sql_rows, limit: int = 5, rel: float = 1e-9) -> str:
    """Empty when both sides hold the same rows; floats compare within a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    groups_a, groups_b = {}, {}
    for rows, groups in ((a, groups_a), (b, groups_b)):
        for r in rows:
            exact, floats = _split(r)
            groups.setdefault(exact, []).append(floats)
    only_a, only_b = [], []
    for key in set(groups_a) | set(groups_b):
        fa, fb = sorted(groups_a.get(key, [])), sorted(groups_b.get(key, []))
        while fa and fb:
            x, y = fa[0], fb[0]
            if all(math.isclose(p, q, rel_tol=rel, abs_tol=rel) for p, q in zip(x, y)):
                fa.pop(0)
                fb.pop(0)
            elif x < y:
                only_a.append((key, fa.pop(0)))
            else:
                only_b.append((key, fb.pop(0)))
        only_a += [(key, f) for f in fa]
        only_b += [(key, f) for f in fb]
    if not only_a and not only_b:
        return ""
    return f"spark-only {len(only_a)}: {only_a[:limit]}\nsql-only {len(only_b)}: {only_b[:limit]}"
