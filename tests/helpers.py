from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from tests import brute

TABLES = [
    "landed_pages",
    "load_requests",
    "stored_pipeline_runs",
    "stored_task_runs",
    "stored_operations", "operation_attempts",
]


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col:
        return brute.canonical(brute.parse(v)) if isinstance(v, str) else v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows, json_cols=(), columns=None):
    out = []
    for r in rows:
        vals = list(r)
        out.append(
            tuple(_norm(v, columns is not None and columns[i] in json_cols) for i, v in enumerate(vals))
        )
    return out


def spark_rows(df, json_cols=()):
    return norm_rows([tuple(r) for r in df.collect()], json_cols, df.columns)


def same_multiset(a, b) -> bool:
    return Counter(a) == Counter(b)


def diff(a, b, n=5):
    ca, cb = Counter(a), Counter(b)
    return {"only_left": list((ca - cb).elements())[:n], "only_right": list((cb - ca).elements())[:n]}


def duckdb_rows(root: str, sql: str, json_cols=(), without=()):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in set(TABLES) - set(without):
        path = f"{root}/{t}.parquet" + ("/*.parquet" if os.path.isdir(f"{root}/{t}.parquet") else "")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return norm_rows(res.fetchall(), json_cols, cols)
