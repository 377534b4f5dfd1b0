"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from dealerlake.sources.landing import LANDED_COLUMNS, landed_path


def norm(v) -> str:
    if v is None:
        return "<NULL>"
    try:
        import pandas as pd

        if v is pd.NaT or (isinstance(v, float) and v != v):
            return "<NULL>"
    except ImportError:
        pass
    if isinstance(v, float):
        return repr(round(v, 9))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v).replace("T", " ")
    return str(v)


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_COLUMNS:
        path = landed_path(folder, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in DuckDB: {only_b}"
