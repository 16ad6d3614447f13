"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.000000001")), "f") if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_df, source_dir: str, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """(spark rows, duckdb rows, rows only in spark, rows only in duckdb)."""
    cols, d_rows = duckdb_rows(source_dir, sql)
    s_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    s, d = multiset(s_rows), multiset(d_rows)
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return sum(s.values()), sum(d.values()), only_s, only_d
