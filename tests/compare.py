"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW_TABLES = ["weather_lines", "small_files", "quality_dict", "dept_lines", "emp_lines", "emp_changes", "text_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty string when the bags of rows agree, else a short report."""
    cols, want = sql_rows(con, sql)
    if sorted(cols) != sorted(df.columns):
        return f"columns differ: spark={df.columns} sql={cols}"
    got = spark_rows(df, cols)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"  only in spark: {extra}\n  only in sql: {missing}")
