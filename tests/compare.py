"""Row-multiset comparison of a Spark job with DuckDB SQL over the same exports."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ["gl_raw", "ar_raw", "gl_export", "gl_export_min", "ar_export"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("n", decimal.Decimal(repr(v)).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, list):
        return ("l", *map(_norm, v))
    return ("s", v)


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows_, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(duck_rows_)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_spark}\nduckdb-only {sum((b - a).values())}: {only_duck}"


def rows(df) -> list[tuple]:
    """Collected rows of a DataFrame as plain tuples."""
    return [tuple(r) for r in df.collect()]
