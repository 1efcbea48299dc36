"""Helpers to compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = ("order_rows", "catalog_docs", "landing_files", "task_runs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.quantize(decimal.Decimal("0.01"))) if v == v.to_integral_value() or True else str(v))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in first ({sum((ca - cb).values())}): {only_a}\nonly in second ({sum((cb - ca).values())}): {only_b}"
