"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("business", "checkin", "reviewer", "tip", "tip_feed")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (np.floating, float, Decimal)):
        v = float(value)
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(spark_result, sql_result, limit: int = 5) -> list[str]:
    """Differences between two (columns, rows) results, compared as multisets."""
    (scols, srows), (dcols, drows) = spark_result, sql_result
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: {scols} vs {dcols}")
    s_sorted, d_sorted = sorted(srows, key=_sort_key), sorted(drows, key=_sort_key)
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    if s_sorted != d_sorted:
        from collections import Counter
        cs, cd = Counter(srows), Counter(drows)
        only_s = list((cs - cd).elements())[:limit]
        only_d = list((cd - cs).elements())[:limit]
        problems.append(f"only in spark: {only_s}")
        problems.append(f"only in sql: {only_d}")
    return problems
