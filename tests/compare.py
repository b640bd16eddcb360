"""Helpers that compare a Spark job's rows with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["department", "job_role", "education_field", "employee", "employee_staging", "employee_history",
              "employee_change", "employee_snapshot", "project", "assignment", "review", "app_user"]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalise(rel.fetchall())


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return normalise(df.select(*columns).collect())


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return f"spark only: {only_l}\nsql only: {only_r}\nrows: spark={len(left)} sql={len(right)}"
