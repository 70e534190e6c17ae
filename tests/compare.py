"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["daily_export", "intraday_export", "job_log"]


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(root, table)}.parquet'")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "is_integer") and not isinstance(value, float):
        return int(value)
    return value


def _key(row: tuple):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, root: str, sql: str) -> None:
    got = normalized(spark_df.collect())
    want = normalized(duck(root, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != DuckDB {w}"
