"""Multiset comparison of a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["archive_rows", "archive_lines", "writer_starts", "csv_messages", "json_messages", "storage_files", "sink_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def spark_rows(df) -> list:
    return rows(df.collect())


def sql_rows(con, sql: str) -> list:
    return rows(con.execute(sql).fetchall())
