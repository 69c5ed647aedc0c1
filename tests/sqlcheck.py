"""Run check SQL with DuckDB over a folder of Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sightings", "sighting_lines", "pair_lines", "roads", "watchlist"]


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sorted_rows(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return sorted_rows(con.sql(sql).fetchall())


def spark_rows(df) -> list:
    return sorted_rows(tuple(r) for r in df.collect())
