"""Compare a Spark result with the result of DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["feed_trips", "feed_stop_times", "gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times",
          "gtfs_shapes", "arrival_offsets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict(recursive=False).values())
    return v


def _key(row: tuple, digits: int = 3) -> str:
    def coarse(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return repr(tuple(coarse(v) for v in row))


def spark_rows(df: DataFrame, digits: int = 12) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 12) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 12) -> None:
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
