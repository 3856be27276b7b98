"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "artist_plays",
    "artist_names",
    "member_plays",
    "goods_feed",
    "category_feed",
    "socket_lines",
    "relayed_lines",
    "topic_records",
    "spool_events",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 9))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (6, bytes(v).hex())
    return (7, str(v))


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_bag(spark_df, con, sql: str) -> None:
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
