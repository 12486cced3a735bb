"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("scans", "scan_files", "features", "model_weights", "runs", "epoch_history", "train_steps",
          "run_logs", "predictions", "manifest_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def rows_of_sql(con, sql: str):
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=key)


def assert_same(df, con, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"row differs:\n  spark {a}\n  sql   {b}"
