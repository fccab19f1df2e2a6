"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "movies", "ratings", "tag_lines", "bank_contacts", "flower_measures", "ad_spend",
    "survey_responses", "libsvm_lines", "vector_lines",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(df, digits=6):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def sql_rows(folder, sql, digits=6):
    return [tuple(_norm(v, digits) for v in row) for row in duck(folder).execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def assert_same(df, folder, sql, ordered=False, digits=6):
    got = rows_of(df, digits)
    want = sql_rows(folder, sql, digits)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
