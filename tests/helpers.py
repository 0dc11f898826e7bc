"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("case_panel", "landing_lines", "topic_messages", "count_versions", "weekly_visits")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, base: str, sql: str, ordered: bool = False) -> None:
    cols, got = spark_rows(df)
    ecols, exp = duckdb_rows(base, sql)
    assert cols == ecols, (cols, ecols)
    if not ordered:
        got, exp = normalize(got), normalize(exp)
    else:
        got = [tuple(_norm(v) for v in r) for r in got]
        exp = [tuple(_norm(v) for v in r) for r in exp]
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert close(g, e), (g, e)
