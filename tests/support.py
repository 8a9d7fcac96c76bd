"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["player_seasons", "games", "game_details", "teams", "web_events"]


def data_dir(sf: str) -> str:
    """The folder of one scale factor under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _num(v: float):
    if v is None or math.isnan(v):
        return v
    return float(f"{v:.6g}")


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return int(v) if v == int(v) else _num(float(v))
    if isinstance(v, float):
        return int(v) if v.is_integer() else _num(v)
    if isinstance(v, str) and v.startswith("{"):
        try:
            obj = json.loads(v)
        except ValueError:
            return v
        return tuple(sorted((k, norm(x)) for k, x in obj.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(row)


def normalised(rows) -> list:
    return sorted((norm(r) for r in rows), key=_key)


def assert_same_rows(df, folder: str, sql: str) -> None:
    """``df`` and the DuckDB result hold the same multiset of rows, column by column."""
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalised(df.collect())
    want = normalised(expected)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(want)} expected\nmissing: {missing}\nunexpected: {extra}"
        )
