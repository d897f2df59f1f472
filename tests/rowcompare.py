"""Compare query results from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["market_quotes", "feed_pages", "archive_lines", "price_history", "load_runs"]


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        if math.isinf(v):
            return ("f", "inf" if v > 0 else "-inf")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return ("o", repr(v))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    sa, sb = sorted(a, key=repr), sorted(b, key=repr)
    if len(sa) != len(sb):
        return False, f"row counts differ: {len(sa)} vs {len(sb)}"
    for i, (x, y) in enumerate(zip(sa, sb)):
        if x != y:
            return False, f"first difference at sorted row {i}:\n  spark {x}\n  duck  {y}"
    return True, ""
