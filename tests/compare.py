"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("samples", "zips", "survey", "registry", "analytes")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def diff(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-7, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, empty when they agree."""
    problems = []
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = rows_of_spark(spark_df)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark={len(got)} sql={len(expected)}")
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for a, b in zip(got, expected):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark={a}\n   sql={b}")
            if len(problems) >= limit:
                break
    return problems
