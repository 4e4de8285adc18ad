"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    """A comparable, hashable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple((k, norm(x, digits)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def rows_of_spark(df: DataFrame, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x, digits) for x in r) for r in res.fetchall()]


def _close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    """A sort key that ignores float noise below 6 digits."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def assert_same(df: DataFrame, con, sql: str, digits: int = 12) -> int:
    """Assert equal column names and equal multisets of rows; return the row count.

    Floats are compared with a relative tolerance of 1e-9, since the two engines may
    add in different orders.
    """
    cols, expected = rows_of_sql(con, sql, digits)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df, digits)

    def key(r):
        return repr(_coarse(r))

    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    same = len(got_s) == len(exp_s) and all(_close(a, b) for a, b in zip(got_s, exp_s))
    if not same:
        exp_set, got_set = set(exp_s), set(got_s)
        missing = [r for r in exp_s if r not in got_set][:5]
        extra = [r for r in got_s if r not in exp_set][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
