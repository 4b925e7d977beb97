"""Comparing what a job returns with what a SQL statement returns."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb


def duck_over(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(_norm(tuple(r)) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same rows,
    counted with repeats, in any order."""
    got = df.collect()
    res = con.execute(sql)
    want = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    a, b = as_multiset(got), as_multiset(want)
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in SQL: {list((b - a).items())[:3]}"


def plan_of(df) -> str:
    """The physical plan that Spark starts with, from the result down."""
    return df._jdf.queryExecution().executedPlan().toString()
