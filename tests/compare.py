"""Helpers to compare a Spark result with DuckDB expected SQL as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["posts", "raw_posts", "training", "feedback", "searches", "search_requests", "trends", "locations"]


def data_dir(name: str) -> str:
    """Folder of one table set below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd).

    The small 'odd' set of damaged rows is optional; tests on it skip when it is absent.
    """
    import pytest

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {name!r} below TEST_DATA_DIR")
    return folder


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
