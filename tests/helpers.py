"""Where the test tables lie, and comparison of a Spark result with the same query in SQL, run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ["purchases", "purchase_lines", "products", "pickups", "hub_sets", "feature_points", "point_lines"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    assert sorted(got, key=_key) == sorted(exp, key=_key)
