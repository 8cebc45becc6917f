"""Compare a Spark result with the same answer computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from cartwise.sources.schemas import OPTIONAL_SCHEMAS, TABLE_NAMES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *OPTIONAL_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v)
        for v in row
    )


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def spark_rows(df):
    return _rows(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return _rows(con.sql(sql).fetchall())


def assert_same(df, con, sql, rel=1e-9):
    got, exp = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(exp), f"{len(got)} rows against {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
