"""Run expected SQL in DuckDB over a tables folder and normalise rows for comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r))
    return out


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)
