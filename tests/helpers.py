"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from chainsift.queries import accounts, correlations, decode, indexing, listing, reads, store, streams
from chainsift.sources.tables import RAW_TABLES

QUERY_MODULES = (decode, accounts, listing, reads, indexing, streams, store, correlations)


def job(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck_rows(folder: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
