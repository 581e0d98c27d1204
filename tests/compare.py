"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("aq_lines", "source_objects", "countries", "pollutants")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(seq):
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=_key)


def assert_same(df, con, sql: str) -> None:
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    assert got == want, f"reference rows missing: {missing}; unexpected rows: {extra}"
