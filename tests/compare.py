"""Helpers comparing a DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["taxi_trips", "trip_deliveries", "zone_lookup", "ingest_runs"]


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck_connect(tables_dir).sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return float(v)
    return v


def _sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(got: list[tuple], want: list[tuple], cols: list[str], rel: float = 1e-9) -> None:
    got = sorted([tuple(_norm(x) for x in r) for r in got], key=_sort_key)
    want = sorted([tuple(_norm(x) for x in r) for r in want], key=_sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)


def assert_same(spark_df, duck_result: tuple[list[str], list[tuple]], cols: list[str] | None = None, rel: float = 1e-9) -> None:
    cols = cols or list(spark_df.columns)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck_result
    idx = [dcols.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in drows]
    same_rows(got, want, cols, rel)
