"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile
import uuid

import duckdb

TABLES = ("vehicle_positions", "stops", "stop_times", "trips", "routes", "agency", "landed_files", "route_pages")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    out = os.path.join(tempfile.gettempdir(), f"cmp-{uuid.uuid4().hex}")
    df.write.parquet(out)
    files = glob.glob(os.path.join(out, "**", "*.parquet"), recursive=True)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    if not files:
        return []
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM read_parquet('{out}/**/*.parquet')").fetchall()


def assert_matches_sql(df, sql: str, root: str, max_report: int = 5):
    columns = df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows(df, columns)), key=_key)
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
