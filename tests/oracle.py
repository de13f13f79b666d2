"""Comparing Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("url_stats", "stat_updates", "stats_archive", "share_responses", "campaigns", "tag_totals")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A hashable, order-free form of a value: maps as sorted items, floats rounded."""
    if v is None:
        return None
    if isinstance(v, dict):
        return ("map", tuple(sorted((canon(k), canon(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        # duckdb returns maps of structs as lists of {'key','value'} dicts only via map_entries
        return ("list", tuple(canon(x) for x in v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("i", v)
    return v


def _row_values(row):
    return tuple(canon(x) for x in row)


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(_row_values(tuple(r.asDict(recursive=True).values())))
    return out


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [_row_values(tuple(r[i] for i in idx)) for r in rel.fetchall()]


def _close(a, b):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "f" and b[0] in ("f", "i"):
            x, y = a[1], float(b[1])
            return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6)
        if len(a) == 2 and a[0] == "i" and b[0] == "f":
            return math.isclose(float(a[1]), b[1], rel_tol=1e-7, abs_tol=1e-6)
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def assert_same(df, con, sql, label=""):
    """Spark and DuckDB give the same multiset of rows (floats to ~9 digits)."""
    columns = df.columns
    got = sorted(spark_rows(df), key=repr)
    want = sorted(duck_rows(con, sql, columns), key=repr)
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert _close(g, w), f"{label}: first difference\n spark {g}\n   sql {w}"
