"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["receptions", "positions", "campaigns", "webpages", "responses", "wine_production",
          "wine_sales", "posts", "friendships", "reviews", "kb_facts", "ambiguous_pages",
          "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
          "embeddings", "pages", "labels", "conversations", "nation", "region", "benchmark"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def canon(rows, digits=6, ordered=False):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql, digits=6, ordered=False):
    got = canon(spark_rows(df), digits, ordered)
    want = canon(con.execute(sql).fetchall(), digits, ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
