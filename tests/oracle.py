"""Helpers that run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_extracts", "extract_files", "shop_customers", "store_orders", "goods",
          "cities", "addresses", "name_parts")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql, columns=None):
    got = spark_rows(spark_df)
    res = con.execute(sql)
    want = res.fetchall()
    names = [d[0] for d in res.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
