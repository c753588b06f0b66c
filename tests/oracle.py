"""Compare a Spark result with reference SQL run in DuckDB over the same
Parquet tables, as multisets of rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("grocery_sales", "store_inventory", "weather_readings", "card_promotions",
         "inventory_drops", "result_bundles")


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6):
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"


def _close(x, y) -> bool:
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if not math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif p != q:
            return False
    return True
