"""Row-set comparison of Spark results against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("shop_customers", "shop_orders", "landed_lines", "queue_messages", "doc_puts",
          "column_mappings", "search_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[Counter, Counter]:
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    return a - b, b - a


def compare_sql(df, con, sql: str, digits: int = 9, order_by: tuple[int, ...] = ()) -> str | None:
    """None when the Spark DataFrame equals the SQL result, else a message.

    ``order_by`` lists the positions of the sort-key columns whose order the
    result promises; rows tied on all of them may come in any order.
    """
    got = [tuple(r) for r in df.collect()]
    want = con.sql(sql).fetchall()
    if order_by:
        g = [tuple(_norm(r[i], digits) for i in order_by) for r in got]
        w = [tuple(_norm(r[i], digits) for i in order_by) for r in want]
        if g != w:
            first = next((i for i, (x, y) in enumerate(zip(g, w)) if x != y), min(len(g), len(w)))
            return f"order differs at row {first}: {g[first:first+2]} vs {w[first:first+2]} ({len(g)} vs {len(w)} rows)"
        return None
    extra, missing = diff(got, want, digits)
    if extra or missing:
        return (f"{len(got)} vs {len(want)} rows; only in spark: {list(extra.items())[:3]}; "
                f"only in sql: {list(missing.items())[:3]}")
    return None
