"""Comparing a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["feeds", "load_runs", "feed_files", "quotes_staged", "quote_facts", "currency_versions", "fx_requests",
          "cross_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.7g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.sql(sql).fetchall()


def column_names(con, sql):
    return [d[0] for d in con.sql(sql).description]
