"""Helpers that compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "members", "loan_products", "loan_accounts", "loan_installments", "savings_accounts", "savings_transactions",
    "meeting_records", "attendance_records", "kyc_submissions", "loan_guarantors", "guarantor_exposure_snapshots",
    "loan_ageing_snapshot", "penalty_applied", "branches",
]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return float(f"{float(value):.9g}")
    return value


def normalised_rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def diff(spark_df, con, sql, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (as Counters), plus column names."""
    duck, names = duck_rows(con, sql)
    assert sorted(names) == sorted(spark_df.columns), (names, spark_df.columns)
    left = normalised_rows(spark_rows(spark_df), names)
    right = normalised_rows(duck, names)
    only_spark = list((left - right).elements())[:limit]
    only_duck = list((right - left).elements())[:limit]
    return only_spark, only_duck, names
