"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("ad_events", "ad_performance", "web_sessions", "search_trends", "geo_targets", "geo_mapping",
          "taxi_trips", "user_cells", "activity_log", "departures", "arrivals")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, table)}.parquet')")
    return con


def norm(value, places: int = 6):
    """A hashable, engine-neutral form of a value; floats are rounded to ``places`` significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{places}g}") + 0.0
    if isinstance(value, decimal.Decimal):
        return norm(float(value), places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.sql(sql)
    return result.columns, [tuple(norm(v) for v in row) for row in result.fetchall()]


def _normalised(con, relation: str, places: int = 6) -> str:
    """A SELECT over ``relation`` with doubles rounded to ``places`` significant digits and
    zone-less timestamps read as UTC instants, so both engines' rows compare by value."""
    parts = []
    for name, dtype in con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {relation})").fetchall():
        col = f'"{name}"'
        if dtype in ("DOUBLE", "FLOAT"):
            digits = f"{places - 1} - CAST(floor(log10(abs({col}))) AS INTEGER)"
            parts.append(f"CASE WHEN {col} IS NULL OR isnan({col}) OR isinf({col}) OR {col} = 0 THEN {col} "
                         f"ELSE round({col}, {digits}) END")
        elif dtype == "TIMESTAMP":
            parts.append(f"CAST({col} AS TIMESTAMPTZ)")
        else:
            parts.append(col)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def fast_diff(spark_df, con, sql: str) -> str | None:
    """The comparison done inside DuckDB on the Arrow form of the Spark result."""
    result = spark_df.toArrow()
    cur = con.cursor()
    try:
        cur.register("spark_result", result)
        cur.execute(f"CREATE OR REPLACE TEMP VIEW reference_result AS {sql}").fetchall()
        ref_cols = [r[0] for r in cur.execute("SELECT column_name FROM (DESCRIBE reference_result)").fetchall()]
        if [c.lower() for c in result.column_names] != [c.lower() for c in ref_cols]:
            return f"columns differ: spark={result.column_names} duckdb={ref_cols}"
        a, b = _normalised(cur, "spark_result"), _normalised(cur, "reference_result")
        extra = cur.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {b})").fetchall()[0][0]
        missing = cur.execute(f"SELECT count(*) FROM ({b} EXCEPT ALL {a})").fetchall()[0][0]
    finally:
        cur.close()
    if extra == 0 and missing == 0:
        return None
    return f"rows differ: {extra} only in spark, {missing} only in duckdb"


def diff(spark_df, con, sql: str) -> str | None:
    """None when equal; else a short description of the difference.

    Large results are compared inside DuckDB; a difference found there, or a result DuckDB
    cannot compare directly, is checked row by row in Python, which also describes it.
    """
    try:
        if fast_diff(spark_df, con, sql) is None:
            return None
    except Exception:
        pass
    return slow_diff(spark_df, con, sql)


def slow_diff(spark_df, con, sql: str) -> str | None:
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    s_rows = spark_rows(spark_df)
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return (f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}; "
            f"only in spark: {only_s}; only in duckdb: {only_d}")
