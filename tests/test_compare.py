"""The result comparison itself notices differences in values, counts and columns."""

from __future__ import annotations

import duckdb

from .compare import diff


def test_comparison_detects_differences(spark):
    con = duckdb.connect()
    sql = "SELECT * FROM (VALUES ('a', 1.5, 2), ('b', 0.25, 3), ('b', 0.25, 3)) t(k, x, n)"
    same = spark.createDataFrame([("b", 0.25, 3), ("a", 1.5, 2), ("b", 0.25, 3)], "k string, x double, n long")
    assert diff(same, con, sql) is None
    changed = spark.createDataFrame([("b", 0.25, 3), ("a", 1.5001, 2), ("b", 0.25, 3)], "k string, x double, n long")
    assert diff(changed, con, sql) is not None
    fewer = spark.createDataFrame([("b", 0.25, 3), ("a", 1.5, 2)], "k string, x double, n long")
    assert diff(fewer, con, sql) is not None
    renamed = spark.createDataFrame([("b", 0.25, 3)], "k string, y double, n long")
    assert diff(renamed, con, sql) is not None
