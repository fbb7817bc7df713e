"""DataFrame operators on small hand-made rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.aggregate import count_any_null, pairwise_corr, with_total_share
from quarry.operators.cells import cell_at, collapse_coordinates, latest_values, nest_cells, upsert_cells
from quarry.operators.prepare import sample_rows, scale_and_fill, split_by_draw, split_by_modulo
from quarry.plans.users import cell_at_position


def test_share_with_total_row(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    rows = {(r["k"], r["is_total"]): (r["n"], r["share_pct"]) for r in with_total_share(df, "k", "n").collect()}
    assert rows == {("a", False): (2, 50.0), ("b", False): (1, 25.0), (None, False): (1, 25.0),
                    (None, True): (4, 100.0)}


def test_pairwise_corr_uses_rows_where_both_are_present(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, None)], "a double, b double, c double")
    rows = {(r["var1"], r["var2"]): r["corr"] for r in pairwise_corr(df, [("a", "a"), ("b", "b"), ("c", "c")]).collect()}
    assert rows == {("a", "b"): 1.0, ("a", "c"): 0.0, ("b", "c"): 0.0}


def test_count_any_null(spark):
    df = spark.createDataFrame([(1, None), (None, 2), (3, 4), (0, -1)], "a long, b long")
    assert count_any_null(df, ["a", "b"]).first().asDict() == {"any_na": 2, "total_rows": 4}


def cells_frame(spark):
    t = dt.datetime(2024, 9, 1)
    rows = [
        ("u1", "user_info", "user_info", t, b"ann"),
        ("u1", "user_info", "user_info", t + dt.timedelta(days=1), b"ANN"),  # a second version
        ("u1", "user_info", "Row_Key", t, b"u1"),
        ("u1", "activity_log", "activity", t, b"login"),
        ("u2", "user_info", "user_info", t, b"bob"),  # no Row_Key cell, no activity family
        ("u3", "activity_log", "activity", t, b"\xff\xfe"),  # invalid UTF-8, no user_info family
    ]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, version timestamp, value binary")


def test_nested_view_orders_columns_and_versions(spark):
    nested = {r["row_key"]: r for r in nest_cells(cells_frame(spark), ["user_info", "activity_log"]).collect()}
    u1 = nested["u1"]["user_info"]["column"]
    assert [c["name"] for c in u1] == ["Row_Key", "user_info"]
    assert [c["value"] for c in u1[1]["cell"]] == [b"ANN", b"ann"]
    assert nested["u2"]["activity_log"] is None and nested["u3"]["user_info"] is None


def test_cell_position_reads_and_out_of_range(spark):
    cells = cells_frame(spark)
    got = {r["row_key"]: r["value"] for r in cell_at_position(cells, "user_info", 1, 0).collect()}
    assert got == {"u1": b"ANN", "u2": None, "u3": None}
    older = {r["row_key"]: r["value"] for r in cell_at_position(cells, "user_info", 1, 1).collect()}
    assert older == {"u1": b"ann", "u2": None, "u3": None}
    nested = nest_cells(cells, ["user_info"])
    via_arrays = {r["row_key"]: r["v"] for r in nested.select("row_key", cell_at(F.col("user_info"), 1, 0).alias("v")).collect()}
    assert via_arrays == got


def test_latest_values_decode_and_fill_missing(spark):
    got = {r["row_key"]: (r["name"], r["activity"]) for r in latest_values(
        cells_frame(spark), {"name": ("user_info", "user_info"), "activity": ("activity_log", "activity")}).collect()}
    assert got == {"u1": ("ANN", "login"), "u2": ("bob", None), "u3": (None, None)}


def test_upsert_is_idempotent_and_batch_wins(spark):
    store = cells_frame(spark)
    t = dt.datetime(2024, 9, 1)
    batch = spark.createDataFrame(
        [("u1", "activity_log", "activity", t, b"logout"), ("u9", "activity_log", "activity", t, b"view")],
        store.schema)
    once = upsert_cells(store, batch)
    twice = upsert_cells(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    values = {(r["row_key"], r["qualifier"], r["version"]): r["value"] for r in once.collect()}
    assert values[("u1", "activity", t)] == b"logout" and values[("u9", "activity", t)] == b"view"
    assert once.count() == store.count() + 1


def test_scale_and_fill_edges(spark):
    df = spark.createDataFrame([(0,), (50,), (100,), (None,)], "s long")
    got = [r["s"] for r in scale_and_fill(df, "s", flag="s_null").orderBy(F.col("s_null"), F.col("s")).collect()]
    assert got == [0.0, 0.5, 1.0, 0.5]
    constant = spark.createDataFrame([(7,), (7,), (None,)], "s long")
    assert [r["s"] for r in scale_and_fill(constant, "s").collect()] == [None, None, None]
    empty_scores = spark.createDataFrame([(None,), (None,)], "s long")
    assert [r["s"] for r in scale_and_fill(empty_scores, "s").collect()] == [None, None]


def test_splits_are_disjoint_complete_and_stable(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 7)
    drawn = split_by_draw(df, seed=11)
    again = split_by_draw(df.repartition(9), seed=11)
    assert sorted(drawn.collect()) == sorted(again.collect())
    train = drawn.where("split = 'train'").count()
    assert drawn.count() == 5000 and abs(train - 4000) < 4 * (0.16 * 5000) ** 0.5 + 1
    by_mod = split_by_modulo(df, "id")
    assert by_mod.where("split = 'train'").count() == 4000


def test_sampling_rate_and_repeatability(spark):
    df = spark.range(100000)
    kept = sample_rows(df, 0.01, seed=5)
    n = kept.count()
    assert abs(n - 1000) < 4 * (1000 * 0.99) ** 0.5 + 1
    assert sorted(kept.collect()) == sorted(sample_rows(df.repartition(3), 0.01, seed=5).collect())


def test_cells_are_dealt_out_before_they_are_collapsed(spark):
    """No task sorts all cells that it reads: they go to as many tasks as their number needs first."""
    stored = [(f"u{i % 5}", "log", "q", i % 2, bytes([i])) for i in range(40)]
    cells = spark.createDataFrame(stored, "row_key string, family string, qualifier string, version int, value binary")
    found = collapse_coordinates(cells, expected=40, cells_per_task=1)
    reading = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert ", 40)" in reading[1] and len(reading) == 2 and "Aggregate" not in reading[1]
    assert sorted((r.row_key, r.version, r.value[0]) for r in found.collect()) == sorted(
        (f"u{i % 5}", i % 2, i) for i in range(10))
