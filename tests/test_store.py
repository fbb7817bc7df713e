"""Stored tables with several writers, stopped runs and growing inputs."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from quarry.sources.store import Store
from quarry.sources.tables import load


def rows(df):
    return sorted(map(repr, df.collect()))


def folder_with(spark, target, name, df):
    df.write.parquet(os.path.join(target, f"{name}.parquet"))


def test_side_by_side_builds_return_the_rows_of_a_lone_one(spark, store_root):
    stores = [Store(spark, store_root, "side", "one") for _ in range(4)]
    with ThreadPoolExecutor(4) as pool:
        built = list(pool.map(lambda s: s.stage("numbers", lambda: spark.range(5000)), stores))
    assert [b.count() for b in built] == [5000] * 4
    assert stores[0].stage("numbers", lambda: spark.range(1)).count() == 5000


def test_a_folder_with_only_a_marker_is_built_again(spark, store_root):
    store = Store(spark, store_root, "side", "two")
    broken = store.new_folder("numbers")
    os.makedirs(broken)
    open(os.path.join(broken, "_SUCCESS"), "w").close()
    assert store.stage("numbers", lambda: spark.range(7)).count() == 7


def test_merges_build_on_one_another(spark, store_root):
    for k in range(4):
        Store(spark, store_root, "side", "three").merge(
            "all", lambda now: spark.range(k, k + 1) if now is None else now.union(spark.range(k, k + 1)))
    assert rows(Store(spark, store_root, "side", "three").read("all")) == rows(spark.table("side.all")) == rows(spark.range(4))


def test_a_failed_write_leaves_the_name_free(spark, store_root):
    store = Store(spark, store_root, "side", "five")
    with pytest.raises(Exception, match="made to fail"):
        store.create(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "fresh")
    assert store.create(spark.range(3), "fresh").count() == 3
    with pytest.raises(FileExistsError):
        store.create(spark.range(3), "fresh")


def test_only_the_partitions_of_a_batch_are_replaced(spark, store_root):
    store = Store(spark, store_root, "side", "six")
    first = spark.range(10).withColumn("half", F.col("id") % 2)
    store.replace_partitions(first, "parts", ["half"])
    found = store.replace_partitions(spark.range(3).withColumn("half", F.lit(1)), "parts", ["half"])
    assert sorted((r["half"], r["id"]) for r in found.collect()) == [(0, i) for i in (0, 2, 4, 6, 8)] + [(1, i) for i in range(3)]


def test_partitioned_tables_have_all_rows_by_name(spark, store_root):
    store = Store(spark, store_root, "side", "four")
    store.save(spark.range(10).withColumn("half", F.col("id") % 2), "halves", partition_by=["half"])
    assert spark.table("side.halves").count() == 10
