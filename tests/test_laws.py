"""Restart, rerun and merge laws of the jobs that keep state between runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import flights, sessions, users
from quarry.plans.common import lasting_store
from quarry.sources.store import Store
from quarry.sources.tables import load


def rows(df):
    return sorted(map(repr, df.collect()))


def test_country_summary_batches_in_any_order_equal_a_recount(spark, sf0001, store_root):
    raw = load(spark, sf0001, "web_sessions")
    recount = rows(sessions.country_session_counts(raw))
    days = sorted({r[0].isoformat() for r in sessions.session_day(raw).select("batch_day").distinct().collect()})
    store = Store(spark, store_root, "sessions", "laws")
    sessions.refresh_country_summary(store, raw, days[len(days) // 2:])
    sessions.refresh_country_summary(store, raw, days[: len(days) // 3])
    sessions.refresh_country_summary(store, raw, days[: len(days) // 3])  # a rerun adds nothing
    assert rows(sessions.refresh_country_summary(store, raw)) == recount
    assert rows(sessions.refresh_country_summary(store, raw)) == recount


def test_flight_ingest_resumes_airport_by_airport(spark, sf0001, store_root):
    raw = load(spark, sf0001, "departures")
    expected = rows(flights.normalise(raw, "departures"))
    store = Store(spark, store_root, "flights", "laws")
    airports = sorted(r[0] for r in raw.select("airport").distinct().collect())
    flights.ingest_by_airport(raw.where(F.col("airport").isin(airports[:2])), "departures", store, "deps",
                              airports_per_job=1)
    # A partly written airport that was never recorded as done.
    partial = flights.normalise(raw.where(F.col("airport") == airports[3]), "departures").limit(1)
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("airport") \
        .parquet(store.path("deps"))
    result = flights.ingest_by_airport(raw, "departures", store, "deps", airports_per_job=3)
    assert rows(result) == expected
    assert rows(flights.ingest_by_airport(raw, "departures", store, "deps")) == expected


def test_cells_upsert_rerun_leaves_the_store_unchanged(spark, sf0001, store_root):
    first = rows(users.cells_upsert(spark, sf0001, store_root))
    assert rows(users.cells_upsert(spark, sf0001, store_root)) == first


def test_cells_that_arrive_later_are_merged_too(spark, sf0001, tmp_path, store_root):
    cells, half = load(spark, sf0001, "user_cells"), F.xxhash64("row_key") % 2 == 0
    load(spark, sf0001, "activity_log").write.parquet(str(tmp_path / "activity_log.parquet"))
    cells.where(half).write.parquet(str(tmp_path / "user_cells.parquet"))
    users.cells_upsert(spark, str(tmp_path), store_root)
    cells.where(~half).write.mode("append").parquet(str(tmp_path / "user_cells.parquet"))
    assert rows(users.cells_upsert(spark, str(tmp_path), store_root)) == rows(users.cells_upsert(spark, sf0001, store_root))


def test_activity_cells_are_appended_once(spark, sf0001, store_root):
    batch = users.activity_to_cells(spark, sf0001, store_root).count()
    users.activity_to_cells(spark, sf0001, store_root)
    # A run that stopped halfway through its batch is repaired by the next one.
    stored = spark.table("users.cell_log")
    part = spark.createDataFrame(stored.limit(5).collect(), stored.schema)
    lasting_store(spark, store_root, users.NAMESPACE, sf0001).replace_partitions(part, "cell_log", ["family", "batch"])
    users.activity_to_cells(spark, sf0001, store_root)
    log = spark.table("users.cell_log")
    assert log.count() == batch
    assert {r[0] for r in log.select("family").distinct().collect()} == {"activity_log"}


def test_flight_ingest_of_no_rows_is_empty(spark, sf0001, store_root):
    raw = load(spark, sf0001, "departures").limit(0)
    store = Store(spark, store_root, "flights", "empty")
    result = flights.ingest_by_airport(raw, "departures", store, "deps")
    assert result.count() == 0 and result.columns[-1] == "airport"
