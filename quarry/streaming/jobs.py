"""Streaming counts over Parquet files landing in a folder.

Every job reads its folder as a file stream (``maxFilesPerTrigger`` files per micro-batch),
keeps its deduplication and aggregation state in the checkpoint and writes full aggregate
values in update mode to a :class:`KeyedChangelogSink`. Progress (source offsets and state) is
committed per batch in the checkpoint, so a restarted query resumes after the last committed
batch: no row is lost and none is counted twice. ``run`` processes what is available and
returns the current result.

State size: deduplication by log id or by whole row keeps one entry per distinct key for the
life of the query (RocksDB keeps it on disk); window counts keep one entry per (hour, key).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ads import FUNNEL_ACTIONS
from quarry.operators.aggregate import count_equal
from quarry.session import prepare_session
from quarry.streaming.sinks import KeyedChangelogSink

AD_EVENTS_SCHEMA = ("log_id string, event_time timestamp, ad_id string, user_action string, "
                    "country string, ingest_time timestamp")
SESSIONS_SCHEMA = ("fullVisitorId string, visitId bigint, visitNumber bigint, visitStartTime bigint, "
                   "date string, totals struct<visits:bigint,hits:bigint,pageviews:bigint,transactions:bigint>, "
                   "trafficSource struct<medium:string>, device struct<deviceCategory:string>, "
                   "geoNetwork struct<country:string,city:string>")
ACTIVITY_SCHEMA = ("user_name string, activity_type string, activity_time timestamp, location string, "
                   "device_type string")
TRIPS_SCHEMA = ("vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, "
                "passenger_count bigint, trip_distance double, rate_code bigint, store_and_fwd_flag string, "
                "payment_type string, fare_amount double, tip_amount double, tolls_amount double, "
                "pickup_location_id bigint, dropoff_location_id bigint")

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamPaths:
    """Where a streaming job reads (``source``), keeps progress and writes its result."""
    source: str
    checkpoint: str
    sink: str


def _read(spark: SparkSession, paths: StreamPaths, schema: str, files_per_batch: int) -> DataFrame:
    prepare_session(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(paths.source))


def _run(counts: DataFrame, paths: StreamPaths, keys: list[str], result_schema: str) -> DataFrame:
    sink = KeyedChangelogSink(paths.sink, keys)
    query = (counts.writeStream.outputMode("update").foreachBatch(sink.write_batch)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.current(counts.sparkSession, result_schema)


def ad_funnel_counts(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Running click, view and purchase counts per (ad, country); redelivered log ids dropped."""
    events = _read(spark, paths, AD_EVENTS_SCHEMA, files_per_batch)
    logs = events.dropDuplicates(["log_id"]).where(F.col("ad_id").isNotNull() & F.col("country").isNotNull())
    counts = logs.groupBy("ad_id", "country").agg(*count_equal(F.col("user_action"), FUNNEL_ACTIONS))
    return _run(counts, paths, ["ad_id", "country"],
                "ad_id string, country string, click_num bigint, view_num bigint, purchase_num bigint")


def ad_hourly_counts(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Events per (UTC hour of event time, ad), counting each log id once, however late it arrives."""
    events = _read(spark, paths, AD_EVENTS_SCHEMA, files_per_batch)
    logs = events.dropDuplicates(["log_id"]).where(F.col("ad_id").isNotNull())
    counts = (logs.groupBy(F.window("event_time", "1 hour").alias("w"), "ad_id")
              .agg(F.count(F.lit(1)).cast("long").alias("events"))
              .select(F.col("w.start").alias("window_start"), "ad_id", "events"))
    return _run(counts, paths, ["window_start", "ad_id"], "window_start timestamp, ad_id string, events bigint")


def session_country_counts(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Distinct sessions per country (exact repeated rows count once, however far apart)."""
    sessions = _read(spark, paths, SESSIONS_SCHEMA, files_per_batch)
    counts = (sessions.dropDuplicates().groupBy(F.col("geoNetwork.country").alias("country"))
              .agg(F.count(F.lit(1)).cast("long").alias("sessions")))
    return _run(counts, paths, ["country"], "country string, sessions bigint")


def login_counts(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Logins per user after exact repeated rows are counted once."""
    activity = _read(spark, paths, ACTIVITY_SCHEMA, files_per_batch)
    logins = activity.where(F.col("activity_type") == F.lit("login")).dropDuplicates()
    counts = logins.groupBy("user_name").agg(F.count(F.lit(1)).cast("long").alias("logins"))
    return _run(counts, paths, ["user_name"], "user_name string, logins bigint")


def zone_hourly_trips(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Trips per (UTC pickup hour, pickup zone); out-of-order rows still count in their hour."""
    trips = _read(spark, paths, TRIPS_SCHEMA, files_per_batch)
    counts = (trips.where(F.col("pickup_datetime").isNotNull())
              .groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "pickup_location_id")
              .agg(F.count(F.lit(1)).cast("long").alias("trips"))
              .select(F.col("w.start").alias("window_start"), "pickup_location_id", "trips"))
    return _run(counts, paths, ["window_start", "pickup_location_id"],
                "window_start timestamp, pickup_location_id bigint, trips bigint")
