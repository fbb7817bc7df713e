"""Loading the raw input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import prepare_session

# The raw inputs the jobs read, one Parquet dataset each.
RAW_TABLES = (
    "ad_events",
    "ad_performance",
    "web_sessions",
    "search_trends",
    "geo_targets",
    "geo_mapping",
    "taxi_trips",
    "user_cells",
    "activity_log",
    "departures",
    "arrivals",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan.

    Also applies the session settings the jobs rely on (UTC time zone, adaptive execution).
    """
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))
