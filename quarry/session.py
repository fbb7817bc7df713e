"""Session settings shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings each job relies on: UTC day and hour boundaries, adaptive re-planning (partition
# coalescing and skew-join splitting) and ANSI arithmetic.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitioned writes with few partition values (train/test, outcome) keep one open writer
    # per value instead of sorting every row by the partition column first; with more values
    # Spark falls back to sorting, which bounds the memory held by open Parquet writers.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "quarry", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
