"""A keyed result sink for streaming aggregations in update mode.

Each micro-batch writes the rows whose aggregate changed into its own partition
``batch_id=<n>``, replacing that partition only, so a batch replayed after a failure writes
the same rows again and nothing is counted twice. The current result is the latest row per
key across batches. Update mode emits full aggregate values (not increments), which is what
makes "latest row wins" correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedChangelogSink:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """Latest row per key; ``schema`` is the row schema without ``batch_id``."""
        rows = spark.read.schema(f"{schema}, batch_id long").parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
