"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.llm.rows import ROW, Scratch, with_row_key
from quarry.sources.tables import load


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row its partition, the bytes before it there, and its place there."""
    part, total, count = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        before = total + np.cumsum(sizes) - sizes
        place = np.arange(count, count + len(sizes), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(before), pa.array(place)],
            names=[*batch.schema.names, "part", "before", "place"],
        )
        total, count = total + int(sizes.sum()), count + len(sizes)


def balanced_shards(docs: DataFrame, size: Column, shards: int, order: str) -> DataFrame:
    """Put every row into one of ``shards`` contiguous runs of ``order`` with near-equal bytes.

    Returns ``doc`` (a struct of all input columns, so no name can clash), ``size``, ``shard`` and
    ``slot``, the row's gapless place in its shard. ``size`` must be positive. Rows with equal or
    null ``order`` follow each other in input order. A row belongs to the shard that holds its
    middle byte, so shard sizes differ from the target by less than one row at each end; a row
    longer than the target leaves a neighbouring shard short or empty. An empty input gives an
    empty result.

    Rows are range-partitioned once and saved; each partition then contributes one total, and the
    prefix sums over those few totals give every row its global position.
    """
    scratch = Scratch(docs.sparkSession)
    rows = with_row_key(docs, F.struct("*").alias("doc"), size.cast("long").alias("size"))
    key = F.col("doc").getField(order)
    ranged = rows.repartitionByRange(key, ROW).sortWithinPartitions(key, ROW).drop(ROW)
    schema = StructType([*ranged.schema.fields, StructField("part", IntegerType()),
                         StructField("before", LongType()), StructField("place", LongType())])
    placed = scratch.save(ranged.mapInArrow(_running_totals, schema))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    # One row per partition, so the table is small whatever the data.
    middle = 2 * (F.col("bytes_before") + F.col("before")) + F.col("size")
    cut = placed.join(F.broadcast(parts), "part").select(
        "doc", "size", (F.col("rows_before") + F.col("place")).alias("global_place"),
        F.floor(middle / (2 * F.col("total")) * shards).cast("int").alias("shard"),
    ).withColumn("shard", F.least("shard", F.lit(shards - 1)))
    firsts = cut.groupBy("shard").agg(F.min("global_place").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc", "size", "shard", (F.col("global_place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, in id order; a text counts its UTF-8 bytes plus one."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("bytes"), F.crc32(text.cast("binary")).alias("crc"))
    return balanced_shards(docs, F.col("bytes"), shards, "doc_id").select(
        "doc.doc_id", "size", F.col("doc.crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
