"""Helpers the training-data operators share: row keys, saved tables and bounded text slices."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.store import default_root, ensure_checkpoint_dir

ROW = "row"


def with_row_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` beside a number that is unique per row, whatever its ids hold.

    The number is the row's place in its input partition. Another scan of the same files may deal
    them out differently, as executors come and go, so the number holds only within one job. Steps
    of several jobs take their rows from :func:`saved_rows`.
    """
    return docs.select(F.monotonically_increasing_id().alias(ROW), *columns)


def saved_rows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` as a struct ``doc`` beside a row key, stored together, so that a key always means the same row."""
    return scratch.save(with_row_key(docs, F.struct("*").alias("doc")), compression="zstd")


def without_rows(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of :func:`saved_rows` whose key is not in ``rows``; columns keep their names and types."""
    return keyed.join(rows.select(ROW), ROW, "left_anti").select("doc.*")


class Scratch:
    """Tables written to the cluster's checkpoint folder, which outlive lost executors.

    Saving cuts the lineage: a later failure rereads files instead of repeating the work, and
    everything that reads a table sees the same rows.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark, default_root(spark))}/tables-{uuid4().hex}"
        self._saved = 0
        self._kept: dict[str, DataFrame] = {}

    def save(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        self._saved += 1
        path = f"{self.root}/{self._saved}"
        df.write.parquet(path, compression=compression)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._scratch_path = path
        self._kept[path] = stored
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that :meth:`save` wrote, once nothing reads it any more."""
        if self._kept.pop(stored._scratch_path, None) is None:
            return
        path = self.spark._jvm.org.apache.hadoop.fs.Path(stored._scratch_path)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def drop_others(self, *needed: DataFrame) -> None:
        """Remove all tables of this object but those that the result still reads."""
        paths = {stored._scratch_path for stored in needed}
        for path, stored in list(self._kept.items()):
            if path not in paths:
                self.drop(stored)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes in ``column``; a longer row is alone.

    Whole texts stay whole; only the number of rows handled at once changes.
    """
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column without nulls, and where each row starts and ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def compressed_texts(keyed: DataFrame, *columns: Column) -> DataFrame:
    """Row key of :func:`saved_rows`, ``columns`` in a struct ``doc``, and the text as Zstandard data, which halves a later shuffle."""
    rows = keyed.select(ROW, F.struct(*columns).alias("doc"), "doc.text")
    schema = rows.drop("text").schema.add("packed", "binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack_one = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [None if t is None else pack_one(t.encode()) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.binary())], names=[ROW, "doc", "packed"])

    return rows.mapInArrow(pack, schema)


def unpacked(texts: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a column that :func:`compressed_texts` made."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if t is None else unpack(t) for t in texts.to_pylist()]


def in_block_pairs(members: DataFrame, keys: list[str], most: int, together: int = 4000) -> DataFrame:
    """Deal the members of each key into tasks that together compare every pair once.

    Adds ``low``, ``high`` and ``block``. A key with more than ``most`` members is cut into blocks, and each
    pair of blocks (``low``, ``high``) is a unit of its own, so no task meets a whole hot key. Keys
    with one member are left out. ``part`` puts small units together, about ``together`` rows at a
    time; a task tells them apart by ``keys``, ``low`` and ``high``.
    """
    counts = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = max(1, members.count() // together)
    dealt = members.join(counts, keys).withColumn("blocks", F.ceil(F.col("members") / most).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(ROW), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    part = F.when(F.col("blocks") > 1, F.xxhash64(*keys, "low", "high")).otherwise(F.pmod(F.xxhash64(*keys), F.lit(parts)))
    return dealt.withColumn("part", part).drop("members", "blocks", "other")


def units(group, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The units in one ``part``: positions of the two blocks to compare, and whether they are one."""
    columns = [group[c].to_numpy() for c in (*keys, "low", "high")]
    order = np.lexsort(columns)
    new = np.any([np.diff(c[order]) != 0 for c in columns], axis=0)
    low, high, block = (group[c].to_numpy() for c in ("low", "high", "block"))
    for unit in np.split(order, np.flatnonzero(new) + 1):
        same = bool(low[unit[0]] == high[unit[0]])
        yield unit[block[unit] == low[unit]], unit[block[unit] == high[unit]], same
