"""Exact duplicates, found by splitting documents on successive bytes."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import ROW, Scratch, saved_rows, with_row_key, without_rows
from quarry.sources.tables import load

# Bytes compared in the first round; each later round compares this many times more, up to the
# widest digit, which bounds the memory a single key takes.
FIRST_DIGIT, GROWTH, WIDEST_DIGIT = 64, 16, 1 << 20


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are equal but for A-Z case.

    Returns one row per input row: ``row`` (its key, see :func:`with_row_key`), ``doc_id``,
    ``keep_id`` (largest id of the group), ``group_size``, ``kept`` and ``text_sha256``. A null text
    counts as empty. Exactly one row of a group is kept, also where several share the largest id or
    every id is null. An empty input gives an empty result.

    This is a most-significant-digit radix partitioning: a round splits every group by the next
    bytes of its members. Members alone in their part leave as unique, those that ended there leave
    as equal, and only the rest carries its remaining bytes into the next round. Digits widen from
    round to round, so a text of n bytes takes about log(n) rounds. Members are counted before
    they are shuffled, so many copies of one text weigh no more than one.
    """
    return _grouped_rows(with_row_key(docs, "doc_id", "text"), Scratch(docs.sparkSession))


def _grouped_rows(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """:func:`exact_duplicates` over rows that have their keys."""

    def lower(column):
        return F.translate(F.coalesce(column, F.lit("")), ascii_uppercase, ascii_lowercase)

    normal = lower(F.col("text"))
    # The first bytes need only the first characters; whole texts are normalised once, below.
    head = F.substring(lower(F.substring("text", 1, FIRST_DIGIT)).cast("binary"), 1, FIRST_DIGIT)
    rows = keyed.select(ROW, "doc_id", F.lit(0).cast("long").alias("node"), F.sha2(normal.cast("binary"), 256).alias("text_sha256"),
                        normal.cast("binary").alias("rest"), head.alias("digit"))
    closed, width, level = [], FIRST_DIGIT, 0
    while True:
        parts = rows.groupBy("node", "digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            "node", "digit", F.monotonically_increasing_id().alias("child"))
        parts = scratch.save(parts)  # the numbers must not change between their uses
        goes_on = F.col("child").isNotNull() & (F.length("rest") >= width)
        # A merge join for any size: the cost of a small run then tells that of a large one.
        split = scratch.save(rows.join(parts.hint("merge"), ["node", "digit"], "left").select(
            ROW, "doc_id", "text_sha256", F.col("child").alias("node"), goes_on.alias("open"),
            F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest")))
        scratch.drop(parts)
        closed.append(split.where("NOT open").select(ROW, "doc_id", "text_sha256", "node", F.lit(level).alias("level")))
        still_open = split.where("open")
        if still_open.isEmpty():
            break
        width, level = min(width * GROWTH, WIDEST_DIGIT), level + 1
        rows = still_open.select(ROW, "doc_id", "text_sha256", "node", "rest",
                                 F.substring("rest", 1, width).alias("digit"))
    settled = reduce(DataFrame.unionByName, closed)
    groups = settled.where("node IS NOT NULL").groupBy("level", "node").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", ROW)).alias("top"))
    return settled.join(groups, ["level", "node"], "left").select(
        ROW, "doc_id",
        F.when(F.col("top").isNull(), F.col("doc_id")).otherwise(F.col("top.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(f"top.{ROW}") == F.col(ROW), F.lit(True)).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest ``doc_id``."""
    scratch = Scratch(docs.sparkSession)
    keyed = saved_rows(docs, scratch)
    dropped = scratch.save(_grouped_rows(keyed.select(ROW, "doc.doc_id", "doc.text"), scratch).where("NOT kept").select(ROW))
    scratch.drop_others(keyed, dropped)
    return without_rows(keyed, dropped)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs).drop(ROW)
