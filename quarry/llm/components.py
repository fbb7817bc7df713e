"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import Scratch


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each ``a``, the smallest node among itself and its ``b``s; hot nodes combine early."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``root``).

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Nodes without a link to another one are left out.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest node
    next to it, until only stars remain. That takes a number of rounds near the logarithm of
    the longest chain, and links never become more numerous.
    """
    links = scratch.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = _lowest_neighbour(larger)
        smaller = larger.join(lowest, "a").select("b", "low").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = scratch.save(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, following.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        scratch.drop(links)
        links = following
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
