"""Near-duplicate vectors, found through spherical-cap filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.rows import ROW, Scratch, in_block_pairs, units, with_row_key
from quarry.sources.tables import load

LEVEL = 10_000  # vectors for which the usual filters are made; larger tables get more filters
BLOCK = 1000  # vectors of one filter that a task compares with as many others at once


@dataclass(frozen=True)
class CapFilters:
    """Filter directions from a random product code, and the caps around them.

    A direction joins one random unit vector from each half of the space, so ``per_half`` squared
    directions need only twice ``per_half`` products. A vector passes the filters whose direction is
    within the cap: the cosine is at least ``height / sqrt(dimensions)``. A vector far from all
    directions takes wider caps, until it passes ``fewest``.
    """

    dimensions: int
    per_half: int = 300
    height: float = 3.3
    fewest: int = 30
    seed: int = 5

    @staticmethod
    def sized(dimensions: int, rows: int) -> CapFilters:
        """Filters for a table of ``rows`` vectors.

        Beyond ``LEVEL`` rows there are more directions with smaller caps, so that a filter holds about as many
        vectors as in a table of that size, and a vector passes slightly more of them to be found as surely.
        """
        growth = max(1.0, rows / LEVEL)
        rare = NormalDist().cdf(-CapFilters.height) / growth
        return CapFilters(dimensions, round(min(300, 8 * dimensions) * growth**0.55), -NormalDist().inv_cdf(rare),
                          round(CapFilters.fewest * growth**0.1))

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Sorted filter numbers of each unit vector."""
        random = np.random.default_rng(self.seed)
        middle = (self.dimensions + 1) // 2
        products = []
        for half in (vectors[:, :middle], vectors[:, middle:]):
            code = random.standard_normal((self.per_half, half.shape[1]))
            code /= np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300)
            products.append(half @ code.T)
        least = self.height * np.sqrt(2 / self.dimensions)
        top = min(self.fewest, self.per_half)
        found = []
        for first, second in zip(*products):
            # Only code words that can still reach the cap with the best partner are combined.
            near = (np.partition(x, -top)[-top:] for x in (first, second))
            threshold = min(least, np.partition(np.add.outer(*near).ravel(), -top)[-top])
            a = np.flatnonzero(first >= threshold - second.max() - 1e-9)
            b = np.flatnonzero(second >= threshold - first.max() - 1e-9)
            i, j = np.nonzero(first[a][:, None] + second[b][None, :] >= threshold)
            found.append(np.sort(a[i] * self.per_half + b[j]))
        return found


def unit_vector(values) -> np.ndarray | None:
    """``values`` scaled to length 1 in double precision; None if null, zero or not finite."""
    if values is None or len(values) == 0:
        return None
    vector = np.array(values, np.float64)  # a null component becomes NaN
    if not np.isfinite(vector).all() or not (largest := np.abs(vector).max()):
        return None
    vector /= largest
    return vector / np.linalg.norm(vector)


def _earlier(one: list[np.ndarray], other: list[np.ndarray], a: np.ndarray, b: np.ndarray, cap: int) -> np.ndarray:
    """Whether the vectors ``a`` of ``one`` and ``b`` of ``other`` share a filter before ``cap``."""
    before = [[f[: np.searchsorted(f, cap)] for f in side] for side in (one, other)]
    known = np.intersect1d(np.concatenate(before[0]), np.concatenate(before[1]))
    if not len(known):
        return np.zeros(len(a), bool)
    marks = []
    for side in before:
        mark = np.zeros((len(side), len(known)), np.float32)
        for i, filters in enumerate(side):
            mark[i, np.searchsorted(known, np.intersect1d(filters, known))] = 1
        marks.append(mark)
    return (marks[0] @ marks[1].T)[a, b] > 0


def _stars(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node each of ``nodes`` reaches over the links (a, b)."""
    root = np.arange(nodes)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def linked_vectors(vectors: DataFrame, least: float = 0.9, filters: CapFilters | None = None) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest ``vec_id`` that links lead to, itself included). Null, zero and
    non-finite vectors have no links. Every link is verified in double precision. A pair is found
    if it shares a filter: with the default filters over 99 % of pairs at cosine 0.9 do, and nearly
    all above. Vectors of different lengths are never linked. An empty input gives an empty result.

    Vectors are joined on their filters. A filter with many vectors is dealt into blocks, and each
    pair of blocks is compared as two matrices in a task of its own; tasks return counts and one link
    for each vector, never all pairs. A pair counts only in the first filter it shares. Equal vectors are
    compared once and counted as often as they occur. The number of filters grows with the table.
    """
    scratch = Scratch(vectors.sparkSession)
    keyed = scratch.save(with_row_key(vectors, "vec_id", "embedding"))
    kinds = scratch.save(keyed.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min(ROW).alias("rep"), F.count(F.lit(1)).alias("times")))
    rows = kinds.count()

    def pass_filters(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = [unit_vector(v) for v in frame["embedding"]]
            for size in {len(u) for u in units if u is not None}:
                at = [i for i, u in enumerate(units) if u is not None and len(u) == size]
                own = filters if filters and filters.dimensions == size else CapFilters.sized(size, rows)
                passed = own.passed(np.array([units[i] for i in at]))
                yield pd.DataFrame({ROW: frame["rep"].to_numpy()[at], "times": frame["times"].to_numpy()[at], "size": size, "unit": [units[i] for i in at], "caps": passed})

    passed = scratch.save(kinds.mapInPandas(
        pass_filters, f"{ROW} long, times long, size int, unit array<double>, caps array<long>"))
    dealt = in_block_pairs(passed.withColumn("cap", F.explode("caps")), ["size", "cap"], BLOCK)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, caps, cap = group[ROW].to_numpy(), group["caps"].tolist(), group["cap"].to_numpy()
        vectors, found = group["unit"].tolist(), [np.zeros((0, 2), np.int64)]
        for left, right, same in units(group, ["size", "cap"]):
            near = np.array([vectors[k] for k in left]) @ np.array([vectors[k] for k in right]).T >= least
            i, j = np.nonzero(np.triu(near, 1) if same else near)
            if len(i):
                new = ~_earlier([caps[k] for k in left], [caps[k] for k in right], i, j, cap[left[0]])
                found.append(np.stack([left[i[new]], right[j[new]]], axis=1))
        # A vector may stand in several filters of this task; its row number makes it one.
        own, first, at = np.unique(rows, return_index=True, return_inverse=True)
        times = group["times"].to_numpy()[first]
        a, b = at[np.concatenate(found)].T
        counts = np.zeros(len(own), np.int64)
        np.add.at(counts, a, times[b])
        np.add.at(counts, b, times[a])
        linked = np.flatnonzero(counts)
        return pd.DataFrame({ROW: own[linked], "near": own[_stars(len(own), a, b)[linked]], "n": counts[linked]})

    found = scratch.save(dealt.groupBy("part").applyInPandas(compare, f"{ROW} long, near long, n long"))
    counts = found.groupBy(ROW).agg(F.sum("n").alias("n"))
    reached = connected_components(found.select(F.col(ROW).alias("a"), F.col("near").alias("b")), scratch)
    placed = passed.select(ROW, "times").join(counts, ROW, "left").join(reached.withColumnRenamed("node", ROW), ROW, "left").select(
        F.col(ROW).alias("rep"), (F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", ROW).alias("root"))
    found = scratch.save(keyed.join(kinds.select("embedding", "rep"), "embedding", "left").select("vec_id", "rep").join(placed, "rep", "left"))
    # A component is named after its smallest id, which need not be on its first row.
    names = found.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("name"))
    return found.join(names, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("name", "vec_id").alias("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.9; one vector of a component is kept."""
    found = linked_vectors(load(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
