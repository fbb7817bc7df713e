"""Groups of documents that share most of their five-word shingles, joined with signature trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.repeats import _BASE, _powers, prefix_hashes
from quarry.llm.rows import ROW, Scratch, in_block_pairs, saved_rows, slices, text_bytes, units, without_rows
from quarry.sources.tables import load

WORDS = 5
LEAST = 80  # hundredths of the union that two sets must share
LOWEST = 20  # shingles with the smallest hashes; linked sets share one but for a chance of 0.2 ** 20
SKETCH = 48  # shingles with the smallest hashes that a row carries along
COMMON = 4  # a linked pair has a quarter of its sketches in common, but for a chance near 1e-16
BITS, SKETCH_BITS = 2048, 1024  # in a signature of all shingles, and of the sketch
FAN = 8  # children of a tree node
BLOCK = 2000
FEW = 4  # pairs a row

_MIX = np.random.default_rng(23).integers(1, 2**63, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; A-Z is read as a-z, ASCII white space parts words."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    # A space before and after keeps words of neighbouring texts apart.
    padded = np.insert(data, offsets, 32)
    offsets = offsets + np.arange(len(offsets))
    word = ~((padded == 32) | (padded >= 9) & (padded <= 13))
    edges = np.flatnonzero(np.diff(word.astype(np.int8)))
    begins, ends = edges[::2] + 1, edges[1::2] + 1
    sums = prefix_hashes(padded, _powers(_BASE, len(padded)))
    words = _mixed((sums[ends] - sums[begins]) * _powers(pow(_BASE, -1, 2**64), len(padded))[begins])
    joined = sum(words[k : len(words) - WORDS + 1 + k] * _MIX[k] for k in range(WORDS)) if len(words) >= WORDS else words[:0]
    joined = _mixed(joined)
    first = np.searchsorted(begins, offsets)
    found = []
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        if stop - start >= WORDS:
            found.append(np.unique(joined[start : stop - WORDS + 1]))
        elif stop > start:  # the few words there are form one shingle, which no longer text has
            few = words[start:stop]
            terms = np.append(few * _MIX[: len(few)], _MIX[WORDS:] * np.uint64(len(few)))
            found.append(_mixed(terms.sum(keepdims=True)))
        else:
            found.append(joined[:0])
    return found


def signature(shingles: np.ndarray, size: int = BITS) -> np.ndarray:
    """A bitmap with a bit for each shingle; several may share one."""
    bits = np.zeros(size, bool)
    bits[(_mixed(shingles) >> np.uint64(40)).astype(np.int64) % size] = True
    return np.packbits(bits)


def tree_join(bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different ``groups`` whose signatures allow the needed overlap.

    A node of the tree holds the OR of the bitmaps below it and the range of their sizes. Starting at
    the root, pairs of nodes are opened together, unless the bits they share, plus the shingles that may
    hide behind a shared bit, are too few for any pair below. ``side`` limits pairs to different sides.
    """
    side = np.arange(len(sizes)) * 0 if side is None else side
    order = np.lexsort([sizes, groups, side])
    bits = np.ascontiguousarray(bits[order]).view(np.uint64)
    hidden = sizes[order] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [(bits, sizes[order], sizes[order], hidden, groups[order], groups[order])]
    while len(levels[-1][0]) > FAN:
        at = np.arange(0, len(levels[-1][0]), FAN)
        how = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip(how, levels[-1])))
    a, b = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        node, least, most, hide, low, high = levels[depth]
        kept = []
        for at in range(0, len(a), 100_000):
            i, j = a[at : at + 100_000], b[at : at + 100_000]
            shared = np.bitwise_count(node[i] & node[j]).sum(axis=1, dtype=np.int64) + np.minimum(hide[i], hide[j])
            enough = (100 + LEAST) * shared >= LEAST * (least[i] + least[j])
            sized = (100 * most[i] >= LEAST * least[j]) & (100 * most[j] >= LEAST * least[i])
            one_group = (low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j])
            kept.append(enough & sized & ~one_group)
        kept = np.concatenate(kept) if kept else np.zeros(0, bool)
        a, b = a[kept], b[kept]
        if depth:
            below = len(levels[depth - 1][0])
            i, j = np.divmod(np.arange(FAN * FAN), FAN)
            a, b = (a[:, None] * FAN + i).ravel(), (b[:, None] * FAN + j).ravel()
            inside = (a <= b) & (b < below)
            a, b = a[inside], b[inside]
    a, b = order[a], order[b]
    apart = (a != b) & ((side[a] != side[b]) if side.any() else True)
    return a[apart], b[apart]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            sets = shingle_sets(part.column("text"))
            totals = [(int(s.sum()), int(_mixed(s).sum())) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(ROW), pa.array([len(s) for s in sets], pa.int64()), pa.array([f"{a:x}-{b:x}" for a, b in totals]),
                 pa.array([s[:LOWEST].view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                 pa.array([signature(s[:SKETCH], SKETCH_BITS).tobytes() for s in sets], pa.binary())],
                names=[ROW, "n", "digest", "lowest", "bits", "sketch"])


def alike(sketches: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sketches at ``a`` and ``b`` have enough in common for their sets to be similar.

    Signatures of long texts are nearly full and tell little; the smallest hashes still do. A hash among the
    smallest of the union that is in both sets is in both sketches, whose common bits are counted.
    """
    held = np.minimum(sizes, SKETCH)
    hidden = held - np.bitwise_count(sketches).sum(axis=1, dtype=np.int64)
    enough = np.zeros(len(a), bool)
    for at in range(0, len(a), 100_000):
        i, j = a[at : at + 100_000], b[at : at + 100_000]
        shared = np.bitwise_count(sketches[i] & sketches[j]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[i], hidden[j])
        enough[at : at + 100_000] = COMMON * shared >= np.minimum(held[i], held[j])
    return enough


def table(bitmaps: list[bytes], rows: np.ndarray) -> np.ndarray:
    """The bitmaps of ``rows``, one a row."""
    return np.frombuffer(b"".join([bitmaps[k] for k in rows]), np.uint64).reshape(len(rows), -1)


def _cross(every: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds pairs of rows that may be similar, between different components that meet at a token.

    Unless ``every`` pair is wanted, a meeting with more than ``FEW`` pairs a row gives each component one pair only, with
    the first of the others: that joins a large group without listing all its pairs. ``more`` marks such meetings.
    """
    def find(group: pd.DataFrame) -> pd.DataFrame:
        rows, sizes, own, tokens = (group[c].to_numpy() for c in (ROW, "n", "root", "token"))
        bits, sketches, found = group["bits"].tolist(), group["sketch"].tolist(), [np.zeros((0, 4), np.int64)]
        for left, right, same in units(group, ["token"]):
            both = left if same else np.concatenate([left, right])
            side = None if same else np.repeat([0, 1], [len(left), len(right)])
            a, b = tree_join(table(bits, both), sizes[both], own[both], side)
            near = alike(table(sketches, both), sizes[both], a, b)
            a, b = both[a[near]], both[b[near]]
            more = 0
            if not every and len(a) > FEW * len(both):
                low, high = np.sort(np.stack([own[a], own[b]]), axis=0)
                order = np.lexsort([low, high])
                first = order[np.append(True, np.diff(high[order]) != 0)]
                a, b, more = a[first], b[first], 1
            found.append(np.stack([np.minimum(rows[a], rows[b]), np.maximum(rows[a], rows[b]), tokens[a], np.full(len(a), more)], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b", "token", "more"])

    return find


def _verified(pairs: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``pairs`` of rows whose whole sets share enough."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column(ROW), pa.array(found, pa.list_(pa.int64()))], names=[ROW, "shingles"])

    rows = pairs.select(F.explode(F.array("a", "b")).alias(ROW)).distinct()
    whole = scratch.save(texts.join(rows, ROW).mapInArrow(sets, f"{ROW} long, shingles array<long>"))
    one, other = (whole.select(F.col(ROW).alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    found = scratch.save(pairs.join(one, "a").join(other, "b").where(shared * (100 + LEAST) >= total * LEAST).select("a", "b"))
    scratch.drop(whole)
    return found


def similar_documents(docs: DataFrame) -> DataFrame:
    """Link the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of 0.8.

    Returns one row per input row: ``row``, ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` that
    links lead to, itself included) and ``root`` (one row number per component). A text with fewer than five
    words has all of them as one shingle; a null text or one without words has none and no links.

    Rows meet where they share one of their lowest shingle hashes. First each row is compared with one hub of
    every such meeting, which settles most groups of copies with few comparisons. Where rows of different
    components still meet, signature trees find the remaining pairs that may be similar. Whole sets decide
    about every pair. Where very many pairs meet, each component first gets one of them, which joins most groups; only where
    different ones still meet are the other pairs looked at. Equal sets are compared once; very popular shingles are dealt out in blocks.
    """
    scratch = Scratch(docs.sparkSession)
    return _similar_rows(saved_rows(docs.select("doc_id", "text"), scratch), scratch)


def _similar_rows(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """:func:`similar_documents` over rows that have their keys."""
    texts = keyed.select(ROW, F.coalesce("doc.text", F.lit("")).alias("text"))
    described = scratch.save(texts.mapInArrow(
        _describe, f"{ROW} long, n long, digest string, lowest array<long>, bits binary, sketch binary"))
    equal = described.where("n > 0").groupBy("n", "digest").agg(F.min(ROW).alias("rep"), F.count(F.lit(1)).alias("times"))
    copies = described.join(equal.where("times > 1"), ["n", "digest"]).where(f"{ROW} <> rep").select(
        F.col(ROW).alias("a"), F.col("rep").alias("b"))
    copies = scratch.save(copies)
    single = described.join(copies.select(F.col("a").alias(ROW)), ROW, "left_anti")
    tokens = scratch.save(single.select(ROW, "n", F.explode("lowest").alias("token")))

    hubs = tokens.groupBy("token").agg(F.min(F.struct(ROW, "n")).alias("hub"), F.count(F.lit(1)).alias("times")).where("times > 1")
    near = tokens.join(hubs, "token").where(f"{ROW} <> hub.{ROW} AND 100 * least(n, hub.n) >= {LEAST} * greatest(n, hub.n)")
    near = near.select(F.col(f"hub.{ROW}").alias("a"), F.col(ROW).alias("b")).distinct()
    one, other = (single.select(F.col(ROW).alias(c), F.col("bits").alias(f"bits_{c}"), F.col("n").alias(f"n_{c}")) for c in "ab")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("bits_a", "bits_b"))
            n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            hidden = np.minimum(n - np.bitwise_count(x).sum(axis=1, dtype=np.int64), m - np.bitwise_count(y).sum(axis=1, dtype=np.int64))
            shared = np.bitwise_count(x & y).sum(axis=1, dtype=np.int64) + hidden
            yield batch.select(["a", "b"]).filter(pa.array((100 + LEAST) * shared >= LEAST * (n + m)))

    near = scratch.save(near.join(one, "a").join(other, "b").mapInArrow(possible, "a long, b long"))
    links = copies.unionByName(_verified(near, texts, scratch))

    roots = connected_components(links, scratch).withColumnRenamed("node", ROW)
    tried = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    meeting = tokens
    for every in (False, True):
        placed = meeting.join(roots, ROW, "left").withColumn("root", F.coalesce("root", ROW))
        mixed = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("token")
        members = scratch.save(placed.join(mixed, "token").join(single.select(ROW, "bits", "sketch"), ROW))
        cross = scratch.save(in_block_pairs(members, ["token"], BLOCK).groupBy("part").applyInPandas(
            _cross(every), "a long, b long, token long, more long"))
        scratch.drop(members)
        fresh = scratch.save(cross.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"))
        links = links.unionByName(_verified(fresh, texts, scratch))
        roots = connected_components(links, scratch).withColumnRenamed("node", ROW)
        # Where pairs were left out, they count unless their components are joined by now.
        meeting, tried = tokens.join(cross.where("more = 1").select("token").distinct(), "token"), tried.unionByName(fresh)
        if meeting.isEmpty():
            break

    ids = keyed.select(ROW, "doc.doc_id").join(described.select(ROW, "n"), ROW).join(roots, ROW, "left")
    ids = ids.withColumn("root", F.coalesce("root", ROW))
    names = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = scratch.save(ids.join(names, "root").select(ROW, "doc_id", F.col("n").alias("n_shingles"), "component_id", "root"))
    scratch.drop_others(keyed, found)
    return found


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one that comes first."""
    scratch = Scratch(docs.sparkSession)
    keyed = saved_rows(docs, scratch)
    return without_rows(keyed, _similar_rows(keyed, scratch).where(f"{ROW} <> root"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return similar_documents(load(spark, data_dir, "documents").select("doc_id", "text")).drop(ROW, "root")
