"""Find stretches of text that repeat a few words over and over, and reduce each to one period."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.rows import slices

TIMES = 4  # periods in the shortest run
WORDS = 6  # words in the shortest run
COMMON = 5  # words that a run's start shares with the place one period on: WORDS - 1, or (TIMES - 1) * 2 and more


def _refine(order: np.ndarray, start: np.ndarray, rank: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort classes of suffixes that share ``width`` words by the next ``width``; single suffixes drop out.

    ``order`` holds the suffixes class by class, ``start`` the rank of each one's class. A class has the
    rank of its first member, so that ranks of other classes stay right.
    """
    following = rank[order + width]
    by = np.lexsort((following, start))
    order, start, following = order[by], start[by], following[by]
    first = np.ones(len(order), bool)
    old = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
    first[1:] = (start[1:] != start[:-1]) | (following[1:] != following[:-1])
    place = np.arange(len(order))
    begins = np.repeat(old, np.diff(np.append(old, len(order))))
    start = start + np.maximum.accumulate(np.where(first, place, 0)) - begins
    rank[order] = start
    single = first & np.append(first[1:], True)
    return order[~single], start[~single]


def neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that are next to each other in sorted order and share ``COMMON`` words or more.

    Returns both positions of each pair and the exact number of words they share. Suffixes are sorted by
    doubling the words looked at; only those that are still alike are sorted again. Each text in ``words``
    ends with a number that occurs nowhere else, so nothing is shared beyond it.
    """
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    start = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    rank = np.empty_like(start)
    rank[order] = start
    single = first & np.append(first[1:], True)
    order, start = order[~single], start[~single]
    ranks, width = [rank.copy()], 1
    alike = np.zeros(0, np.int64)
    while len(order):
        order, start = _refine(order, start, rank, width)
        ranks.append(rank.copy())
        width *= 2
        if width == 4:  # all suffixes that share fewer words are out of play
            alike = order
    alike = alike[np.argsort(rank[alike])]
    a, b = alike[:-1].copy(), alike[1:].copy()
    left, right, shared = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][a] == ranks[level][b]
        step = same * (1 << level)
        a, b, shared = a + step, b + step, shared + step
    enough = shared >= COMMON
    return left[enough], right[enough], shared[enough]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in ``words`` as (start, length, period), in order of start and period.

    A run has ``TIMES`` periods and ``WORDS`` words at least, and no neighbouring word continues it.

    Suffixes are united into classes by falling number of shared words, as in Kruskal's algorithm; each class
    keeps its positions in order. A run of period ``q`` and length ``n`` starts at a position that shares exactly
    ``n - q`` words with the one ``q`` further on, and none between them shares as many (or the period would be
    smaller). So both become neighbours when their classes unite at that number, and every run is seen.
    All neighbours that near lie in a run, and those of one run agree in its period and its end.
    """
    left, right, shared = neighbours(words)
    classes: dict[int, list[int]] = {}
    runs: dict[tuple[int, int], int] = {}
    by = np.argsort(-shared, kind="stable")
    for a, b, common in zip(left[by].tolist(), right[by].tolist(), shared[by].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        reach = common // (TIMES - 1)
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            near = []
            if at and (i == 0 or small[i - 1] < large[at - 1]):
                near.append((large[at - 1], position))
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                near.append((position, large[at]))
            for low, high in near:
                if high - low <= reach and common + high - low >= WORDS:
                    key = high - low, high + common
                    runs[key] = min(low, runs.get(key, low))
            classes[position] = large
        classes[a] = classes[b] = large
        if len(small) < 8:
            for position in small:
                insort(large, position)
        else:
            large += small
            large.sort()  # merges the two sorted parts
    return sorted((start, end - start, period) for (period, end), start in runs.items())


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, equal only for equal words of one text, and where each text starts."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    lengths = np.array([len(text) for text in texts])
    text = np.repeat(np.arange(len(texts)), lengths)
    ends = np.cumsum(lengths)
    all_ = np.insert(words + text * (len(numbers) + 1), ends, np.arange(len(texts)) * (len(numbers) + 1) + len(numbers))
    return all_, ends - lengths + np.arange(len(texts))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            texts = [text.split() for text in part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
            words, begins = _numbered(texts)
            own: list[list] = [[] for _ in texts]
            for start, length, period in find_runs(words):
                text = int(np.searchsorted(begins, start, side="right")) - 1
                own[text].append({"start": start - int(begins[text]), "length": length, "period": period})
            left = []
            for text, runs in zip(texts, own):
                kept, at = [], 0
                for begin, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
                    kept += text[at:begin]
                    at = max(at, end)
                left.append(b" ".join(kept + text[at:]).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(own, kind), pa.array(left, pa.string())], names=["doc", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in a struct ``doc``, with ``runs`` and ``collapsed`` for each whole ``text``.

    Words are parted by ASCII white space. A run is a stretch of words with a smallest period, at least
    ``TIMES`` periods and ``WORDS`` words long, that continues neither way; runs may overlap. ``runs`` lists (start,
    length, period), counted in words from 0, in order. ``collapsed`` has the words that no run contains
    after its first period, joined by single spaces. Null and empty texts have no runs and an empty ``collapsed``;
    equal rows are treated alike, and an empty table gives none.

    Every text is read by itself, so nothing is shuffled. Tasks take about a megabyte of text at once,
    and a longer text alone.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), "text")
    found = StructType.fromDDL("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    schema = StructType([*rows.select("doc").schema, *found])
    return rows.mapInArrow(_find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs per ``doc_id``, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    # Whole periods and the rest apart, so that doubles tell any two fractions of words in one text from each other.
    best = F.expr("""array_min(transform(runs, r -> struct(
        -(r.length div r.period) AS whole, -((r.length % r.period) / r.period) AS rest, r.start, r.period, r.length)))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select("doc.doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
