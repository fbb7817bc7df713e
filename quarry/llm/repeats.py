"""Remove passages that occur more than once in a corpus, with hash-compared suffix sorting."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import ROW, Scratch, compressed_texts, saved_rows, slices, text_bytes, unpacked
from quarry.sources.tables import load

SPAN = 400  # bytes of a repeated string, unless another number is asked for; more than REACH
GRAM = 32  # bytes whose hash makes a position an anchor
REACH = 128  # starts handled together: they share SPAN - REACH + 1 bytes
CHUNK = 1 << 20  # positions hashed at once
GROUP = 2000  # texts sorted together, on average; far larger groups are narrowed down instead
WIDTHS = (32, 8, 2, 1)  # starts that stay together in each step of narrowing

_RANDOM = np.random.default_rng(11)
_BYTE, _OTHER_BYTE = _RANDOM.integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % 2**64, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def prefix_hashes(data: np.ndarray, powers: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Polynomial hashes of every prefix, modulo 2^64, with a random number for each byte value."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[: len(data)], dtype=np.uint64)])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def find_stretches(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Cut the possible starts of each text into stretches that equal strings cut alike.

    Every ``span``-byte string has an anchor, its gram with the smallest hash, at a place that depends
    on the string alone. Neighbouring starts with one anchor form a stretch; ``core`` hashes the
    bytes that all its strings share, so strings can be equal only if their cores are. ``own`` hashes
    the whole stretch another way; together they tell equal stretches.
    """
    powers, inverse = _powers(_BASE, CHUNK + span), _powers(pow(_BASE, -1, 2**64), CHUNK + span)
    shared = span - REACH + 1
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            rows = part.column(ROW).to_numpy()
            for origin in range(0, len(data) - span + 1, CHUNK):
                own = data[origin : origin + CHUNK + span - 1]
                sums = prefix_hashes(own, powers)
                grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[: len(own) - GRAM + 1]
                grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                order = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
                anchor = (_window_minimum(order, span - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                starts = np.arange(len(anchor))
                source = np.searchsorted(offsets, starts + origin, side="right") - 1
                inside = starts + origin + span <= offsets[source + 1]
                starts, anchor, source = starts[inside], anchor[inside], source[inside]
                if not len(starts):
                    continue
                step = (anchor - starts) // REACH
                new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(step) != 0) | (np.diff(starts) != 1)) + 1
                first, last = np.append(0, new), np.append(new, len(starts)) - 1
                core = anchor[first] - REACH * step[first]
                key = (sums[core + shared] - sums[core]) * inverse[core] + step[first].astype(np.uint64)
                sums = prefix_hashes(own, powers, _OTHER_BYTE)
                whole = (sums[starts[last] + span] - sums[starts[first]]) * inverse[starts[first]]
                yield pa.RecordBatch.from_pydict({
                    ROW: rows[source[first]], "start": (starts[first] + origin - offsets[source[first]]).astype(np.int32),
                    "more": (last - first).astype(np.int16), "lead": (core - starts[first]).astype(np.int16),
                    "core": key.view(np.int64), "own": whole.view(np.int64)})


def common_length(sums: np.ndarray, powers: np.ndarray, a: np.ndarray, b: np.ndarray, span: int) -> np.ndarray:
    """How many bytes, up to ``span``, the suffixes at ``a`` and ``b`` have in common, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), span)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sums[a]) * powers[b] == (sums[b + middle] - sums[b]) * powers[a]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, powers: np.ndarray, items: np.ndarray, bucket: np.ndarray,
                  span: int) -> np.ndarray:
    """Merge-sort the suffixes at ``items`` inside each run of equal ``bucket`` by their first bytes.

    All merges of a level run together: each suffix finds its place in the run it merges with by
    binary search, comparing suffixes through their common length.
    """
    edges = np.flatnonzero(np.diff(bucket)) + 1
    starts = np.repeat(np.append(0, edges), np.diff(np.concatenate([[0], edges, [len(items)]])))
    ends = np.repeat(np.append(edges, len(items)), np.diff(np.concatenate([[0], edges, [len(items)]])))
    place, width = np.arange(len(items)), 1
    while width < (ends - starts).max(initial=0):
        run = (place - starts) // width
        own = starts + run * width
        other = np.minimum(starts + (run ^ 1) * width, ends)
        low, high = other.copy(), np.minimum(other + width, ends)
        after = (run & 1).astype(bool)  # equal suffixes keep their order
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            a, b = items[middle], items[open_]
            same = common_length(sums, powers, a, b, span)
            tied = same == span
            step = np.minimum(same, span - 1)
            smaller = np.where(tied, after[open_], data[a + step] < data[b + step])
            low[open_] = np.where(smaller, middle + 1, low[open_])
            high[open_] = np.where(smaller, high[open_], middle)
        target = np.minimum(own, other) + (place - own) + (low - other)
        merged = np.empty_like(items)
        merged[target] = items
        items, width = merged, width * 2
    return items


def repeated_starts(texts: list[bytes], leads: np.ndarray, cores: np.ndarray, span: int) -> list[np.ndarray]:
    """For each text, the starts of ``span``-byte strings that also occur in another one of its core."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    powers = _powers(_BASE, len(data) + 1)
    sums = prefix_hashes(data, powers)
    counts = lengths - span + 1
    source = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal strings have equal cores at equal distances, so only those are compared.
    group = np.unique(cores, return_inverse=True)[1][source] * (REACH + 1) + leads[source] - start
    order = np.argsort(group, kind="stable")
    items, group = (begins[source] + start)[order], group[order]
    items = sort_suffixes(data, sums, powers, items, group, span)
    pairs = np.flatnonzero(group[1:] == group[:-1])
    a, b = items[pairs], items[pairs + 1]
    equal = common_length(sums, powers, a, b, span) == span
    a, b = a[equal], b[equal]
    reach = np.arange(span)
    for at in range(0, len(a), 20_000):  # hashes may collide, bytes cannot
        true = (data[a[at : at + 20_000, None] + reach] == data[b[at : at + 20_000, None] + reach]).all(axis=1)
        a[at : at + 20_000][~true] = b[at : at + 20_000][~true] = -1
    found = np.unique(np.concatenate([a, b]))
    found = found[found >= 0]
    owner = np.searchsorted(begins, found, side="right") - 1
    return [part - begins[i] for i, part in enumerate(np.split(found, np.searchsorted(owner, np.arange(1, len(texts)))))]


def _runs(starts: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last of each run of successive numbers."""
    cut = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.append(0, cut)].tolist(), starts[np.append(cut, len(starts)) - 1].tolist()


def _compare(group: pd.DataFrame, span: int) -> pd.DataFrame:
    starts = repeated_starts(group["text"].tolist(), group["lead"].to_numpy(), group["core"].to_numpy(), span)
    some = [i for i, s in enumerate(starts) if len(s)]
    runs = [_runs(starts[i]) for i in some]
    return group.iloc[some][KIND].assign(first=[r[0] for r in runs], last=[r[1] for r in runs])


KIND = ["core", "own", "lead", "more"]  # equal stretches agree in these


def _cut(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are asked for in each text."""
    for batch in batches:
        for part in slices(batch, "packed"):
            found, texts = [], []
            for text, own in zip(unpacked(part.column("packed")), part.column("stretches").to_pylist()):
                found += own
                texts += [text[s["start"] : s["start"] + s["more"] + span] for s in own]
            kinds = pa.Table.from_pylist(found, pa.schema([("core", pa.int64()), ("own", pa.int64()), ("lead", pa.int16()), ("more", pa.int16())]))
            yield from kinds.append_column("text", pa.array(texts, pa.binary())).combine_chunks().to_batches()


def narrowed_repeats(stretches: DataFrame, scratch: Scratch, span: int) -> DataFrame:
    """Runs of repeated starts in ``text`` of the stretches, for any number of different ones around one core.

    Stretches are cut into ever narrower parts by the distance of their starts from the core. Equal parts are
    repeated as a whole, and one of them stands for all from then on. Parts that share no bytes that all
    their strings cover have no repeated string and go. So only the parts where texts begin to differ are cut further.
    """
    parts, found = stretches.select(*KIND, "text", F.lit(0).alias("first"), F.col("more").cast("int").alias("last")), []
    for width in WIDTHS:
        block = F.explode(F.sequence(F.expr(f"(lead - last) div {width}"), F.expr(f"(lead - first) div {width}"))).alias("block")
        parts = parts.select("*", block).withColumns({
            "first": F.expr(f"greatest(first, lead - block * {width} - {width - 1})").cast("int"),
            "last": F.expr(f"least(last, lead - block * {width})").cast("int"),
            "shared": F.expr(f"substring(text, cast(lead - block * {width} + 1 as int), {span - width + 1})")})
        parts = scratch.save(parts.withColumn("whole", F.expr(f"substring(text, first + 1, last - first + {span})")).drop("block"))
        equal = parts.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*KIND, "first", "last", "shared", "text")).alias("one"))
        equal = scratch.save(equal)
        found.append(parts.join(equal.where("n > 1").select("whole"), "whole").select(*KIND, F.array("first").alias("first"), F.array("last").alias("last")))
        left = equal.select("one.*")
        parts = left.join(left.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shared"), "shared").drop("shared")
    return reduce(DataFrame.unionByName, found)


def repeated_spans(keyed: DataFrame, scratch: Scratch, span: int = SPAN) -> DataFrame:
    """Byte spans of the texts in ``keyed`` (see :func:`saved_rows`) covered by strings of ``span`` bytes that start in two places or more.

    Returns ``row`` and ``spans``, an array of (``begin``, ``end``) that may overlap, for the rows that
    have any. Matches may overlap and may lie in one text; they never cross texts.
    """
    long_ = keyed.select(ROW, "doc.text").where(F.octet_length("text") >= span)
    stretches = scratch.save(long_.mapInArrow(
        partial(find_stretches, span=span), f"{ROW} long, start int, more short, lead short, core long, own long"))
    shared = stretches.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    common = scratch.save(stretches.join(shared.hint("merge"), "core"))
    scratch.drop(stretches)

    # Equal stretches are counted; one of each kind stands for all where kinds must be compared.
    kinds = scratch.save(common.groupBy(*KIND).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(ROW, "start")).alias("at")))
    whole = kinds.where("n > 1").select(*KIND, F.array(F.lit(0)).alias("first"), F.array(F.col("more").cast("int")).alias("last"))
    sizes = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    wanted = kinds.join(sizes.where("kinds > 1 AND least = 1").select("core"), "core").groupBy(f"at.{ROW}").agg(
        F.collect_list(F.struct("at.start", *KIND)).alias("stretches"))
    texts = compressed_texts(keyed, F.lit(0)).select(ROW, "packed")
    mixed = scratch.save(texts.join(wanted.hint("merge"), ROW).mapInArrow(
        partial(_cut, span=span), "core long, own long, lead short, more short, text binary"))
    mixed = mixed.join(sizes.select("core", "kinds"), "core")

    total, most = sizes.agg(F.sum("kinds"), F.max("kinds")).first()
    groups, most = max(1, (total or 0) // GROUP), most or 0
    result = "core long, own long, lead short, more short, first array<int>, last array<int>"
    compared = mixed.where(F.col("kinds") <= GROUP).groupBy(
        F.pmod(F.xxhash64("core"), F.lit(groups)).alias("group")).applyInPandas(lambda group: _compare(group, span), result)
    found = whole.unionByName(compared)
    if most > GROUP:  # such a core would fill a task
        found = found.unionByName(narrowed_repeats(mixed.where(F.col("kinds") > GROUP), scratch, span))
    spans = common.join(found, KIND).select(ROW, "start", F.explode(F.arrays_zip("first", "last")).alias("run"))
    spans = scratch.save(spans.groupBy(ROW).agg(F.collect_list(F.struct(
        (F.col("start") + F.col("run.first")).alias("begin"), (F.col("start") + F.col("run.last") + span).alias("end"))).alias("spans")))
    scratch.drop_others(keyed, spans)
    return spans


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Union of spans, in order."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def map_kept(docs: DataFrame, added: str, describe: Callable[[bytes | None, list, bytes], tuple],
             span: int = SPAN, words: int = 0) -> DataFrame:
    """Remove repeated passages; ``describe`` gives the ``added`` columns of each text.

    It gets the text's bytes, the removed spans and the bytes that are left. The other columns of ``docs``
    come back in a struct ``doc``. Repeated passages of fewer than ``words`` words stay.
    """
    scratch = Scratch(docs.sparkSession)
    keyed = saved_rows(docs, scratch)
    spans = repeated_spans(keyed, scratch, span)
    rows = compressed_texts(keyed, *(F.col("doc").getField(c).alias(c) for c in docs.columns if c != "text"))
    joined = rows.join(spans.hint("merge"), ROW, "left").select("doc", "packed", "spans")
    schema = joined.select("doc", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in added.split(", "))).schema
    types = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in added.split(", ")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "packed"):
                found = []
                for data, own in zip(unpacked(part.column("packed")), part.column("spans").to_pylist()):
                    merged, at, left = [s for s in merge_spans(own or []) if len(data[s[0] : s[1]].split()) >= words], 0, []
                    for begin, end in merged:
                        left.append(data[at:begin])
                        at = end
                    found.append(describe(data, merged, b"".join([*left, (data or b"")[at:]])))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types.types)]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *columns], names=["doc", *types.names])

    return joined.mapInArrow(apply, schema)


def remove_repeats(docs: DataFrame, span: int = SPAN, words: int = 0) -> DataFrame:
    """``docs`` with every passage of ``span`` or more bytes, and ``words`` or more words, that occurs twice cut out of ``text``.

    All its occurrences go. A character cut in two goes entirely, a null text stays null, and a text
    that is repeated as a whole becomes empty.
    """
    result = map_kept(docs, "kept string", lambda data, removed, kept: (None if data is None else kept.decode("utf-8", "ignore"),), span, words)
    return result.select(*(F.col("kept").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, a digest of the bytes that are left, and these as text.

    In the text, a character cut in two goes entirely.
    """
    def describe(data: bytes | None, removed: list, kept: bytes) -> tuple:
        return (len(data or b""), sum(end - begin for begin, end in removed), len(removed), hashlib.sha256(kept).hexdigest(),
                kept.decode("utf-8", "ignore"))

    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    added = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    return map_kept(docs, added, describe).select("doc.doc_id", *(c.split()[0] for c in added.split(", ")))
