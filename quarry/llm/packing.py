"""Pack tokenised documents into fixed-length training sequences with a grouping genetic algorithm."""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import ROW, Scratch, with_row_key
from quarry.sources.tables import load

# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = bytes(4)  # id 0 follows every document

CELL = 4096  # documents packed together, on average; also the bound on what one task holds
ISLANDS, EPOCHS, POPULATION, CROSSOVERS = 2, 2, 4, 6


class TokenTable:
    """Byte-pair ids of a text, as little-endian 32-bit integers, encoding each distinct word once.

    A space followed by another character always starts a new unit of the split pattern, so a text
    may be cut there. About ``most`` words are kept, the first ones met, which are the common ones.
    """

    def __init__(self, ranks: bytes, most: int = 100_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("pack", pat_str=PATTERN, mergeable_ranks=vocabulary,
                                          special_tokens={END_OF_TEXT: len(vocabulary)})
        self.spaced = np.zeros(len(vocabulary) + 1, bool)
        self.spaced[[rank for token, rank in vocabulary.items() if token.startswith(b" ")]] = True
        self.most = most
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            new = list(dict.fromkeys([word for word, ids in zip(words, found) if ids is None]))
            if "" in new or any(word[0].isspace() for word in new):
                return self._ids(text)  # runs of white space may belong together
            # One call for all: only a word's first token starts with a space.
            ids = self._ids(" " + " ".join(new))
            starts = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist()
            extra = {word: ids[start:end] for word, start, end in zip(new, starts, [*starts[1:], len(ids)], strict=True)}
            if len(self.known) < self.most:
                self.known.update(extra)
            found = [extra[word] if ids is None else ids for word, ids in zip(words, found)]
        return self._ids(first) + b"".join(found)


def token_pieces(docs: DataFrame, ranks_path: str, length: int) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut what exceeds ``length`` tokens.

    Returns ``row``, ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary, little-endian
    unsigned 32-bit). A document ends with id 0; a null text is that id alone. Of a longer document,
    all pieces but the first are full.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    schema = "row long, doc_id {}, piece int, start long, length long, ids binary".format(
        docs.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                source, number, starts, ids = [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    found = table.encode(text or "") + SEPARATOR
                    total = len(found) // 4
                    first = (total - 1) % length + 1
                    edges = [0, *range(first, total + 1, length)]
                    for k, (start, end) in enumerate(zip(edges, edges[1:])):
                        source.append(i)
                        number.append(k)
                        starts.append(start)
                        ids.append(found[4 * start : 4 * end])
                own = part.select([ROW, "doc_id"]).take(pa.array(source, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(number, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[ROW, "doc_id", "piece", "start", "length", "ids"])

    return with_row_key(docs, "doc_id", "text").mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: list[list[int]], room: int) -> None:
    """Put ``items``, largest first, into the fullest bin that still has space, opening new ones."""
    free = sorted((room - int(sizes[b].sum()), k) for k, b in enumerate(bins))
    for item in items[np.argsort(-sizes[items], kind="stable")].tolist():
        size = int(sizes[item])
        at = bisect_left(free, (size, -1))
        if at == len(free):
            bins.append([])
            space, k = room, len(bins) - 1
        else:
            space, k = free.pop(at)
        bins[k].append(item)
        if space > size:
            insort(free, (space - size, k))


def _fitness(sizes: np.ndarray, bins: list[list[int]], room: int) -> float:
    """Fewer bins first; then bins that are full or nearly empty rather than half full."""
    fill = np.array([sizes[b].sum() for b in bins]) / room
    return float(np.mean(fill**2)) if bins else 1.0


def _crossover(sizes: np.ndarray, mother: list[list[int]], father: list[list[int]], room: int,
               random: np.random.Generator) -> list[list[int]]:
    """Inject well-filled bins of ``father`` into ``mother`` and pack again what they displace."""
    fill = np.array([sizes[b].sum() for b in father])
    well = np.flatnonzero(fill >= np.median(fill))
    chosen = random.choice(well, max(1, len(well) // 8), replace=False)
    injected = [list(father[k]) for k in chosen]
    taken = np.zeros(len(sizes), bool)
    taken[[item for b in injected for item in b]] = True
    kept, loose = [], []
    for b in mother:
        if taken[b].any():
            loose += [item for item in b if not taken[item]]
        else:
            kept.append(list(b))
    # The emptiest bins are opened too, so that their documents can fill gaps elsewhere.
    kept.sort(key=lambda b: -int(sizes[b].sum()))
    for b in kept[len(kept) - len(kept) // 20 :]:
        loose += b
    child = injected + kept[: len(kept) - len(kept) // 20]
    best_fit(sizes, np.array(loose, np.int64), child, room)
    return child


def evolve(sizes: np.ndarray, room: int, seed: int, migrants: list[list[list[int]]] = ()) -> list[list[int]]:
    """One island's best grouping of ``sizes`` into bins of ``room`` after a few generations."""
    random = np.random.default_rng(seed)
    everything = np.arange(len(sizes))
    floor = -(-int(sizes.sum()) // room)
    population = [list(m) for m in migrants]
    while len(population) < POPULATION and all(len(g) > floor for g in population):
        grouping: list[list[int]] = []
        # The first is plain best fit; the others start from a random part packed beforehand.
        early = everything[random.random(len(sizes)) < (0.3 if population else 0)]
        best_fit(sizes, early, grouping, room)
        best_fit(sizes, np.setdiff1d(everything, early), grouping, room)
        population.append(grouping)
    scored = sorted(((_fitness(sizes, g, room), g) for g in population), key=lambda x: -x[0])
    for _ in range(CROSSOVERS):
        if len(scored[0][1]) <= floor:
            break  # no grouping can have fewer bins
        a, b = random.choice(len(scored), 2, replace=False)
        child = _crossover(sizes, scored[min(a, b)][1], scored[max(a, b)][1], room, random)
        scored = sorted([*scored, (_fitness(sizes, child, room), child)], key=lambda x: -x[0])[:POPULATION]
    return scored[0][1]


def _evolved(loose: DataFrame, length: int, cells: int, level: int, scratch: Scratch) -> DataFrame:
    """Group ``loose`` pieces in ``cells`` cells: one row per sequence with its ``members`` and their total ``fill``.

    ``open`` marks the emptiest sequence of each cell, unless it is full.
    """
    dealt = loose.withColumn("cell", F.pmod(F.xxhash64(ROW, "piece", F.lit(level)), F.lit(cells)))
    state = dealt.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct(ROW, "piece", "length"))).alias("items"))
    state = state.select("cell", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "items",
                         F.array().cast("array<array<int>>").alias("grouping"))
    kind = "cell long, island int, items array<struct<row:long,piece:int,length:long>>, grouping array<array<int>>"

    for epoch in range(EPOCHS):
        def live(frames: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = []
                for place, island, items, *groupings in frame.itertuples(index=False):
                    sizes = np.array([item["length"] for item in items])
                    migrants = [[list(b) for b in g] for g in groupings if len(g)]
                    found.append(evolve(sizes, length, hash((place, island, epoch)) % 2**32, migrants))
                yield frame[["cell", "island", "items"]].assign(grouping=found)

        state = scratch.save(state.repartition("cell", "island").mapInPandas(live, kind))
        if epoch + 1 < EPOCHS:
            elite = state.select("cell", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("grouping").alias("migrant"))
            state = state.join(elite, ["cell", "island"]).select("cell", "island", "items", "grouping", "migrant")

    best = state.groupBy("cell").agg(F.min_by(F.struct("items", "grouping"), F.struct(F.size("grouping"), "island")).alias("best"))
    best = best.select("cell", F.expr("transform(best.grouping, g -> transform(g, m -> best.items[m]))").alias("bins"))
    best = best.withColumn("fills", F.expr("transform(bins, b -> aggregate(b, 0L, (total, item) -> total + item.length))"))
    bins = best.select("cell", "fills", F.posexplode("bins").alias("bin", "members"))
    return bins.select(
        (F.lit(level << 58) + F.col("cell") * (1 << 32) + F.col("bin")).alias("sequence_id"), "members",
        F.expr("fills[bin] < {0} AND bin + 1 = array_position(fills, array_min(fills))".format(length)).alias("open"))


def pack(pieces: DataFrame, length: int, cell: int = CELL) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``row``, ``piece``, ``length`` and others).

    Sequences hold at most ``length`` tokens; a piece's ``offset`` is its gapless place in one. A full
    piece is a sequence by itself. The others are dealt at random into cells of about ``cell`` pieces.
    In each cell, several islands evolve groupings of the same pieces; between epochs each
    island's best one migrates to the next island, and the best of all islands is the result. The
    emptiest sequences of all cells are then opened and their pieces packed with each other in the same way,
    until one cell holds them all. An empty input gives an empty result.
    """
    scratch = Scratch(pieces.sparkSession)
    pieces = scratch.save(pieces)
    loose = pieces.where(F.col("length") < length).select(ROW, "piece", "length")
    cells, level, closed = max(1, -(-loose.count() // cell)), 0, []
    while True:
        bins = scratch.save(_evolved(loose, length, cells, level, scratch))
        loose = bins.where("open").select(F.explode("members").alias("item")).select("item.*")
        fewer = -(-loose.count() // cell) if cells > 1 else 0
        if not 0 < fewer < cells:
            closed.append(bins)
            break
        closed.append(bins.where("NOT open"))
        cells, level = fewer, level + 1

    placed = reduce(DataFrame.unionByName, closed).select("sequence_id", "members", F.posexplode("members").alias("place", "item")).select(
        "item.row", "item.piece", "sequence_id",
        F.expr("aggregate(slice(members, 1, place), 0L, (total, item) -> total + item.length)").alias("offset"))
    packed = pieces.where(F.col("length") < length).join(placed, [ROW, "piece"])
    # Negative numbers for the sequences of one full piece keep clear of the packed ones.
    alone = pieces.where(F.col("length") >= length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def document_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None, length: int = 2048) -> DataFrame:
    """Where every document's tokens lie in sequences of ``length`` tokens."""
    return packed_documents(load(spark, data_dir, "documents"), tokenizers, length)


def packed_documents(docs: DataFrame, tokenizers: str | None = None, length: int = 2048) -> DataFrame:
    """Tokenise and pack ``docs``; a piece's ids are the document's from ``start`` on."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, ranks, length).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, length).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
