"""SentencePiece ids and their decoded text, segmenting each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load

MARKER = "▁"  # stands for a space inside pieces


class ChunkTable:
    """Ids and text of every distinct chunk (a run of markers and the word after it) met so far.

    The whole text's segmentation is its chunks' segmentations in a row, because no piece holds a
    marker after another character; a model that has such pieces is refused. About ``most`` chunks
    are kept, the first ones met, which are the common ones; others are segmented text by text.
    """

    def __init__(self, model: bytes, most: int = 100_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("this model has pieces that cross a white-space marker")
        self.marked = np.array([piece.startswith(MARKER) for piece in pieces])
        self.first = self.model.encode("a")
        if self.model.decode(self.first) != "a":
            raise ValueError("this model cannot represent the letter a")
        self.most = most
        self.known: dict[str, tuple[bytes, str]] = {}

    def _segment(self, chunks: list[str]) -> dict[str, tuple[bytes, str]]:
        """Ids and text of chunks; each lacks its first marker, which the model adds itself."""
        found = {}
        words = [chunk for chunk in chunks if chunk and " " not in chunk]
        if words:
            # One call for all: a piece that starts with a marker starts the next word.
            ids = np.array(self.model.encode(" ".join(words)), "<u4")
            ends = np.append(np.flatnonzero(self.marked[ids])[1:], len(ids)).tolist()
            data, start = ids.tobytes(), 0
            for word, text, end in zip(words, self.model.decode(ids.tolist()).split(" "), ends, strict=True):
                found[word] = data[4 * start : 4 * end], " " + text
                start = end
        for chunk in [chunk for chunk in chunks if not chunk or " " in chunk]:  # runs of spaces
            ids = self.model.encode(chunk) if chunk else [self.model.piece_to_id(MARKER)]
            # A first piece in front keeps the decoder from removing the chunk's own marker.
            text = self.model.decode(self.first + ids)[1:]
            found[chunk] = np.array(ids, "<u4").tobytes(), text
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of ``text`` as little-endian 32-bit integers, without begin and end, and their text."""
        if not text:
            return b"", ""
        if MARKER in text:
            text = text.replace(MARKER, " ")  # the model reads both as the same symbol
        chunks = text.split(" ")
        if "" in chunks:
            chunks = _join_runs(chunks)
        found = list(map(self.known.get, chunks))
        if None in found:
            extra = self._segment(list(dict.fromkeys([chunk for chunk, own in zip(chunks, found) if own is None])))
            if len(self.known) < self.most:
                self.known.update(extra)
            found = [own or extra[chunk] for chunk, own in zip(chunks, found)]
        return b"".join([ids for ids, _ in found]), "".join([part for _, part in found])[1:]


def _join_runs(chunks: list[str]) -> list[str]:
    """Put the spaces of a run in front of the word that follows; a final run stays alone."""
    joined, spaces = [], 0
    for chunk in chunks:
        if chunk:
            joined.append(" " * spaces + chunk)
            spaces = 0
        else:
            spaces += 1
    return joined + [" " * (spaces - 1)] * (spaces > 0)


def encode_pieces(docs: DataFrame, model_path: str, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` in a struct ``doc``, with the ``ids`` and ``decoded`` text of ``text``.

    ``ids`` holds little-endian unsigned 32-bit integers with the model's begin and end ids;
    ``decoded`` is what the model gives for them. A null or empty text has only the two marks and
    decodes to an empty text.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select(F.struct(*columns).alias("doc"), "text")
    schema = rows.select("doc").schema.add("ids", "binary").add("decoded", "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (table.model.bos_id(), table.model.eos_id()))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [table.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array([begin + ids + end for ids, _ in found], pa.binary()),
                     pa.array([text for _, text in found], pa.string())], names=["doc", "ids", "decoded"])

    return rows.mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(load(spark, data_dir, "documents"), model, "doc_id")
    return encoded.select("doc.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
