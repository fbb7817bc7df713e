"""Language identification with n-gram filters that hold a bit per language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import slices, text_bytes
from quarry.sources.tables import load

UNDETERMINED = "und"
GRAM = 4  # bytes in an n-gram


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte 4-grams of each lower-cased text with a margin of spaces, and each row's range."""
    padded = pc.binary_join_element_wise("  ", pc.utf8_lower(texts.fill_null("")), "  ", "")
    data, offsets = text_bytes(padded)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return grams, np.stack([offsets[:-1], offsets[1:] - GRAM + 1], axis=1)


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filters of all languages side by side: row r holds bit r of every language's filter.

    One lookup of ``probes`` rows, combined by AND, returns the set of languages whose n-grams
    include a given one. A row is one word for each 64 languages; ``words`` holds them by word.
    """

    languages: list[str]
    words: list[np.ndarray]
    probes: int = 3

    @staticmethod
    def build(languages: list[str], grams: dict[str, np.ndarray], bits: int = 20, probes: int = 3) -> LanguageFilter:
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= np.iinfo(t).bits), np.uint64)
        words = [np.zeros(1 << bits, kind) for _ in range(0, len(languages), 64)]
        built = LanguageFilter(languages, words, probes)
        for number, language in enumerate(languages):
            for place in built._places(grams[language]):
                np.bitwise_or.at(words[number // 64], place, kind(1 << number % 64))
        return built

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Where each probe looks: multiplicative hashes of the n-gram."""
        shift = np.uint64(64 - (len(self.words[0]).bit_length() - 1))
        for probe in range(self.probes):
            factor = np.uint64(0x9E3779B97F4A7C15 * (2 * probe + 1) ** 5 % 2**64 | 1)
            yield (grams.astype(np.uint64) * factor >> shift).astype(np.int64)

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of all languages' corrected counts."""
        grams, ranges = _grams(texts)
        lengths = np.maximum(ranges[:, 1] - ranges[:, 0], 1)
        hits = np.empty((len(texts), len(self.languages)))
        places = list(self._places(grams))
        for number in range(len(self.languages)):
            rows, bit = self.words[number // 64], number % 64
            if not bit:
                found = np.bitwise_and.reduce([rows[place] for place in places])
            counts = np.concatenate([[0], np.cumsum(found >> bit & 1, dtype=np.int64)])
            in_text = counts[np.maximum(ranges[:, 1], ranges[:, 0])] - counts[ranges[:, 0]]
            chance = np.mean(rows >> bit & 1) ** self.probes  # of an n-gram the language lacks
            hits[:, number] = np.maximum(0, (in_text - chance * lengths) / (1 - chance))
        total = hits.sum(axis=1)
        best = hits.argmax(axis=1)
        share = np.divide(hits.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        names = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        return names, np.where(lettered, share, 0.0)


def fit_languages(labelled: DataFrame, sample: int = 5_000, least_share: float = 2e-5) -> LanguageFilter:
    """Learn each language's n-grams from ``labelled`` (``text``, ``lang``; nulls are skipped).

    About ``sample`` rows of each language are used, drawn row by row, or all if there are fewer. A
    language keeps the n-grams that make up at least ``least_share`` of its sample, so it keeps at
    most ``1 / least_share`` of them and a foreign passage adds none. Languages are ordered by the
    size of their sample; ties in a prediction go to the more common one.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if max(rows.values(), default=0) > sample:
        labelled = labelled.sampleBy("lang", {language: min(1.0, sample / n) for language, n in rows.items()}, seed=8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            for part in slices(batch, "text"):
                for language in pc.unique(part.column("lang")).to_pylist():
                    grams, ranges = _grams(part.filter(pc.equal(part.column("lang"), language)).column("text"))
                    inside = np.zeros(len(grams) + 1, np.int8)
                    np.add.at(inside, ranges[:, 0], 1)
                    np.add.at(inside, np.minimum(ranges[:, 1], len(grams)), -1)
                    own = seen[language]
                    for gram, n in zip(*(x.tolist() for x in np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True))):
                        own[gram] += n
        for language, own in seen.items():
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(own), "gram": pa.array(own.keys(), pa.int64()),
                                              "n": pa.array(own.values(), pa.int64())})

    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        counts.unpersist()
        return LanguageFilter.build([], {})
    least = F.element_at(F.create_map(*[F.lit(x) for k, v in totals.items() for x in (k, max(2.0, v * least_share))]), F.col("lang"))
    typical = counts.where(F.col("n") >= least).groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    counts.unpersist()
    own = {language: np.zeros(0, np.int64) for language in totals} | {r["lang"]: np.array(r["grams"], np.int64) for r in typical}
    return LanguageFilter.build(sorted(totals, key=lambda x: (-totals[x], x)), own)


def predict_language(docs: DataFrame, model: LanguageFilter, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    ``und`` with score 0 stands for a null text, a text without a letter, and every text when the
    model knows no language.
    """
    rows = docs.select(F.struct(*columns).alias("doc"), "text")
    schema = rows.select("doc").schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                names, scores = model.score(texts) if model.languages else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["doc", "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def drop_unidentified(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` without the rows in which no language can be recognised."""
    return predict_language(docs, model, *docs.columns).where(F.col("lang_pred") != UNDETERMINED).select("doc.*")


def training_rows(docs: DataFrame) -> tuple[DataFrame, F.Column]:
    """The documents a model may learn from, and the condition that holds the others out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    return docs.where(~held_out), held_out


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the three quarters that are not held out."""
    docs = load(spark, data_dir, "documents")
    known, held_out = training_rows(docs)
    scored = predict_language(docs.select("doc_id", "text"), fit_languages(known), "doc_id")
    return scored.select("doc.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
