"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder of the tables;
all but the last return documents with the same columns. Documents with a null or empty text, or without letters, go in the
first stage; a document whose text is emptied by a later stage stays, and packs as its end mark alone. Rows with equal ids are told apart. Between stages the rows are written as
Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import drop_exact_duplicates
from quarry.llm.language import drop_unidentified, fit_languages
from quarry.llm.packing import packed_documents
from quarry.llm.repeats import remove_repeats
from quarry.llm.rows import Scratch
from quarry.llm.shingle_join import keep_one_of_similar
from quarry.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised; learns from the labelled ones."""
    return drop_unidentified(docs, fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return keep_one_of_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once out of the texts; such a passage has 256 bytes or more."""
    return remove_repeats(docs, span=256, words=51).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the placed pieces."""
    scratch, docs = Scratch(spark), load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
