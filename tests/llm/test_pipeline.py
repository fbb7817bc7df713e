"""The whole way from documents to packed sequences, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random

import corpus_pipeline

PASSAGE = " ".join(f"phrase{i % 7} number{i}" for i in range(28))  # 56 words
SHORT = " ".join(f"short{i} passage{i}" for i in range(22))  # 44 words


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("ba ko li mu ne ro ta vi".split(), k=draw.randint(1, 4))) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    same, near = prose(1), prose(2, 200).split()
    texts = [None, "", "123 456", same, same.upper(), same, " ".join(near), " ".join([*near[:100], "changed", *near[101:]]),
             f"{prose(3)} {PASSAGE} {prose(4)}", f"{prose(5)} {PASSAGE} {prose(6)}", f"{prose(7)} {SHORT} {prose(8)}", f"{prose(9)} {SHORT} {prose(10)}"]
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[6]], schema).repartition(2).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs, kept = spark.read.parquet(os.path.join(tmp_path, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        path = str(tmp_path / name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
        if name == "repeated passages":
            left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept["language"] == [3, 4, 5, 6, 6, 7, 8, 9, 10, 11]
    assert kept["exact copies"] == [5, 6, 7, 8, 9, 10, 11]
    assert len(kept["near copies"]) == 6 and set(kept["near copies"]) >= {5, 8, 9, 10, 11}
    assert kept["repeated passages"] == kept["near copies"] and set(kept["packing"]) == set(kept["near copies"])
    # Letters next to the passage that happen to be the same go with it.
    assert "number9" not in left[8] + left[9] and prose(3)[:-5] in left[8] and prose(6)[5:] in left[9]
    assert left[10] == texts[10] and left[11] == texts[11]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in packed.collect()) == kept["packing"]


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
