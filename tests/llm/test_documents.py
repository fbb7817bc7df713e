"""Document operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import exact_dedup, language, packing, page_text, pieces, quality, repeats, sharding, shingle_join
from quarry.llm.rows import Scratch

SCHEMA = "doc_id long, text string, lang string, node string, row int"  # the last two clash with inner names


def words(n, seed, syllables="ba ko li mu ne ro ta vi sch ung".split()):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n))


def texts():
    long, shared = words(4000, 1), words(120, 2)
    near = words(300, 3).split()
    return [None, "", " ", "Same text", "same TEXT", "same text", "Ünït", "ünït", long, long.upper(), "a b c", "a  b c", "\n", "a" * 900,
            words(50, 4) + shared + words(50, 5), words(40, 6) + " " + shared, " ".join(near), " ".join([*near[:150], "x", *near[151:]]),
            " ".join([*near[:20], "y", "z", *near[22:]]), "é" * 500 + shared, None]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Rows with null and repeated ids and one row that is there twice, as a stored table."""
    rows = [(None if i % 9 == 4 else i, t, "xx", "n", 1) for i, t in enumerate(texts())]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([*rows, rows[8], (3, "other", "xx", "n", 1)], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs, none):
    found = exact_dedup.exact_duplicates(docs).collect()
    sizes = Counter(lower(r["text"]) for r in docs.collect())
    digest = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in sizes.items()}
    assert len(found) == docs.count() and all(r["group_size"] == digest[r["text_sha256"]] for r in found)
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == dict.fromkeys(digest, 1)
    largest = {}
    for r in found:
        largest[r["text_sha256"]] = max(largest.get(r["text_sha256"], -1), -1 if r["doc_id"] is None else r["doc_id"])
    assert all((-1 if r["keep_id"] is None else r["keep_id"]) == largest[r["text_sha256"]] for r in found)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)
    assert exact_dedup.drop_exact_duplicates(none).count() == 0


def test_shards_are_contiguous_and_gapless(docs, none):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = sharding.balanced_shards(docs, size, 3, "doc_id").collect()
    assert len(rows) == docs.count()
    order = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc"]["doc_id"] is None else r["doc"]["doc_id"] for r in order]
    assert ids == sorted(ids)
    for shard in {r["shard"] for r in rows}:
        assert [r["slot"] for r in order if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.balanced_shards(none, size, 3, "doc_id").count() == 0


def test_repeats_equal_a_count_of_every_string(docs, none):
    rows = [(r["text"] or "").encode() for r in docs.collect()]
    counts = Counter(t[i : i + 400] for t in rows for i in range(len(t) - 399))
    expected = []
    for t in rows:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if counts[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected.append(np.frombuffer(t, np.uint8)[~gone].tobytes())
    left = repeats.map_kept(docs, "kept string", lambda data, removed, kept: (kept.hex(),)).collect()
    assert sorted(r["kept"] for r in left) == sorted(t.hex() for t in expected)
    cut = repeats.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.where("text IS NULL").count() == docs.where("text IS NULL").count()
    assert repeats.remove_repeats(none).count() == 0


def test_suffixes_of_very_popular_passages_are_counted(docs, monkeypatch):
    usual = repeats.remove_repeats(docs)
    expected = sorted(map(repr, usual.collect()))
    monkeypatch.setattr(repeats, "GROUP", 1)
    assert sorted(map(repr, repeats.remove_repeats(docs).collect())) == expected


def test_a_passage_in_very_many_texts_is_cut_only_where_they_differ(spark, monkeypatch):
    """Its edges give many stretches around one core, which must not be taken apart string by string."""
    shared = words(120, 2)
    rows = [(words(9, 100 + i) + shared + words(9, 900 + i),) for i in range(300)]
    docs, sizes, save = spark.createDataFrame(rows, "text string"), [], Scratch.save

    def counted(self, df, **options):
        stored = save(self, df, **options)
        if "whole" in df.columns and "text" in df.columns:
            sizes.append(stored.count())
        return stored

    expected = sorted(r["text"] for r in repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "GROUP", 100)
    monkeypatch.setattr(Scratch, "save", counted)
    assert sorted(r["text"] for r in repeats.remove_repeats(docs).collect()) == expected
    assert sizes and sum(sizes) < 2 * 300 * 20  # two edges in each text, with up to 128 strings


def test_document_repeats_gives_the_text_that_is_left(spark, tmp_path):
    shared = words(120, 2)
    texts = [words(50, 4) + shared, shared + words(50, 5), "short", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = repeats.document_repeats(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: words(50, 4), 1: words(50, 5), 2: "short", 3: ""}
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in rows)


def test_similar_documents_equal_all_comparisons(docs, none):
    def shingles(text):
        found = lower(text).encode().split()
        return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}

    rows = shingle_join.similar_documents(docs).collect()
    source = docs.withColumn("key", F.monotonically_increasing_id()).collect()
    sets = {r["key"]: shingles(r["text"]) for r in source}
    assert {r["row"]: r["n_shingles"] for r in rows} == {k: len(s) for k, s in sets.items()}
    root = {k: k for k in sets}
    for _ in sets:  # as often as a chain may be long
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["row"]: r["root"] for r in rows}
    assert all((found[a] == found[b]) == (root[a] == root[b]) for a in sets for b in sets)
    assert shingle_join.keep_one_of_similar(docs).count() == len(set(root.values()))
    assert shingle_join.keep_one_of_similar(none).count() == 0


def test_rows_keep_their_keys_when_files_are_dealt_out_anew(spark, docs, monkeypatch):
    source = [r["text"] for r in docs.collect()]
    cut = Counter(r["text"] for r in repeats.remove_repeats(docs).collect())
    scans, save = itertools.cycle([1, 64]), Scratch.save

    def save_after_change(self, *args, **options):
        # Spark sizes scans by the cores it has at the moment; this setting has the same effect.
        spark.conf.set("spark.sql.files.minPartitionNum", next(scans))
        return save(self, *args, **options)

    monkeypatch.setattr(Scratch, "save", save_after_change)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)

    def after_change(result, scan):
        spark.conf.set("spark.sql.files.minPartitionNum", scan)
        return [r["text"] for r in result.collect()]

    try:
        for scan in (1, 64):
            unique = after_change(exact_dedup.drop_exact_duplicates(docs), scan)
            assert Counter(map(lower, unique)) == dict.fromkeys(map(lower, source), 1)
        assert Counter(after_change(repeats.remove_repeats(docs), 64)) == cut
        apart = Counter(tuple(lower(t).split()) for t in after_change(shingle_join.keep_one_of_similar(docs), 64))
        assert apart.pop(()) == sum(not lower(t).split() for t in source) and set(apart.values()) == {1}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_tree_join_loses_no_similar_pair():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**63, (40, 60), dtype=np.uint64)
    sets = [np.unique(np.where(draw.random(60) < 0.05, draw.integers(0, 2**63, 60, dtype=np.uint64), base[k % 40])) for k in range(200)]
    bits, sizes = np.array([shingle_join.signature(s) for s in sets]), np.array([len(s) for s in sets])
    a, b = shingle_join.tree_join(bits, sizes, np.arange(200))
    found = {(min(p), max(p)) for p in zip(a.tolist(), b.tolist())}
    for i in range(200):
        for j in range(i):
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])):
                assert (j, i) in found
    assert len(found) < 200 * 199 / 4


def test_packing_places_every_token_once(docs, none):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    rows = packing.packed_documents(docs, length=256).collect()
    expected = Counter()
    for r in docs.collect():
        ids = [*encode(r["text"] or "", add_special_tokens=False).ids, 0]
        edges = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        for k, (start, end) in enumerate(zip(edges, edges[1:])):
            expected[r["doc_id"], k, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1
    assert packing.packed_documents(none).count() == 0


def test_packing_fills_sequences_across_cells(spark):
    draw = random.Random(5)
    sizes = [draw.randint(1, 40) for _ in range(600)] + [100] * 3
    given = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "row long, piece int, length long")
    rows = packing.pack(given, 100, cell=40).collect()
    assert sorted((r["row"], r["length"]) for r in rows) == list(enumerate(sizes))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 100 and len(ends) <= -(-sum(sizes) // 100) + 1  # with 15 cells


def test_piece_ids_equal_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = pieces.ChunkTable(open(path, "rb").read(), most=50)
    draw = random.Random(8)
    odd = ["".join(draw.choices(" ▁ab\né語<s>\x00", k=draw.randint(1, 12))) for _ in range(500)]
    for text in [*(t or "" for t in texts()), *odd]:
        ids, decoded = table.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text) and decoded == model.decode(model.encode(text))
    assert pieces.encode_pieces(docs, path, "doc_id").where("octet_length(ids) < 8").count() == 0
    assert pieces.encode_pieces(none, path, "doc_id").count() == 0


def test_languages_are_told_apart(spark, none):
    north, south = "ba ko li mu ne".split(), "schu ungt cher tzei pfl".split()
    rows = [(i, words(60, i, south if i % 2 else north), None if i > 60 else "s" if i % 2 else "n", "", 0) for i in range(90)]
    rows += [(90, None, "n", "", 0), (91, "12 !", "n", "", 0), (92, "", None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(docs)
    found = {r["doc"]["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, model, "doc_id").collect()}
    assert all(found[i] == ("s" if i % 2 else "n") for i in range(90)) and {found[i] for i in (90, 91, 92)} == {"und"}
    assert language.drop_unidentified(docs, model).columns == docs.columns
    assert language.predict_language(docs, language.fit_languages(none), "doc_id").where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learnt_beside_many_others(spark):
    names = [f"l{i:02}" for i in range(70)]
    sounds = {name: ["".join(random.Random(f"{name} {k}").choices("abcdefghijklmnopqrstuvwxyz", k=4)) for k in range(12)] for name in names}
    rows = [(words(40, i, sounds[name]), name) for name in names for i in range(3)]
    rows += [("one text that is there again and again", "common")] * 3000
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample=50)
    assert len(model.languages) == 71 and len(model.words) == 2
    asked = spark.createDataFrame([(name, words(40, 99, sounds[name])) for name in names], "own string, text string")
    assert language.predict_language(asked, model, "own").where("doc.own <> lang_pred").count() == 0


def test_rules_learn_a_threshold(spark):
    rows = [(words(30, i).upper() + "!!" if i % 3 == 0 else words(30, i), float(i % 3 > 0)) for i in range(120)]
    docs = spark.createDataFrame([*rows, (None, None), ("", None)], "text string, label double")
    measured = docs.select("label", *[c.alias(n) for n, c in quality.statistics(F.col("text")).items()])
    weights, intercept = quality.fit_rules(measured.where("label IS NOT NULL"))
    scored = measured.select("label", quality.score(weights, intercept).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in scored if r["label"] is not None)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality.fit_rules(measured.where("label = 1"))[0] == {} and quality.fit_rules(measured.limit(0)) == ({}, 0.0)


PROSE = "<h1>T</h1>" + "<p>Long, long, long, long text.</p>" * 6
PROSE_TEXT = "\n".join(["T", *["Long, long, long, long text."] * 6])


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a &amp; b<p>c\n d", "a & b\nc d"),
    ("<body><nav><a>menu, with, commas</a></nav><div class='sidebar'><p>Other, long, text, here.</p></div><div id=main><h2>Head</h2>"
     "<p>First, <b>bold</b> part.<br>Next.</p><ul><li>One</li></ul></div><div class=comments><p>I, you, he, she disagree.</p></div></body>",
     "Head\nFirst, bold part. Next.\nOne"),
    ("<div class='content has-sidebar'><article><div class='post-header'><h1>T</h1></div><p>Body, text.</p></article></div>", "T\nBody, text."),
    ("<div class='widget'><article><div class=header><h1>T</h1></div><p>Body, text.</p></article></div><div id=sidebar-left><p>Other</p></div>"
     "<div class=comment-list><article><p>I, you, he and she disagree with all of it.</p></article></div>", "T\nBody, text."),
    ("<div class='sidebar'><article><p>Teaser</p></article></div><div><p>A long, plain text without an article.</p></div>",
     "A long, plain text without an article."),
    ("<article><h1>T</h1><p>Body<script>var x='</p>'</script> text</article><footer>Foot</footer>", "T\nBody text"),
    ("<article><h1>T</h1><p>First.</p><div><div>" + "<p>Long, long, long, long text.</p>" * 10 + "</div></div></article><p>Other</p>",
     "\n".join(["T", "First.", *["Long, long, long, long text."] * 10])),
    ("<main><div><section><p>Short.</p></section><section>" + "<p>Long, long, long, long text.</p>" * 10 + "</section></div></main>",
     "\n".join(["Short.", *["Long, long, long, long text."] * 10])),
    (f"<form action=/><input type=hidden name=v><div>{PROSE}</div><input name=q></form>", PROSE_TEXT),
    ("<form><p>Your email</p><input type=text><button>Go</button></form>", ""),
    (f"<article>{PROSE}<form><label>Name</label><input></form></article>", PROSE_TEXT),
    (f"<div title=it's>{PROSE}</div>", PROSE_TEXT),
    (f"<main><article>{PROSE}</article><article><p>Short one.</p></article></main>", PROSE_TEXT + "\nShort one."),
    (f"<main><h1>Head</h1><div><article>{PROSE}</article><ul><li><a>More</a></li></ul></div></main>", "Head\n" + PROSE_TEXT),
    (f"<section>{PROSE}</section><section><p>Short last one.</p></section>", PROSE_TEXT + "\nShort last one."),
    (f"<article>{PROSE}<div class='user-comments'><p>I, you and she disagree.</p></div><div class=ad-slot>Buy</div>"
     "<div class='ad-banner'><p>Buy</p></div></article>", PROSE_TEXT),
    ("<article><p>a <svg><text>x</text></svg> b <button>x</button> c<hr>d<p>e<!--> f</article>", "a b c\nd\ne f"),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<a b='", "<p class=", "<!--", "</p>", "<", "<script>", "<div class='nav_left-left'"])
def test_broken_markup_is_read_in_one_pass(part):
    def seconds(length):
        began = time.process_time()
        page_text.main_text("<div>" * (length // 100) + part * (length // len(part)))
        return time.process_time() - began

    assert min(seconds(1_000_000) for _ in range(2)) < 5  # twenty times the usual; the square of the length takes minutes


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame(
        [(1, "u", f"<p>{'a, ' * 50_000}</p>", "x"), (1, "u", "<p>b</p>", "x"), (1, "u", "<p>b</p>", "x"), (None, None, None, None), (2, "", "", "y")],
        "page_id long, url string, html string, text string")
    found = page_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert Counter(map(tuple, found.collect())) == {(1, "u", ("a, " * 50_000).strip()): 1, (1, "u", "b"): 2, (None, None, ""): 1, (2, "", ""): 1}
    assert page_text.extract_text(pages.limit(0)).count() == 0
