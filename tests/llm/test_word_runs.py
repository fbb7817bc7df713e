"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm.word_runs import _numbered, find_runs, periodic_runs, run_report


def plain_runs(words):
    """Maximal stretches per period, without those whose smallest period is another one."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and not any(
                    all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period)):
                found.add((start, end - start, period))
            start = end - period + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    draw = random.Random(8)
    yield from [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "  " * 7, "x\ty\v" * 9 + "x", "a a a a a b " * 6]
    for _ in range(400):
        words = draw.choices("ab" if draw.random() < 0.5 else "abcd", k=draw.randint(0, 40))
        at, period = draw.randint(0, len(words)), draw.randint(1, 6)
        words[at:at] = (draw.choices("abc", k=period) * 9)[: draw.randint(0, 9 * period)]
        yield " ".join(words)
    yield " ".join(f"w{i % 700}" for i in range(20_000))
    yield " ".join(f"w{i}" for i in range(20_000))


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_runs_of_many_texts_at_once():
    texts = list(odd_texts())[:-2]
    words, begins = _numbered([(t or "").encode().split() for t in texts])
    expected = sorted((int(b) + s, n, p) for t, b in zip(texts, begins) for s, n, p in plain_runs(words_of(t)))
    assert find_runs(words) == expected and len(expected) > 250


@pytest.fixture
def docs(spark):
    rows = [(None if i == 4 else i, t, "x", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, runs string, doc int").repartition(3)


def test_report(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = run_report(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        words = words_of(texts[r["doc_id"]])
        runs = plain_runs(words) if len(words) < 1000 else [(0, 20_000, 700)] if words[0] == words[700] else []
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) == (
            len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2])
        assert r["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_other_columns_stay_and_an_empty_table_gives_no_rows(docs):
    assert periodic_runs(docs).select("doc.*").columns == ["doc_id", "runs", "doc"]
    assert periodic_runs(docs.where("false")).collect() == []
