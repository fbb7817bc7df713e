"""Credential search; every key, password and account here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm.secrets import CERTAIN, REACH, document_secrets, find_secrets, near, secret_spans

ACCESS, KEY = "AKIA" + "EXAMPLE7" * 2, "fakeFAKE0123/fakeFAKE0123+fakeFAKE012345"


def found(text):
    return [(kind, text[start:end]) for start, kind, end in find_secrets(text)]


@pytest.mark.parametrize("text, expected", [
    ("", []),
    ("Password: 'hunter22', passwd=abc", [("assign", "Password: 'hunter22")]),
    ("secret=token: abcdefgh", []),  # the first match takes the word and is too short
    ("api_key = a.b-c/d paſſword=abcdefgh", [("assign", "api_key = a.b-c/d")]),
    ("é" + ACCESS + "x AKIASHORT", [("access", ACCESS)]),
    ("0123456789abcdef01234567 0123456789abcdef", [("hex", "0123456789abcdef01234567")]),
    ("token=" + "ab12" * 6, [("assign", "token=" + "ab12" * 6), ("hex", "ab12" * 6)]),
    (KEY, []),  # could be anything
    (f"see https://example.org/a and {ACCESS}", [("access", ACCESS)]),
    (f"{ACCESS}\n{KEY}", [("access", ACCESS), ("key", KEY)]),
    (f"{ACCESS}\n\n{KEY}", [("access", ACCESS)]),  # another scope
    (f"{ACCESS} {'x ' * REACH}{KEY}", [("access", ACCESS)]),
    (f"server: db.example.org client_id=robot7 {KEY}", [("endpoint", "server: db.example.org"), ("identifier", "robot7"), ("key", KEY)]),
    ("username: robot7 password: hunter22", [("identifier", "robot7"), ("assign", "password: hunter22")]),
    ("username: robot7, nothing else", []),
])
def test_small_texts(text, expected):
    assert found(text) == expected


def test_near_equals_trying_all_pairs():
    draw = random.Random(3)
    for _ in range(300):
        cuts = sorted(draw.sample(range(3000), 24))
        spans = list(zip(cuts[::2], cuts[1::2]))
        parts, others = [s for i, s in enumerate(spans) if i % 3], [s for i, s in enumerate(spans) if not i % 3]
        breaks = sorted(draw.sample(range(3000), 2))
        assert near(parts, others, breaks) == [
            (b, e) for b, e in parts if any(max(x - e, b - y) <= REACH and not any(min(b, x) < k <= max(b, x) for k in breaks) for x, y in others)]


def test_certain_kinds_follow_their_patterns():
    """Short matches are found and then dropped, not skipped by the search."""
    draw = random.Random(4)
    pieces = ["token", "=", ":", " ", "secret", "AKIA", "AB12" * 4, "af09" * 6, '"', "é", "xyz", "PASSWD", "api_key", "\n"]
    patterns = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
                (r"AKIA[A-Z0-9]+", 0, 0, 20), (r"[0-9a-f]+", 0, 0, 24)]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 20)))
        plain = sorted((m.start(), i, m.end()) for i, (p, flags, group, least) in enumerate(patterns)
                       for m in re.finditer(p, text, flags) if len(m[group]) >= least)
        assert [(b, CERTAIN.index(k), e) for b, k, e in find_secrets(text) if k in CERTAIN] == plain


def test_report_and_odd_rows(spark, tmp_path):
    text = f"{ACCESS} {KEY} token=abcdef"
    rows = [(1, text, "a", 1), (1, text, "a", 1), (None, None, None, None), (3, "", "b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string, doc int")
    assert secret_spans(docs).select("doc.*").columns == ["doc_id", "secrets", "doc"]
    assert secret_spans(docs.where("false")).collect() == []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted((tuple(r) for r in document_secrets(spark, str(tmp_path)).collect()), key=str)
    base = ["access:0:20", f"assign:{len(text) - 12}:{len(text)}"]
    digest = [hashlib.sha256(",".join(b).encode()).hexdigest() for b in (base, [])]
    full = (1, 1, 1, 0, digest[0], ",".join([base[0], "key:21:61", base[1]]))
    assert report == sorted([full, full, (None, 0, 0, 0, digest[1], ""), (3, 0, 0, 0, digest[1], "")], key=str)
