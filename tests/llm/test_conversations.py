"""Conversation repair against a plain recursion; all messages here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from quarry.llm import conversations
from quarry.llm.conversations import Edits, Repair, audit_conversations, conversation_repairs, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, message string, audit int"  # the last two clash with inner names
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(messages):
    """Least cost and letters, from (initial, must go, open end); tries every edit from the front."""
    @cache
    def rest(i, before, inserted):
        found = [(0, "")] if i == len(messages) and before in ("", "a") else []
        speaker = "a" if before == "u" else "u"
        if inserted < 2:
            cost, edits = rest(i, speaker, inserted + 1)
            found.append((cost + 3, "I" + edits))
        if i < len(messages):
            initial, drop, open_ = messages[i]
            choices = [(4, "D", before)]
            if not drop:
                choices += [(3 + 3 * open_, "R", speaker)] + [(3 * open_, "K", initial)] * (initial in FOLLOWS[before] and initial != "")
            for more, edit, after in choices:
                cost, edits = rest(i + 1, after, 0)
                found.append((cost + more, edit + edits))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("settle", [2, 4096])
def test_least_edits_of_random_conversations(monkeypatch, settle):
    monkeypatch.setattr(conversations, "SETTLE", settle)
    draw = random.Random(5)
    for _ in range(1500):
        messages = tuple((draw.choice("suaua "), draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randint(0, 12)))
        repair = Repair()
        for message in messages:
            repair.add(*message)
        assert repair.result() == cheapest(messages), messages


def test_lists_with_colliding_hashes_are_told_apart():
    root = Edits()
    a, b = Edits(Edits(root, "D"), "K"), Edits(Edits(root, "I"), "D")
    for level in (a, b):
        level.hash = level.up[0].hash = 7
    assert a < b and not b < a


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there!"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "And then"), (2, 4, "assistant", " \t\v"),
    (3, None, None, None), (3, None, "tool", "Result."), (4, 5, "assistant", "Alone."), (None, 1, "user", "No id."),
]


@pytest.fixture
def messages(spark):
    return spark.createDataFrame([(*r, "x", 1) for r in ROWS], SCHEMA)


def test_audit_of_small_conversations(spark, messages):
    further = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in audit_conversations(messages, further).collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "KDKD"), 3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 3, "KI"), 9: (0, 0, 0, 0, 0, 0, "")}


def test_repaired_messages_follow_the_audit(spark, messages):
    further = spark.createDataFrame([(9,)], "conv_id long")
    rows = repaired_messages(messages, audit_conversations(messages, further)).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["place"]):
        found.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert found == {1: ["system:Be brief.", "user:Hello there!", "assistant:Hi."], 2: ["user:One?", "assistant:And then"],
                     4: ["user:", "assistant:Alone."], None: ["user:No id.", "assistant:"]}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_repairs(messages, further).collect()}
    assert digests == {c: hashlib.sha256("\n".join(found.get(c, [])).encode()).hexdigest() for c in (1, 2, 3, 4, None, 9)}


def test_long_conversation_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(empty).collect() == []
    rows = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Message ', id, '.') text")
    (row,) = conversation_repairs(rows).collect()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
