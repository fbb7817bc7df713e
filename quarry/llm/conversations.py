"""Repair the order of speakers in conversations with the cheapest edits, and say what was edited."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.rows import Scratch, slices

SPACE = "\t\n\v\f\r "
#: What an edit costs: keep, change the speaker, delete, insert; a kept text without an end costs ``OPEN`` more.
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
OPEN = 3
SETTLE = 4096  # messages after which edits that all choices share are written out

# Where a conversation stands: nothing yet, after the system's message, after the user's, after the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def _other(state: int) -> tuple[int, str]:
    """The speaker whose turn it is when a message is inserted or gets another speaker."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


class Edits:
    """A list of edits as the last one and a link to those before, which other lists share.

    ``up[k]`` is the list without its last ``2 ** k`` edits, and ``hash`` stands for the whole list, so that
    the first difference of two lists is found in a logarithmic number of steps.
    """

    __slots__ = ("up", "edit", "length", "hash")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.up = edit, []
        self.length, self.hash = (before.length + 1, (before.hash * 1_000_003 + ord(edit)) % (2**61 - 1)) if before else (0, 0)
        while before:
            self.up.append(before)
            level = len(self.up) - 1
            before = before.up[level] if level < len(before.up) else None

    def cut(self, length: int) -> Edits:
        """The first ``length`` edits."""
        found = self
        while found.length > length:
            found = found.up[(found.length - length).bit_length() - 1]
        return found

    def text(self) -> str:
        letters, at = [], self
        while at.up:
            letters.append(at.edit)
            at = at.up[0]
        return "".join(reversed(letters))

    def __lt__(self, other: Edits) -> bool:
        a, b = self.cut(other.length), other.cut(self.length)
        if a is b:
            return self.length < other.length
        for level in reversed(range(len(a.up))):
            if level < len(a.up) and a.up[level].hash != b.up[level].hash:
                a, b = a.up[level], b.up[level]
        if a.hash == b.hash or a.up[0] is not b.up[0]:  # equal hashes of different lists
            return self.text() < other.text()
        return a.edit < b.edit


def _shared(lists: list[Edits]) -> Edits:
    """The longest beginning that all of ``lists`` have as the same object."""
    found = lists[0]
    for other in lists[1:]:
        found, other = found.cut(other.length), other.cut(found.length)
        for level in reversed(range(len(found.up))):
            if level < len(found.up) and found.up[level] is not other.up[level]:
                found, other = found.up[level], other.up[level]
        if found is not other:
            found = found.up[0]
    return found


class Repair:
    """The cheapest edits that lead from a conversation's start to every place where it may stand.

    Lists of equal cost are compared by their letters. None of two such lists begins with the other: both
    cover the same messages, so a longer one would hold further insertions and cost more. That is
    why the lesser of two stays the lesser whatever follows.
    """

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, Edits]] = {START: (0, Edits())}
        self.done: list[str] = []
        self.seen = 0
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, before: Edits, edit: str) -> None:
        known = best.get(state)
        if known is None or cost < known[0]:
            best[state] = cost, Edits(before, edit)
        elif cost == known[0] and (new := Edits(before, edit)) < known[1]:
            best[state] = cost, new

    def _insert(self) -> None:
        for states in ((START, SYSTEM, ASSISTANT), (USER,)):
            for state in states:
                if state in self.best:
                    cost, edits = self.best[state]
                    self._offer(self.best, _other(state)[0], cost + COST["I"], edits, "I")

    def add(self, initial: str, drop: bool, open_: bool) -> None:
        """Take one more message; ``drop`` ones must go, ``open_`` ones end without a full stop."""
        best: dict[int, tuple[int, Edits]] = {}
        for state, (cost, edits) in self.best.items():
            self._offer(best, state, cost + COST["D"], edits, "D")
            if not drop:
                kept = cost + OPEN * open_
                if (state, initial) in _NEXT:
                    self._offer(best, _NEXT[state, initial], kept + COST["K"], edits, "K")
                self._offer(best, _other(state)[0], kept + COST["R"], edits, "R")
        self.best = best
        self._insert()
        # After an assistant's message all can follow that follows elsewhere, but for a system's message, which can be deleted.
        most = self.best[ASSISTANT][0]
        for state, more in ((START, COST["D"]), (SYSTEM, 0)):
            if state in self.best and self.best[state][0] > most + more:
                del self.best[state]
        self.seen += 1
        if self.seen % SETTLE == 0:
            self._settle()

    def _settle(self) -> None:
        """Write out the edits that all lists share, and start new lists behind them."""
        root = _shared([edits for _, edits in self.best.values()])
        self.done.append(root.text())
        new = {id(root): Edits()}
        for state, (cost, edits) in self.best.items():
            for length in range(root.length + 1, edits.length + 1):
                at = edits.cut(length)
                if id(at) not in new:
                    new[id(at)] = Edits(new[id(at.up[0])], at.edit)
            self.best[state] = cost, new[id(edits)]

    def result(self) -> tuple[int, str]:
        """Cost and letters of the edits that leave nothing or end after an assistant's message."""
        cost, edits = min(self.best[state] for state in (START, ASSISTANT) if state in self.best)
        return cost, "".join([*self.done, edits.text()])


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted messages in, one row per conversation out; only the message before is remembered."""
    names = ["conv_id", *(c.split()[0] for c in AUDIT.split(", "))]
    current, kind, ready = None, None, []

    def close() -> None:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        ready.append((current[0], gaps, *faults, illegal, *repair.result()))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, message, turn, initial, blank, again, open_ in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv != current[0]:
                if current:
                    close()
                current, turns, faults, illegal, last, repair = (conv,), None, [0, 0, 0], 0, None, Repair()
            if not message:
                continue
            if turn is not None:
                turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            for place, fault in enumerate((blank, again, open_)):
                if fault:
                    faults[place] += 1
                    break
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            repair.add(initial, blank or again, open_)
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*ready))], names=names)
            ready.clear()
    if current:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*ready))], names=names)


def _messages(messages: DataFrame) -> DataFrame:
    """The columns that count, without nulls but for the turn, and a digest that orders messages of one turn."""
    text = F.coalesce("text", F.lit(" "))
    return messages.select("conv_id", F.lit(True).alias("message"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _order() -> list[Column]:
    return [F.col("conv_id"), F.col("message"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def audit_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are ignored. A conversation is in
    order when an optional system message is followed by pairs of user and assistant, told by the first letter
    of the role. The first fault of a message counts: it is blank, it repeats an earlier one with
    the same role and text, or its text ends without ``.``, ``!`` or ``?``. ``audit`` holds one letter per
    edit in order (K keep, R other speaker, D delete, I insert); of equally cheap edits the alphabetically
    first are taken. ``gaps`` counts missing turn numbers.

    A null role fits no place, a null text is blank, messages without a turn come first, and messages of one
    turn are ordered by role and a digest of the text. ``conversations`` may name further ``conv_id``s, which
    get zeros and no edits if they have no message. An empty table gives no rows.

    Tasks read the messages of a conversation in order, without their texts, so its length isn't bound by memory.
    """
    rows = _messages(messages)
    bare = F.rtrim(F.translate("text", SPACE, " " * len(SPACE)))
    rows = rows.select("conv_id", "message", "turn", "role", "digest", (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(*".!?")).alias("open"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("message")).distinct(), allowMissingColumns=True)
    rows = rows.repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "message", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("again", F.row_number().over(earlier) > 1).sortWithinPartitions(*_order())
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "message", "turn", F.left("role", F.lit(1)), "blank", "again", "open").mapInArrow(_audit, f"conv_id {kind}, {AUDIT}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits, followed by its messages in order; gives the messages that remain."""
    current, audit, at, place, state, kind = None, "", 0, 0, START, None
    ready: list[tuple] = []

    def insert() -> None:
        nonlocal at, place, state
        while at < len(audit) and audit[at] == "I":
            state, role = _other(state)
            ready.append((current, place, role, ""))
            at, place = at + 1, place + 1

    def pack() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*ready), (kind, pa.int64(), pa.string(), pa.string()))]
        ready.clear()
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "role", "text"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for part in slices(batch, "text"):
            for conv, message, role, text, edits in zip(*(c.to_pylist() for c in part.columns)):
                if not message:
                    current, audit, at, place, state = conv, edits, 0, 0, START
                    insert()
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    if edit == "R":
                        state, role = _other(state)
                    else:
                        state = _NEXT[state, role[:1]]
                    ready.append((conv, place, role, text))
                    place += 1
                insert()
            if ready:
                yield pack()


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits of :func:`audit_conversations`: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    Inserted messages have an empty text. A task holds its conversations' messages in order.
    """
    rows = _messages(messages).unionByName(audits.select("conv_id", F.lit(False).alias("message"), "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions(*_order())
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "message", "role", "text", "audit").mapInArrow(_apply, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the messages of each conversation, which follow one another in order."""
    current, state, kind = None, None, None
    for batch in batches:
        kind, ready = batch.schema.field("conv_id").type, []
        for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if state:
                    ready.append((current, state.hexdigest()))
                current, state = conv, hashlib.sha256()
            state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if ready:
            ids, digests = zip(*ready)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], names=["conv_id", "repaired_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])


def conversation_repairs(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The audit of every conversation beside a digest of its repaired messages, ``role:text`` on lines of their own."""
    scratch = Scratch(messages.sparkSession)
    audits = scratch.save(audit_conversations(messages, conversations))
    repaired = repaired_messages(messages, audits)
    kind = audits.schema["conv_id"].dataType.simpleString()
    digests = repaired.mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "other")
    empty = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("other")), "left").select(
        *audits.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
