"""Find credentials in texts, also those that only give themselves away by standing together."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.rows import slices
from quarry.sources.tables import load

REACH = 300  # characters between parts of one credential, at most
SCOPE = re.compile(r"\n[ \t\r]*\n")  # a blank line ends a scope

# Found wherever they stand: what is assigned to a telling name, access keys, and long hexadecimal numbers.
CERTAIN = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Common in clean text too, so they count only beside parts that complete them.
LINKED = ("identifier", "key", "endpoint")
_IDENTIFIER = re.compile(r"""(?:client_?id|account(?:_?(?:id|name))?|user_?name|login|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]{4,})""", re.I | re.A)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+(?::[0-9]+)?""", re.I | re.A)

Span = tuple[int, int]


def near(parts: list[Span], others: list[Span], breaks: list[int]) -> list[Span]:
    """Those of ``parts`` that have one of ``others`` within ``REACH`` characters in their scope.

    Both lists are in order and free of overlaps among themselves, so the last other one that starts before a
    part's end and the next one are the nearest; pairs are never listed.
    """
    begins, found = [b for b, _ in others], []
    for begin, end in parts:
        after = bisect_left(begins, end)
        for other in others[max(0, after - 1) : after + 1]:
            gap = max(other[0] - end, begin - other[1])
            if gap <= REACH and bisect_right(breaks, begin) == bisect_right(breaks, other[0]):
                found.append((begin, end))
                break
    return found


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all credentials in ``text``, in characters, by start and then by kind.

    Certain kinds are always reported. An identifier needs a secret nearby, a key needs an identifier, and an
    endpoint needs both; a candidate that overlaps a certain one adds nothing.
    """
    certain = {"assign": [m.span() for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6],
               "access": [m.span() for m in _ACCESS.finditer(text)], "hex": [m.span() for m in _HEX.finditer(text)]}
    found = [(begin, kind, end) for kind in CERTAIN for begin, end in certain[kind]]
    weak = [m.span(1) for m in _IDENTIFIER.finditer(text)]
    identifiers = _joined(certain["access"] + weak)
    if identifiers:  # nothing else can be completed
        taken = _joined([s for spans in certain.values() for s in spans])

        def free(spans: list[Span]) -> list[Span]:
            return [s for s in spans if not _overlaps(s, taken)]

        breaks = [m.start() for m in SCOPE.finditer(text)]
        keys = free([m.span() for m in _KEY.finditer(text)])
        keys = [s for s in keys if not _overlaps(s, identifiers)]
        secrets = _joined(keys + certain["assign"] + [s for s in certain["hex"] if not _overlaps(s, identifiers)])
        owners = near(identifiers, secrets, breaks)
        endpoints = free([m.span() for m in _ENDPOINT.finditer(text)])
        linked = {"identifier": free([s for s in owners if s in set(weak)]), "key": near(keys, identifiers, breaks),
                  "endpoint": near(near(endpoints, owners, breaks), near(secrets, identifiers, breaks), breaks)}
        found += [(begin, kind, end) for kind in LINKED for begin, end in linked[kind]]
    order = {kind: i for i, kind in enumerate(CERTAIN + LINKED)}
    return sorted(found, key=lambda s: (s[0], order[s[1]]))


def _joined(spans: list[Span]) -> list[Span]:
    """In order, without those that begin inside an earlier one."""
    kept: list[Span] = []
    for span in sorted(spans):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def _overlaps(span: Span, others: list[Span]) -> bool:
    """Whether ``span`` meets one of ``others``, which are in order and apart."""
    at = bisect_left(others, (span[1],))
    return at > 0 and others[at - 1][1] > span[0]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for part in slices(batch, "text"):
            found = [[{"kind": k, "start": b, "end": e} for b, k, e in find_secrets(text or "")] for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(found, kind)], names=["doc", "secrets"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text`` in a struct ``doc``, with ``secrets``: kind, start and end of each credential.

    Places are counted in characters of the whole text. A null or empty text has none, equal rows are treated
    alike, and an empty table gives no rows. Every text is read by itself, so nothing is shuffled.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), "text")
    found = StructType.fromDDL("secrets array<struct<kind:string,start:long,end:long>>")
    return rows.mapInArrow(_scan, StructType([*rows.select("doc").schema, *found]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the certain kinds, a digest of these, and all spans as text."""
    found = secret_spans(load(spark, data_dir, "documents").select("doc_id", "text")).select("doc.doc_id", "secrets")
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    certain = "filter(secrets, s -> s.kind IN ('assign', 'access', 'hex'))"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in CERTAIN),
        F.sha2(F.expr(listed.format(certain)), 256).alias("base_sha256"), F.expr(listed.format("secrets")).alias("spans"))
