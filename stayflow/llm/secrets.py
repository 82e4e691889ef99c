"""Scanning texts for secrets, with multipart credentials linked inside their scope.

Some finds are secrets by their form alone: assigned passwords and tokens, access key
identifiers, long hexadecimal strings. Others are weak: a random-looking string or a short assigned
value proves little by itself. Weak finds are reported only where complementary parts of one
credential occur together, such as an access identifier, a secret and the endpoint they open. The
parts of a text are joined by position: each weak part with the nearest others on both sides
within its scope.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.common import read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Assignments and endpoints all hold one of these.
ASSIGNS = re.compile(r"[:=]")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ENDPOINT = re.compile(r"\b(?:https?|postgres|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+")
IDENTIFIER = re.compile(r"""\b(?:client_?id|user(?:name)?|account|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.=-]{3,})""", re.ASCII | re.IGNORECASE)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
BASE_KINDS = ("assign", "access", "hex")
# What each weak kind is part of a credential with.
COMPLEMENTS = {"opaque": ("access", "identifier", "endpoint"), "short": ("identifier", "endpoint"), "identifier": ("assign", "short", "opaque"),
               "endpoint": ("assign", "short", "opaque")}
KINDS = (*BASE_KINDS, *COMPLEMENTS)


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a find."""

    kind: str
    start: int
    end: int


def randomness(text: str) -> float:
    """Shannon entropy in bits per character."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def parts(text: str) -> tuple[list[Span], list[Span]]:
    """Strong and weak parts of a text, each kind leftmost and without overlaps."""
    strong, weak = [], []
    if ASSIGNS.search(text):
        for m in ASSIGNED.finditer(text):
            found = m.end(2) - m.start(2) >= 8
            (strong if found else weak).append(Span("assign" if found else "short", *m.span()))
        weak += [Span("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
        weak += [Span("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    strong += [Span("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    strong += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    if strong or weak:
        weak += [Span("opaque", *m.span()) for m in OPAQUE.finditer(text)
                 if re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0]) and randomness(m[0]) >= 3.5]
    return strong, weak


def link_parts(strong: list[Span], weak: list[Span], scope: int) -> list[Span]:
    """The weak parts with a complementary part at most ``scope`` code points away, before or after.

    A weak part that overlaps a strong find adds nothing and is left out. No part complements one that it
    overlaps, and a random-looking piece of an address is a path rather than the secret to an endpoint.
    """
    places: dict[str, list[Span]] = {}
    for span in sorted({*strong, *weak}, key=lambda s: (s.start, s.end)):
        places.setdefault(span.kind, []).append(span)

    def beside(span: Span, others: list[Span]) -> tuple[int, int]:
        """How many end before the span, and the number of the first that starts after it."""
        return bisect_right(others, span.start, key=lambda s: s.end), bisect_left(others, span.end, key=lambda s: s.start)

    def apart(span: Span, others: list[Span]) -> bool:
        before, after = beside(span, others)
        return before == after

    endpoints = places.get("endpoint", [])
    secrets = [s for s in places.get("opaque", []) if apart(s, endpoints)]

    def near(span: Span, kind: str) -> bool:
        others = places.get(kind, [])
        if {span.kind, kind} == {"opaque", "endpoint"}:
            if kind == "endpoint" and not apart(span, endpoints):
                return False
            others = secrets if kind == "opaque" else endpoints
        before, after = beside(span, others)
        return (before > 0 and span.start - others[before - 1].end <= scope) or (
            after < len(others) and others[after].start - span.end <= scope)

    taken = [s for kind in BASE_KINDS for s in places.get(kind, [])]
    taken.sort(key=lambda s: s.start)
    reach, farthest = [], 0
    for s in taken:
        farthest = max(farthest, s.end)
        reach.append(farthest)

    def covered(span: Span) -> bool:
        at = bisect_left(taken, span.end, key=lambda s: s.start)
        return at > 0 and reach[at - 1] > span.start

    return [w for w in weak if not covered(w) and any(near(w, kind) for kind in COMPLEMENTS[w.kind])]


def written(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then kind as listed in ``KINDS``, joined by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end)))


def secrets_in(text: Column, scope: int = 200) -> Column:
    """Struct of a text's finds: counts of the strong kinds, ``strong`` and ``spans`` as written by :func:`written`.

    Null and empty texts hold none.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, strong string, spans string, n_linked long")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                strong, weak = parts(text or "")
                linked = link_parts(strong, weak, scope) if weak else []
                n = Counter(s.kind for s in strong)
                rows.append((*(n[k] for k in BASE_KINDS), written(strong), written(strong + linked), len(linked)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "strong", "spans", "n_linked"])

    return scan(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, with a checksum over the strong ones."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets_in(F.col("text")).alias("f"))
    return found.select("doc_id", "f.n_assign", "f.n_access", "f.n_hex", F.sha2(F.col("f.strong"), 256).alias("base_sha256"),
                        "f.spans", "f.n_linked")
