"""Secret scan: find credentials in whole texts, and cut them out.

Three patterns find credentials by their looks or by the name before them.
What they find labels a bounded sample, from which the formats of credentials
are learned (see ``formats``).  Every other token that is as long as the labelled
ones is then scored by its likelihood under those formats, so credentials without
a telling name are found too.  Time grows in proportion to the text.

Null and empty texts have no secrets.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.formats import Detector
from tagstream.session import ensure_checkpoint_dir

# The three patterns, in the order in which spans with equal starts are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("passw", "secret", "token", "api_key", "apikey")
LEAST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")

#: What may be a credential of a learned format, if it is as long as the format's examples.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_VALUE)

#: Labelled credentials of each kind from which formats are learned, at most, and their length.
EXAMPLES, EXAMPLE_CHARS = 2000, 256
#: Other tokens, at most, that show what ordinary ones look like.
ORDINARY = 20_000
MASK = "[secret]"


class Span(NamedTuple):
    """A secret from ``start`` to ``end``, in characters; its value begins at ``value``."""

    start: int
    kind: int
    end: int
    value: int


def named_spans(text: str) -> list[Span]:
    """What the three patterns find."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in ASSIGN_NAMES):
        found = [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                 if m.end(2) - m.start(2) >= LEAST_VALUE]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [Span(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return found


def all_spans(text: str, detector: Detector) -> list[Span]:
    """What the patterns find, and other tokens of a learned format, by start and kind."""
    found = sorted(named_spans(text))
    ends, at, reached = found, 0, 0
    more = []
    for m in TOKEN.finditer(text):
        while at < len(ends) and ends[at].start < m.end():
            reached = max(reached, ends[at].end)
            at += 1
        if m.start() >= reached and detector.accepts(m[0]):
            more.append(Span(m.start(), 3, m.end(), m.start()))
    return sorted(found + more)


def learn_formats(docs: DataFrame, examples: int = EXAMPLES, ordinary: int = ORDINARY) -> Detector:
    """A detector fitted on at most ``examples`` distinct credentials of each kind, and at most
    ``ordinary`` other tokens.

    Each sample is that with the smallest checksums over all documents, so it does
    not depend on the order or partitions of the rows.  Longer examples than
    ``EXAMPLE_CHARS`` are left out.
    """
    def order(value: str) -> tuple[int, str]:
        return crc32(value.encode()), value

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        others: list[str] = []
        for batch in batches:
            rows, seen = set(), set()
            for text in batch["text"].dropna():
                found = named_spans(text)
                rows.update((span.kind, text[span.value:span.end]) for span in found
                            if span.end - span.value <= EXAMPLE_CHARS)
                if not found:
                    seen.update(TOKEN.findall(text))
            others = nsmallest(ordinary, {*others, *(x for x in seen if len(x) <= EXAMPLE_CHARS)}, order)
            yield pd.DataFrame(sorted(rows), columns=["kind", "value"])
        yield pd.DataFrame([(len(KINDS), other) for other in others], columns=["kind", "value"])

    ensure_checkpoint_dir(docs.sparkSession)
    found = (docs.select("text").mapInPandas(values, "kind int, value string")
             .distinct().checkpoint())

    def sample(kind: int, most: int) -> list[str]:
        own = found.filter(F.col("kind") == kind)
        return [row.value for row in own.orderBy(
            F.crc32(F.col("value").cast("binary")), "value").limit(most).collect()]

    return Detector({KINDS[kind]: sample(kind, examples) for kind in range(3)},
                    sample(len(KINDS), ordinary))


def scan(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """The secrets of every row: ``doc_id`` and ``spans`` of ``kind, start, end``."""
    detector = detector or learn_formats(docs)

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"kind": KINDS[span.kind], "start": span.start, "end": span.end}
                 for span in all_spans(text or "", detector)] for text in batch["text"]]})

    kind = docs.schema["doc_id"].dataType
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return named.mapInPandas(
        spans, "doc_id string, spans array<struct<kind:string,start:int,end:int>>").withColumn(
            "doc_id", F.col("doc_id").cast(kind))


def redact(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """``docs`` with the value of each secret replaced by ``MASK``; other columns stay as they
    are."""
    detector = detector or learn_formats(docs)

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for span in all_spans(text or "", detector):
            if span.end > done:
                parts += [text[done:max(span.value, done)], MASK if span.value >= done else ""]
                done = span.end
        return "".join(parts) + text[done:] if parts else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return docs.withColumn("text", cleaned("text"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, the spans, and a digest of those the patterns
    found."""
    found = scan(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    named = F.filter("spans", lambda span: span["kind"] != "learned")
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(named), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
