"""WARC archives of captured pages, and a global index of the captures.

Pages are written as WARC 1.1 records, one gzip member each.  Of pages with
equal payloads, the one with the smallest id is a ``response`` and the others
are ``revisit`` records that refer to it, so a payload is stored once.

The archives are then read back.  Each file gives a run of captures sorted by
URL key, time and id.  The runs are dealt out by ranges of that order, also
within one URL, and each range is merged with a loser tree.  So the index is in
global order, and no task holds more than a range.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.files import create, open_file
from tagstream.llm.losertree import merge
from tagstream.session import ensure_checkpoint_dir, new_work_dir

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
RANGE_ROWS = 200_000
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id string, payload_bytes long, "
           "payload_digest string, record_type string, refers_to string, url string, "
           "archive string, position long")
COLUMNS = [part.split()[0] for part in CAPTURE.split(", ")]


def url_key(url: str) -> str:
    """A URL's sort key: host labels from the right, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def record(page_id: str | None, url: str | None, captured_at: str, payload: bytes, digest: str,
           refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which has no payload."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    fields = {"WARC-Type": "revisit" if refers_to else "response",
              "WARC-Record-ID": f"<{PAGE}{page_id or ''}>", "WARC-Date": captured_at,
              "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        # Control characters would end the header line.
        fields["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(0x21, 0x7F))))
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    else:
        block += payload
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """The gzip members of an archive: the position of each and what it holds."""
    position, data = 0, stream.read(READ_BYTES)
    while data:
        reader, parts, length = zlib.decompressobj(wbits=31), [], 0
        while True:
            parts.append(reader.decompress(data))
            length += len(data) - len(reader.unused_data)
            if reader.eof:
                break
            data = stream.read(READ_BYTES)
            if not data:
                raise EOFError("the archive ends within a record")
        yield position, b"".join(parts)
        position += length
        data = reader.unused_data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def capture(content: bytes, archive: str, position: int) -> tuple:
    """The index entry of a record, in the order of ``COLUMNS``; a stored payload is checked."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"][5:]
    if fields["WARC-Type"] == "response":
        if len(payload) != length or b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record at {position} in {archive}")
    url = fields.get("WARC-Target-URI")
    named = fields["WARC-Record-ID"][len(PAGE) + 1:-1]
    refers_to = fields.get("WARC-Refers-To", "")[len(PAGE) + 1:-1]
    return (url_key(url or ""), fields["WARC-Date"], named, length, digest, fields["WARC-Type"],
            refers_to, url or "", archive, position)


def _write(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    part, stream, path, written = TaskContext.get().partitionId(), None, "", 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if stream is None:
                path, stream = create(folder, f"{part:06d}.warc.gz")
                written = 0
            payload = row.payload or b""
            digest = b32encode(bytes.fromhex(row.digest)).decode()
            written += stream.write(gzip.compress(record(
                row.page_id, row.url, row.captured_at, payload, digest, row.refers_to), 6, mtime=0))
            if written >= ARCHIVE_BYTES:
                stream.close()
                stream = None
                yield pd.DataFrame({"archive": [path]})
    if stream is not None:
        stream.close()
        yield pd.DataFrame({"archive": [path]})


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html, captured_at`` and return one row per file, ``archive``.

    A null ``html`` is an empty payload.  Pages without an id are never
    referred to.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "captured_at", payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
    firsts = (pages.groupBy(F.col("digest").alias("same"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    linked = pages.join(firsts, F.col("digest") == F.col("same"), "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "captured_at", "payload", "digest",
        other.cast("string").alias("refers_to"))
    return linked.mapInPandas(partial(_write, folder=folder), "archive string").checkpoint()


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch["archive"]:
            with open_file(archive) as stream:
                run = sorted(capture(content, archive, at) for at, content in members(stream))
            yield pd.DataFrame(run, columns=COLUMNS)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs = defaultdict(list)
    for batch in batches:
        for row in batch[COLUMNS].itertuples(index=False, name=None):
            runs[row[8]].append(row)
    for run in runs.values():
        run.sort()  # the shuffle delivers the blocks of a run in any order
    rows = []
    for row in merge(runs.values()):
        rows.append(row)
        if len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=COLUMNS)
            rows = []
    yield pd.DataFrame(rows, columns=COLUMNS)


def merged_index(archives: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The captures of all archives, in partitions that follow each other in global order."""
    spread = archives.sparkSession.sparkContext.defaultParallelism * 4
    runs = archives.repartition(spread).mapInPandas(_read, CAPTURE).checkpoint()
    ranges = runs.count() // range_rows + 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInPandas(
        _merge, CAPTURE)


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return the merged index.

    The pages carry no time of capture.  They were numbered as they came, so
    the id counts the seconds since the start of the crawl.  Ids too large for a
    date start over from there, as hashed ids do.
    """
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    moment = F.date_format(F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 32))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    archives = write_archives(pages.withColumn("captured_at", F.coalesce(
        moment, F.lit("1970-01-01T00:00:00Z"))), new_work_dir(spark, "archives"))

    def number(name: str):
        return F.expr(f"cast(nullif({name}, '') as bigint)").alias(name)

    return merged_index(archives).select(
        number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"),
        "url_key", "captured_at", "archive", "position")
