"""Token ids stored as directly addressable codes.

An id is split into chunks of eight bits.  The first level holds the lowest
chunk of every id, the next level the next chunk of those ids that have one,
and so on.  A bitmap per level marks the ids that continue, and a directory of
counts gives the rank of a mark.  So any single token is found by a few
lookups, without decoding a block, and frequent (small) ids take one byte.

``write_codes`` stores a corpus in ascending ``doc_id`` order as files of
bounded size; ``read_documents`` gives each document's place in the whole.
``read_tokens`` gives the tokens at any positions, and reads a few bytes for each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.files import create, open_file
from tagstream.llm.tokenizing import text_encoder, vocabulary_file
from tagstream.session import ensure_checkpoint_dir, new_work_dir

MAGIC = b"TOKCODE2"
#: Chunks of an id at most, and the types of a level's chunks, marks and ranks.
LEVELS = 4
KINDS = ("u1", "u1", "<u4")
#: Marks between two entries of a rank directory.
BLOCK = 512
END_ID = 2
FILE_TOKENS = 4 << 20


class Stored:
    """An array in a file, of which only the items asked for are read."""

    def __init__(self, stream: BinaryIO, position: int, length: int, kind: str):
        self.stream, self.position, self.length, self.kind = stream, position, length, np.dtype(kind)

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, at: int | slice) -> np.integer | np.ndarray:
        start, stop, _ = (at if isinstance(at, slice) else slice(at, at + 1)).indices(self.length)
        self.stream.seek(self.position + start * self.kind.itemsize)
        items = np.frombuffer(self.stream.read((stop - start) * self.kind.itemsize), self.kind)
        return items if isinstance(at, slice) else items[0]


class Codes:
    """Ids as levels of chunks, each level with its bitmap and rank directory.

    The arrays are in memory or in a file.
    """

    def __init__(self, levels: list[tuple[np.ndarray | Stored, ...]]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, rest = [], ids.astype("<u4")
        while len(rest) or not levels:
            goes_on = rest > 0xFF
            marks = np.packbits(goes_on, bitorder="little")
            ones = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype="<u4") \
                if len(rest) else np.zeros(0, "<u4")
            ranks = np.concatenate([np.zeros(1, "<u4"), np.cumsum(ones, dtype="<u4")])
            levels.append(((rest & 0xFF).astype("u1"), marks, ranks))
            rest = rest[goes_on] >> 8
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """The id at a position, from one chunk per level."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value, shift = 0, 0
        for chunks, marks, ranks in self.levels:
            value |= int(chunks[at]) << shift
            if not marks[at >> 3] >> (at & 7) & 1:
                break
            block = at // BLOCK
            before = np.unpackbits(marks[block * BLOCK // 8:at // 8 + 1], bitorder="little")
            at = int(ranks[block]) + int(before[:at - block * BLOCK].sum())
            shift += 8
        return value

    def decode(self) -> np.ndarray:
        """All ids."""
        values = np.zeros(0, "<u4")
        for chunks, marks, _ in reversed(self.levels):
            goes_on = np.unpackbits(marks[:], bitorder="little", count=len(chunks)).astype(bool)
            level = chunks[:].astype("<u4")
            level[goes_on] |= values << 8
            values = level
        return values


def dump(stream: BinaryIO, doc_ids: list, sizes: list[int], ids: np.ndarray) -> None:
    """Write documents to a file.

    It holds the magic, the lengths of the arrays of each level, the arrays, and the
    ids and sizes of the documents as JSON.
    """
    codes = Codes.of(ids)
    lengths = np.zeros((LEVELS, len(KINDS)), "<u8")
    lengths[:len(codes.levels)] = [[len(part) for part in level] for level in codes.levels]
    stream.write(MAGIC + lengths.tobytes())
    for level in codes.levels:
        for part in level:
            stream.write(part.tobytes())
    stream.write(json.dumps({"doc_ids": doc_ids, "sizes": sizes}).encode())


def open_codes(stream: BinaryIO) -> tuple[Codes, int]:
    """The codes of a file, to be read as they are asked for, and the position of its documents."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token codes")
    size = 8 * LEVELS * len(KINDS)
    lengths = np.frombuffer(stream.read(size), "<u8").reshape(LEVELS, -1).tolist()
    position, levels = len(MAGIC) + size, []
    for own in lengths:
        level = []
        for length, kind in zip(own, KINDS):
            level.append(Stored(stream, position, length, kind))
            position += length * np.dtype(kind).itemsize
        if own[-1]:  # a level has one rank at least
            levels.append(tuple(level))
    return Codes(levels), position


def load(stream: BinaryIO) -> tuple[list, list[int], Codes]:
    """Document ids, their numbers of tokens, and the codes of all their tokens."""
    codes, position = open_codes(stream)
    stream.seek(position)
    documents = json.loads(stream.read())
    return documents["doc_ids"], documents["sizes"], codes


def _write(batches: Iterator[pd.DataFrame], folder: str, vocabulary: str,
           end_id: int) -> Iterator[pd.DataFrame]:
    part, encoder = TaskContext.get().partitionId(), text_encoder(vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    doc_ids, stored, held, number = [], [], 0, 0

    def flush() -> pd.DataFrame:
        path, stream = create(folder, f"{part:06d}-{number:06d}.codes")
        with stream:
            dump(stream, doc_ids, [len(own) // 4 for own in stored],
                 np.frombuffer(b"".join(stored), "<u4"))
        return pd.DataFrame({"part": [part], "number": [number], "path": [path],
                             "n_tokens": [held // 4]})

    for batch in batches:
        for start in range(0, len(batch), 64):
            some = batch.iloc[start:start + 64]
            for doc_id, ids in zip(some["doc_id"].tolist(), encoder.encode(some["text"].tolist())):
                doc_ids.append(doc_id)
                stored.append(ids + end)
                held += len(ids) + 4
                if held >= 4 * FILE_TOKENS:
                    yield flush()
                    doc_ids, stored, held, number = [], [], 0, number + 1
    if doc_ids:
        yield flush()


def write_codes(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write it in ascending ``doc_id`` order, each followed by ``end_id``.

    Returns one row per file: ``path``, ``n_tokens`` and ``start``, the number
    of tokens in all files before it.  Null texts are empty; rows without an
    id come first; those that repeat an id stand together, by their texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    write = partial(_write, folder=folder, vocabulary=vocabulary, end_id=end_id)
    named = ordered.withColumn("doc_id", F.col("doc_id").cast("string"))
    files = named.mapInPandas(write, "part int, number int, path string, n_tokens long")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.checkpoint().select("path", "n_tokens", F.coalesce(
        F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read files back: ``doc_id, start, n_tokens`` and ``ids``, little-endian unsigned 32-bit."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with open_file(path) as stream:
                    doc_ids, sizes, codes = load(stream)
                    ids = codes.decode()
                ends = np.cumsum(sizes)
                for some in range(0, len(sizes), 1000):
                    own = slice(some, some + 1000)
                    starts = ends[own] - sizes[own]
                    yield pd.DataFrame({
                        "doc_id": doc_ids[own], "start": start + starts,
                        "n_tokens": sizes[own],
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends[own])]})

    spread = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.repartition(spread).mapInPandas(
        read, "doc_id string, start long, n_tokens long, ids binary").withColumn(
            "doc_id", F.col("doc_id").cast(id_type))


def read_tokens(files: DataFrame, positions: DataFrame) -> DataFrame:
    """``position, token`` for each row of ``positions``, counted from 0 over all files.

    Positions outside the files have no row.  Each token takes a few small reads.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, own in batch.groupby("path", sort=False):
                with open_file(path) as stream:
                    codes, _ = open_codes(stream)
                    tokens = [codes[at] for at in (own["position"] - own["start"]).tolist()]
                yield pd.DataFrame({"position": own["position"], "token": tokens})

    # Files and positions meet in stretches of the whole, which a file reaches few of.
    stretches = files.withColumn("stretch", F.explode(F.expr(
        f"sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS})")))
    asked = positions.select("position", F.expr(f"position div {FILE_TOKENS}").alias("stretch"))
    found = asked.join(stretches, "stretch").filter("position >= start AND position < start + n_tokens")
    return found.select("path", "start", "position").sortWithinPartitions("path", "position").mapInPandas(
        read, "position long, token long")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from the written files."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    files = write_codes(docs, new_work_dir(spark, "token-codes"),
                        vocabulary_file("byte_bpe_50k.json"))
    return read_documents(files).select("doc_id", "start", "n_tokens",
                                        F.crc32("ids").alias("ids_crc32"))
