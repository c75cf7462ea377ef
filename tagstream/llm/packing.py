"""Packing tokenised documents into training sequences of one length.

Documents are dealt by a hash into cells of bounded size, and each cell is packed by
itself.  Shallow combinations of lengths that fill a sequence exactly are
enumerated: some documents of one length and one of another.  How often to
use each is a non-negative least squares problem against the cell's histogram
of lengths.  The rounded solution packs most documents whole.  What remains is
packed greedily, the longest that fits first, and a document is cut only
where none fits.  So a cell has padding in its last sequence alone.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.scatter import scattered
from tagstream.llm.tokenizing import text_encoder, vocabulary_file

SEQUENCE = 4096
END_ID = 2
CELL_BYTES = 12 << 20
CELL_ROWS = 100_000
STEPS = 200


def combinations(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ``times, one, other`` of present lengths with ``times * one + other == size``.

    ``times`` is 1 or more.  Columns are the three numbers.
    """
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    found = [np.empty((0, 3), "i8")]
    for times in range(1, size):
        one = lengths[lengths * times < size]
        if not len(one):
            break
        other = size - times * one
        fits = present[other] & ((times > 1) | (one <= other))
        found.append(np.column_stack([np.full(fits.sum(), times), one[fits], other[fits]]))
    return np.concatenate(found)


def repeats(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares: how often to use each combination, by projected gradients.

    Each length's error is spread over the combinations that use it, so steps
    need no matrix and never overshoot.
    """
    times, one, other = combos.T
    size = len(histogram)
    users = np.bincount(one, times, size) + np.bincount(other, minlength=size)
    used = np.zeros(len(combos))
    scale = 1 / np.maximum(times * users[one] + users[other], 1)
    ahead, speed = used, 1.0
    for _ in range(steps):
        made = np.bincount(one, times * ahead, size) + np.bincount(other, ahead, size)
        short = histogram - made
        better = np.maximum(0, ahead + scale * (times * short[one] + short[other]))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, used, speed = better + (speed - 1) / faster * (better - used), better, faster
    return used


def plan(lengths: np.ndarray, size: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Pack items shorter than ``size``: per sequence its pieces ``item, start, length`` in order."""
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=size + 1)
    ends = np.cumsum(histogram)
    left = {int(n): order[ends[n] - histogram[n]:ends[n]].tolist() for n in np.flatnonzero(histogram)}
    combos = combinations(np.flatnonzero(histogram), size)
    used = repeats(combos, histogram)
    sequences = []
    for i in np.argsort(-used, kind="stable"):
        if used[i] < 0.05:
            break
        times, one, other = combos[i].tolist()
        for _ in range(int(np.ceil(used[i]))):
            if len(left[one]) < times + (one == other) or not left[other]:
                break
            chosen = [(left[one].pop(), one) for _ in range(times)] + [(left[other].pop(), other)]
            sequences.append([(item, 0, n) for item, n in chosen])
    return sequences + _greedy([(n, item, 0) for n, own in left.items() for item in own], size)


def _greedy(pieces: list[tuple[int, int, int]], size: int) -> list[list[tuple[int, int, int]]]:
    """Fill sequences with ``length, item, start``: the longest that fits, else a cut of the
    shortest."""
    pieces.sort()
    sequences, room = [], 0
    while pieces:
        if not room:
            sequences.append([])
            room = size
        at = bisect_right(pieces, (room + 1,)) - 1
        length, item, start = pieces.pop(max(at, 0))
        if length > room:
            insort(pieces, (length - room, item, start + room))
            length = room
        sequences[-1].append((item, start, length))
        room -= length
    return sequences


def _pack_cell(cell: pd.DataFrame, size: int) -> pd.DataFrame:
    """Pieces of one cell's documents, with their ids."""
    tokens = [len(ids) // 4 for ids in cell["ids"]]
    full = [[(i, k * size, size)] for i, n in enumerate(tokens) for k in range(n // size)]
    rest = [i for i, n in enumerate(tokens) if n % size]
    packed = plan(np.array([tokens[i] % size for i in rest], "i8"), size) if rest else []
    packed = [[(rest[i], tokens[rest[i]] // size * size + start, length)
               for i, start, length in sequence] for sequence in packed]
    first = int(cell["cell"].iloc[0]) << 32
    rows = []
    for number, sequence in enumerate(full + packed, first):
        offset = 0
        for i, start, length in sequence:
            rows.append((i, start, length, number, offset))
            offset += length
    out = pd.DataFrame(rows, columns=["i", "start", "length", "sequence_id", "offset"])
    ids = cell["ids"].tolist()
    out["ids"] = [ids[i][4 * start:4 * (start + length)]
                  for i, start, length in zip(out["i"], out["start"], out["length"])]
    out["doc_id"] = cell["doc_id"].to_numpy()[out["i"]]
    out["doc_tokens"] = np.array(tokens)[out["i"]]
    return out.drop(columns="i")


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, end_id: int = END_ID,
         cell_bytes: int = CELL_BYTES) -> DataFrame:
    """Encode every text, add ``end_id``, and pack all ids into sequences of ``size``.

    Returns one row per piece of a document: ``doc_id``, ``start`` and
    ``length`` in the document, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``ids`` as little-endian unsigned 32-bit numbers.  A null
    or empty text has the end id alone.  Repeated rows are packed each.
    """
    docs = docs.select("doc_id", "text")
    rows, held = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    cells = max((held or 0) // cell_bytes, rows // CELL_ROWS) + 1
    end = end_id.to_bytes(4, "little")
    kind = docs.schema["doc_id"].dataType

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start:start + 256]
                ids = [own + end for own in text_encoder(vocabulary).encode(some["text"].tolist())]
                yield pd.DataFrame({"cell": some["cell"].to_numpy(),
                                    "doc_id": some["doc_id"].to_numpy(), "ids": ids})

    cell = F.pmod("key", F.lit(cells)).alias("cell")
    dealt = scattered(docs, "doc_id").select(
        F.col("doc_id").cast("string").alias("doc_id"), "text", cell).mapInPandas(
        encoded, "cell long, doc_id string, ids binary")
    return dealt.groupBy("cell").applyInPandas(
        lambda cell: _pack_cell(cell, size),
        "doc_id string, start long, length long, doc_tokens long, sequence_id long, "
        "offset long, ids binary").withColumn("doc_id", F.col("doc_id").cast(kind))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every piece of the packed ``docs``, with a checksum of its ids."""
    return pack(docs, vocabulary_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"))
