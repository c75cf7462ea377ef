"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Wherever a token of each
ends at the same byte, one group of tokens ends: the cumulative ends of one
tokenizer are keys of a dictionary to token numbers, and so are those of the
other.  The keys that both have, in order, slice the two lists of ids into
groups.  Inside a group each token is linked with those whose bytes it shares.

How many documents link a pair of ids tells how well the two ids stand for each
other.  Those counts cover the whole corpus.  They may outgrow any one machine,
so they are never broadcast: documents are written in blocks of bounded size,
and each block is sent the counts of the pairs that occur in it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagstream.llm.tokenizing import BYTE_CHARACTERS, CHARS_AT_ONCE, OTHER_SPACE, vocabulary_file
from tagstream.session import ensure_checkpoint_dir, new_work_dir

#: Links of the documents of one block, at most, unless a single document has more.
BLOCK_LINKS = 1 << 20
#: Both tokenizers begin a token at white space, and at a full stop or comma after letters.
PART = re.compile(r"[ \t-\r]*[0-9A-Za-z]+(?=[.,])|[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
CROSSING = re.compile(rb"[^ \t-\r]([ \t-\r])|[0-9A-Za-z]([.,])|(\n).")
SPACE = "▁"  # how pieces write a blank
CHARACTER_BYTES = {chr(BYTE_CHARACTERS.get(byte, byte)): byte for byte in range(256)}

COLUMNS = ["doc_id", "block", "n_a", "n_b", "n_groups", "groups_sha256", "links"]


def align(a_sizes: Sequence[int], b_sizes: Sequence[int]) -> list[tuple[int, int]]:
    """Where groups end: after how many tokens of each list.  Sizes are bytes, at least one."""
    a_ends, b_ends = (dict(zip(accumulate(sizes), count(1))) for sizes in (a_sizes, b_sizes))
    return [(a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())]


def expand(a_sizes: Sequence[int], b_sizes: Sequence[int]) -> list[tuple[int, int]]:
    """The pairs of tokens of one group that share a byte, by their numbers."""
    i = j = 0
    pairs, ahead = [(0, 0)], a_sizes[0] - b_sizes[0]  # bytes by which the first list is ahead
    while ahead:
        if ahead < 0:
            i += 1
            ahead += a_sizes[i]
        else:
            j += 1
            ahead -= b_sizes[j]
        pairs.append((i, j))
    return pairs


class Part(NamedTuple):
    """Aligned tokens: how many of each, the groups as text, and links as 64-bit codes.

    A pair of ids has the code ``a * pieces + b``, where ``pieces`` is the size of the second
    vocabulary.
    """

    n_a: int
    n_b: int
    groups: str
    links: bytes


class Aligner:
    """Aligns texts by a byte-level vocabulary and one of pieces, which sets a blank before a text.

    Few tokens join a character with white space that follows it, so texts are
    cut there, and each distinct part is aligned once.  ``max_parts`` bounds the
    remembered parts.  A text is taken whole if it has white space that libraries
    differ on, or of a kind that a piece has after another character.
    """

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str, max_parts: int = 400_000):
        self.first = Tokenizer.from_file(byte_vocabulary)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_vocabulary)
        names = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        self.a_pieces = [bytes(map(CHARACTER_BYTES.get, name)) if name and all(
            character in CHARACTER_BYTES for character in name) else b"" for name in names]
        self.blank = self.second.piece_to_id(SPACE)
        self.b_pieces = [self._piece(i) for i in range(len(self.second))]
        self.crossing = {b"".join(found).decode() for piece in self.b_pieces
                         for found in CROSSING.findall(piece)}
        self.max_parts = max_parts
        self.known: dict[str, Part | None] = {}

    def _piece(self, i: int) -> bytes:
        name = self.second.id_to_piece(i)
        return (bytes([int(name[3:5], 16)]) if self.second.is_byte(i)
                else name.replace(SPACE, " ").encode())

    def _ids(self, parts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both ids of each part.

        The second library sets a blank before a text, which stands for the part's
        own.  Before a part without one goes a line feed, so that the blank does not
        merge with it; the ids of both are left out.
        """
        first = self.first.encode_batch_fast(parts, add_special_tokens=False)
        second = self.second.encode([part[1:] if part[0] == " " else "\n" + part for part in parts],
                                    num_threads=1)
        for part, a, b in zip(parts, first, second):
            yield a.ids, (b or [self.blank]) if part[0] == " " else b[2:]

    def _align(self, part: str, a: list[int], b: list[int]) -> Part | None:
        """A part's alignment; null if a tokenizer changes its bytes."""
        a_bytes, b_bytes = [self.a_pieces[i] for i in a], [self.b_pieces[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == part.encode():
            return None
        width = len(self.b_pieces)
        if len(a) == 1 == len(b):
            return Part(1, 1, f"{a[0]}|{b[0]}", array("q", (a[0] * width + b[0],)).tobytes())
        a_sizes, b_sizes = list(map(len, a_bytes)), list(map(len, b_bytes))
        groups, links = [], []
        i = j = 0
        for i_end, j_end in align(a_sizes, b_sizes):
            own, other = a[i:i_end], b[j:j_end]
            if len(own) == 1:  # it shares bytes with all others of the group
                first = own[0] * width
                links += [first + second for second in other]
            elif len(other) == 1:
                links += [first * width + other[0] for first in own]
            else:
                links += [own[x] * width + other[y] for x, y in expand(a_sizes[i:i_end], b_sizes[j:j_end])]
            groups.append(f"{','.join(map(str, own))}|{','.join(map(str, other))}")
            i, j = i_end, j_end
        return Part(len(a), len(b), ";".join(groups), array("q", links).tobytes())

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) > self.max_parts:
            self.known = {}
        new = list(parts.difference(self.known))
        self.known.update((part, self._align(part, *ids)) for part, ids in zip(new, self._ids(new)))

    def _taken_whole(self, text: str) -> bool:
        return bool(OTHER_SPACE.search(text)) or any(character in text for character in self.crossing)

    def parts(self, texts: list[str | None]) -> Iterator[list[Part]]:
        """The aligned parts of each text; none if it is empty or a tokenizer changes its bytes.

        New parts of several texts are aligned together, as calls of the tokenizers are dear.
        """
        start = 0
        while start < len(texts):
            held, end = 0, start
            while end < len(texts) and (end == start or held + len(texts[end] or "") <= CHARS_AT_ONCE):
                held += len(texts[end] or "")
                end += 1
            cut = [None if not text or self._taken_whole(text) else PART.findall(" " + text)
                   for text in texts[start:end]]
            self._learn({part for own in cut if own for part in own})
            for text, own in zip(texts[start:end], cut):
                if own is None:
                    found = [self._align(" " + text, *next(self._ids([" " + text])))] if text else []
                else:
                    found = [self.known[part] for part in own]
                yield [] if None in found else found
            start = end


@cache
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per Python process."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def linked(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Every row's groups and links, and the ``block`` that it is written in."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, block, held = aligner(byte_vocabulary, piece_vocabulary), 0, 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                some, found = batch.iloc[start:start + 256], []
                for row, parts in zip(some.itertuples(index=False), own.parts(some["text"].tolist())):
                    groups = ";".join(part.groups for part in parts)
                    links = np.frombuffer(b"".join(part.links for part in parts), "i8")
                    if held + len(links) > BLOCK_LINKS:
                        block, held = block + 1, 0
                    held += len(links)
                    found.append((
                        row.doc_id, row.part << 32 | block, sum(part.n_a for part in parts),
                        sum(part.n_b for part in parts), groups.count("|"),
                        sha256(groups.encode()).hexdigest() if parts else "", links))
                yield pd.DataFrame(found, columns=COLUMNS)

    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text",
                        F.spark_partition_id().cast("long").alias("part"))
    own = aligner(byte_vocabulary, piece_vocabulary)
    code = "int" if len(own.a_pieces) * len(own.b_pieces) < 1 << 31 else "long"
    return named.mapInPandas(rows, "doc_id string, block long, n_a long, n_b long, n_groups long, "
                                   f"groups_sha256 string, links array<{code}>")


def pair_counts(links: DataFrame, pieces: int) -> DataFrame:
    """Per ``block`` and ``pair``: ``docs`` of the whole corpus that link the pair, and whether it is
    ``best``, that is, no other pair with the same first id is linked by more."""
    own = (links.select("block", F.explode(F.array_distinct("links")).alias("pair"))
           .groupBy("block", "pair").agg(F.count("*").alias("n")).checkpoint())
    total = own.groupBy("pair").agg(F.sum("n").alias("docs")).checkpoint()
    first = F.expr(f"pair div {pieces}")
    most = total.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    judged = total.withColumn("first", first).join(most, "first").select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    return own.select("block", "pair").join(judged, "pair")


def alignments(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How the tokens of two vocabularies align in every text, one row per row of ``docs``.

    Returns ``doc_id, n_a, n_b`` (tokens of either), ``n_groups, n_links``,
    ``n_best`` (links whose pair is the most frequent of its first id),
    ``count_sum`` (documents that link the pair, summed over the links) and
    ``groups_sha256``.  Null and empty texts, and those whose bytes a tokenizer
    changes, have zeros and an empty text.  Each repeated row counts as a document.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    stored = new_work_dir(spark, "token-links")
    linked(docs, byte_vocabulary, piece_vocabulary).write.parquet(stored)
    links = spark.read.parquet(stored)
    pieces = len(aligner(byte_vocabulary, piece_vocabulary).b_pieces)

    def scored(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        pairs, docs, best = (counts[name].to_numpy() for name in ("pair", "docs", "best"))
        at = [np.searchsorted(pairs, own) for own in rows["links"]]
        return rows.drop(columns=["links", "block"]).assign(
            n_links=[len(own) for own in at], n_best=[int(best[own].sum()) for own in at],
            count_sum=[int(docs[own].sum()) for own in at])

    kind = docs.schema["doc_id"].dataType
    found = links.groupBy("block").cogroup(pair_counts(links, pieces).groupBy("block")).applyInPandas(
        scored, "doc_id string, n_a long, n_b long, n_groups long, groups_sha256 string, "
                "n_links long, n_best long, count_sum long")
    return found.select(F.col("doc_id").cast(kind).alias("doc_id"), "n_a", "n_b", "n_groups",
                        "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level tokens of every document aligned with those of a vocabulary of pieces."""
    return alignments(spark.read.parquet(f"{base_dir}/documents.parquet"),
                      vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
