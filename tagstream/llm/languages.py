"""Language of whole texts, by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams.  Each n-gram counts by the root
of how often it occurs, times its inverse document frequency, and vectors have
length one.  The labelled texts of each language are clustered, so that a
language with unlike kinds of text has a centroid for each kind.  A text takes
the language of the centroid with the greatest cosine.  It is ``far`` if it lies
further from that centroid than nearly all labelled texts near it do: such a
text is in none of the languages learned, or hardly in any language.

N-grams are told by a hash of their letters, so vectors have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.columns import Carried
from tagstream.session import ensure_checkpoint_dir

#: N-grams of so many letters, where a blank at either end of a word counts as one.
SIZES = (1, 2, 3)
BUCKETS = 1 << 13
#: Characters whose n-grams are counted at once; longer texts are counted part by part.
CHARS_AT_ONCE = 1 << 20
#: At most so many labelled texts of a language are learned from, and its clusters.
EXAMPLES, CLUSTERS = 1000, 4
PARTS = 64
#: The share of labelled texts that lie beyond their centroid's bound.
FAR_SHARE = 0.005
NONE = "und"


@cache
def _lower_letters() -> np.ndarray:
    """For every code point its small letter, or a blank if it is no letter."""
    characters = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in characters], "<u4")


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each bucket's n-grams occur in a text; null if it has no letter."""
    counts = None
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = f" {text[start:start + CHARS_AT_ONCE]} ".encode("utf-32-le", "replace")
        letters = _lower_letters()[np.frombuffer(part, "<u4")]
        blank = letters == 32
        if blank.all():
            continue
        letters = letters[~(blank & np.append(False, blank[:-1]))].astype("u8")  # one blank each
        rolled = np.uint64(0)
        buckets = []
        for size in range(1, max(SIZES) + 1):
            # A multiplicative hash: each step takes one more letter in.
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1:] + np.uint64(size)
            if size in SIZES:
                buckets.append((rolled * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(51))
            rolled = rolled[:-1]
        found = np.bincount(np.concatenate(buckets).astype("i8"), minlength=BUCKETS)
        counts = found if counts is None else counts + found
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


class Languages(NamedTuple):
    """Centroids, one a row, with their languages and the least cosine near each of them."""

    names: list[str]
    centroids: np.ndarray
    bounds: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of n-gram counts the number of the nearest centroid, and its cosine."""
        cosines = _unit(np.sqrt(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 20) -> np.ndarray:
    """The cluster of each unit vector, by cosine.

    The first centre is the mean, and each further one the vector that is least
    like those before it, so the result does not depend on chance.
    """
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        least_like = (vectors @ centres.T).max(axis=1).argmin()
        centres = np.vstack([centres, vectors[least_like]])
    own = None
    for _ in range(rounds):
        before, own = own, (vectors @ centres.T).argmax(axis=1)
        if before is not None and (before == own).all():
            break
        centres = np.vstack([_unit(vectors[own == i].mean(axis=0)) if (own == i).any() else centre
                             for i, centre in enumerate(centres)])
    return own


def learn(labelled: DataFrame, examples: int = EXAMPLES, clusters: int = CLUSTERS,
          far_share: float = FAR_SHARE) -> Languages:
    """Centroids of every language in ``labelled``, which has ``text`` and ``lang``.

    Of each language at most ``examples`` texts with a letter are used, those
    with the smallest hashes, so the choice depends neither on the order of rows
    nor on their partitions.  Equal texts count once.  Rows without text or
    language are left out.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(text) for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "counts": [
                None if own is None else own.astype("f4").tobytes() for own in counts]}).dropna()

    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        weighed = _unit(np.sqrt(np.stack([np.frombuffer(own, "f4") for own in rows["counts"]])) * idf)
        own = cluster(weighed, clusters)
        found = []
        for i in np.unique(own):
            centre = _unit(weighed[own == i].mean(axis=0))
            bound = np.quantile(weighed[own == i] @ centre, far_share)
            found.append((rows["lang"].iloc[0], centre.astype("f4").tobytes(), float(bound)))
        return pd.DataFrame(found, columns=["lang", "centroid", "bound"])

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(BUCKETS, "i8"), 0
        for batch in batches:
            for own in batch["counts"]:
                seen += np.frombuffer(own, "f4") > 0
                n += 1
        yield pd.DataFrame({"seen": [seen.tobytes()], "n": [n]})

    ensure_checkpoint_dir(labelled.sparkSession)
    key = F.xxhash64("text")
    usable = labelled.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # The keys of the chosen texts are few, so texts are not shuffled to find them.  A language with
    # very many texts is cut down in parts first.
    chosen = usable.select("lang", key.alias("key"), F.pmod(key, F.lit(PARTS)).alias("part")).distinct()
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        chosen = chosen.withColumn("rank", rank).filter(F.col("rank") <= examples).drop("rank")
    chosen = chosen.drop("part")
    texts = (usable.withColumn("key", key).join(chosen, ["lang", "key"])
             .groupBy("lang", "key").agg(F.first("text").alias("text")))
    vectors = texts.select("lang", "text").mapInPandas(
        counted, "lang string, counts binary").checkpoint()
    seen, n = np.zeros(BUCKETS, "i8"), 0
    for row in vectors.select("counts").mapInPandas(frequencies, "seen binary, n long").toLocalIterator():
        seen, n = seen + np.frombuffer(row.seen, "i8"), n + row.n
    idf = np.log((1 + n) / (1 + seen)) + 0.01
    found = vectors.groupBy("lang").applyInPandas(
        grouped, "lang string, centroid binary, bound double").orderBy("lang", "centroid").collect()
    return Languages([row.lang for row in found],
                     np.stack([np.frombuffer(row.centroid, "f4") for row in found]) if found
                     else np.zeros((0, BUCKETS), "f4"),
                     np.array([row.bound for row in found]), idf)


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """Add ``language`` to every row: its ``name``, ``score`` (the cosine) and whether it is ``far``.

    A text that is null or has no letter is ``und`` with score 0, and so is any
    text if no language was learned.  Repeated rows are judged alike.
    """
    def nearest(texts: list[str | None]) -> list[tuple[str, float, bool]]:
        counts = [ngram_counts(text or "") for text in texts]
        known = [i for i, own in enumerate(counts) if own is not None and languages.names]
        found = [(NONE, 0.0, True)] * len(texts)
        if known:
            best, cosines = languages.nearest(np.stack([counts[i] for i in known]))
            for i, own, cosine in zip(known, best, cosines):
                found[i] = (languages.names[own], float(cosine), bool(cosine < languages.bounds[own]))
        return found

    @F.pandas_udf("name string, score double, far boolean")
    def named(texts: pd.Series) -> pd.DataFrame:
        texts = texts.tolist()
        return pd.DataFrame([row for start in range(0, len(texts), 256)
                             for row in nearest(texts[start:start + 256])],
                            columns=["name", "score", "far"])

    carried = Carried(docs)
    judged = carried.rows.withColumn("found", named(carried["text"]))
    return judged.select(*carried.columns(), F.col("found").alias("language"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that are labelled.

    ``held_out`` marks the third that is never learned from.  ``far`` texts keep
    the name of the nearest language.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    languages = learn(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
        "language.score", "language.far")
