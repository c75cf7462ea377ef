"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits, each the majority vote of the hashes of a text's
word shingles.  Documents whose fingerprints differ in few bits are linked,
and linked documents form one group.

Links are found by pigeonring filtering.  The bits form a ring of equal
segments.  If two fingerprints differ in at most ``max_bits`` bits, some
starting segment exists from which every chain of consecutive segments keeps
within its proportional share of that budget.  The longest chain whose share
is below one bit must be equal, so it is the join key; the longer chains prune
candidates, and the whole ring is the full Hamming check.

Equal fingerprints are reduced to one row first, so copies cost nothing.
Where very many different fingerprints share a chain, comparing them in pairs
would grow with the square of their number.  They are linked through the
values that lie half the budget away from both instead, which is exact too and
linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagstream.llm.columns import Carried
from tagstream.operators.components import component_stars
from tagstream.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of UTF-8 text as a signed 64-bit number; that of a text without words is zero.

    A-Z count as a-z.  Words stand between ASCII white space.  A text of
    fewer words than a shingle has one shingle, the whole of it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    votes = np.zeros(BITS, "i8")
    for i in range(0, count, VOTES_AT_ONCE):
        some = hashes[i:i + VOTES_AT_ONCE].view("u1").reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str,
                      shingle_words: int) -> DataFrame:
    """``id``, ``fingerprint`` and ``text_key``, a hash of the text, of every row."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"], "fingerprint": [
                fingerprint(text, shingle_words) for text in batch["text"]]})

    kind = docs.schema[id_column].dataType
    text = F.col(f"`{text_column}`")
    chosen = docs.select(F.col(f"`{id_column}`").cast("string").alias("id"),
                         F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    return chosen.mapInPandas(signed, "id string, text_key long, fingerprint long").withColumn(
        "id", F.col("id").cast(kind))


def _turned(value: Column, bits: int) -> Column:
    """``value`` with its ring of bits turned left."""
    if bits % BITS == 0:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits))


def _first(bits: int) -> int:
    """A mask of the leading bits, as a signed number."""
    return -1 << (BITS - bits)


def links(prints: DataFrame, max_bits: int, segments: int = 8, crowded: int = 64) -> DataFrame:
    """Pairs of distinct fingerprints that connect all those within ``max_bits`` of each other.

    ``prints`` has one column of distinct fingerprints.  Chains shared by more
    than ``crowded`` of them go through ``_links_by_middle``.
    """
    if not 0 <= max_bits <= 4 or BITS % segments or segments <= max_bits:
        raise ValueError("max_bits must be 0 to 4, and segments more and a divisor of 64")
    prints = prints.toDF("fingerprint")
    if max_bits == 0:
        return prints.select("fingerprint", F.col("fingerprint").alias("other")).limit(0)
    width = BITS // segments
    equal = (segments - 1) // max_bits  # the longest chain whose share is below one bit
    chains = F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), _turned(F.col("fingerprint"), i * width).alias("ring"))
        for i in range(segments))))
    keyed = (prints.select(chains.alias("chain")).select("chain.*")
             .withColumn("key", F.col("ring").bitwiseAND(F.lit(_first(equal * width)))))
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = keyed.join(shared, ["start", "key"]).checkpoint()

    few = keyed.filter(F.col("n") <= crowded).drop("n")
    other = few.withColumnRenamed("ring", "other")
    differ = F.col("ring").bitwiseXOR(F.col("other"))
    within = F.col("ring") < F.col("other")
    for length in range(equal + 1, segments + 1):
        share = length * max_bits // segments
        within &= F.bit_count(differ.bitwiseAND(F.lit(_first(length * width)))) <= share
    pairs = few.join(other, ["start", "key"]).filter(within)

    def back(ring: str) -> Column:
        return F.element_at(F.array(*(
            _turned(F.col(ring), BITS - i * width) for i in range(segments))), F.col("start") + 1)

    many = keyed.filter(F.col("n") > crowded).select(back("ring").alias("fingerprint")).distinct()
    return (pairs.select(back("ring").alias("fingerprint"), back("other").alias("other"))
            .union(_links_by_middle(many, max_bits)))


def _links_by_middle(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints within ``max_bits``, through the values between them.

    Each fingerprint goes to all values at most half of ``max_bits`` away, for
    an odd number also to those one bit further, marked as far.  Those that
    meet at a value are linked to the smallest near one.  No value has more
    fingerprints than lie around it, at most 65 for 2 bits.
    """
    near = max_bits // 2
    masks = [sum(1 << bit for bit in bits) for away in range(near + max_bits % 2 + 1)
             for bits in combinations(range(BITS), away)]
    flips = F.array(*(F.lit(mask - (1 << BITS) if mask >> 63 else mask) for mask in masks))
    reached = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"),
        (F.bit_count("flip") <= near).alias("near"))
    met = reached.groupBy("value").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("first"),
        F.collect_set("fingerprint").alias("all"))
    return (met.filter(F.col("first").isNotNull() & (F.size("all") > 1))
            .select("first", F.explode("all").alias("other")).filter("first != other").distinct())


def _with_first(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str,
                text_column: str) -> DataFrame:
    """``id, text_key, fingerprint`` of every row, and ``first``, the first row of its group.

    Rows stand in the order of their ids, those without an id last.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = with_fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    firsts = signed.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    stars = component_stars(links(firsts.select("fingerprint"), max_bits))
    groups = firsts.join(stars, firsts["fingerprint"] == stars["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("first"))
    named = groups.select("fingerprint", "group").join(smallest, "group")
    return signed.join(named.drop("group"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of every document: ``id, fingerprint, component``.

    ``component`` is the smallest id reachable over links, the document's own
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Rows with a null id keep their fingerprint; they take part in
    links, but never name a group that has another id.
    """
    return _with_first(docs, shingle_words, max_bits, id_column, text_column).select(
        "id", "fingerprint", F.col("first.id").alias("component"))


def keep_one_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``.

    A document is told by its ``doc_id`` and text, so rows that share an id but
    not the text are judged each on its own.  A group without any id keeps one
    text.  Of rows that repeat both the id and the text of a kept document, one
    stays.
    """
    rows = _with_first(docs, shingle_words, max_bits, "doc_id", "text")
    first = F.col("id").eqNullSafe(F.col("first.id")) & (
        F.col("text_key") == F.col("first.text_key"))
    others = rows.filter(~first).select("id", "text_key").distinct()
    carried = Carried(docs)
    other = carried["doc_id"].eqNullSafe(F.col("id")) & (
        F.xxhash64(carried["text"]) == F.col("text_key"))
    kept = carried.rows.join(others, other, "left_anti")
    # Whole texts are dealt out only if a kept document is there more than once.
    if not rows.filter(first).groupBy("id", "text_key").count().filter("count > 1").isEmpty():
        kept = (kept.withColumns({"id": carried["doc_id"], "text_key": F.xxhash64(carried["text"])})
                .dropDuplicates(["id", "text_key"]))
    return kept.select(*carried.columns())


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by three-word shingles and two
    bits."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = near_duplicates(docs, shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
