"""Benchmark decontamination: find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words, and a
hash set of the windows is broadcast.  Every window of every document is
looked up in it while the text is scanned, and hits are verified word by word.
Windows that are too many to broadcast are met by hashes of the documents'
windows instead.  All of it is built-in Spark.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
as a-z.  An item shorter than a window is one window; an item or document
without words has none, and so has a null text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.columns import Carried, passing
from tagstream.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"
#: Beyond so many bytes the windows are shuffled to the documents' windows instead of broadcast.
BROADCAST_BYTES = 64 << 20


def normal_words(text: Column) -> Column:
    """The normalised words of a text, in order."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _hash(words: Column, at: Column | int, size: int) -> Column:
    """The hash of ``size`` words from position ``at``, counted from 0."""
    return F.xxhash64(F.lit(size), *(F.get(words, F.lit(at) + k if isinstance(at, int) else at + k)
                                     for k in range(size)))


def _joined(words: Column, at: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, at + 1, size), " ")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items: ``size, passage`` and the ids of ``items`` that have it."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words"))
    items = items.select("item_id", "words",
                         F.least(F.size("words"), F.lit(window)).alias("size")).filter("size > 0")
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
    return (items.select("item_id", "words", "size", starts.alias("at"))
            .select("item_id", "size", F.array_join(F.slice("words", F.col("at") + 1, F.col("size")),
                                                    " ").alias("passage"))
            .groupBy("size", "passage").agg(F.collect_set("item_id").alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where benchmark windows occur: ``doc_id, text_key, at, size, items``.

    ``text_key`` is the hash of the text, for rows that repeat a ``doc_id``;
    ``at`` is the position of the window's first word, counted from 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window).checkpoint()
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # 1 to window
    held = windows.agg(F.sum(F.octet_length("passage") + 8 * F.size("items") + 64)).first()[0] or 0
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                          normal_words(F.col("text")).alias("words"))
    places = scanned.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "_"))
    hashes = F.explode(F.array(*(F.struct(F.lit(size).alias("size"), _hash(
        F.col("words"), F.col("at"), size).alias("hash")) for size in sizes or [window])))
    own = (places.select("doc_id", "text_key", "words", "at", hashes.alias("own"))
           .select("doc_id", "text_key", "words", "at", "own.size", "own.hash")
           .filter(F.col("at") <= F.size("words") - F.col("size")))
    split = F.split("passage", " ")
    known = windows.select(F.coalesce(*(F.when(F.col("size") == size, _hash(split, 0, size))
                                        for size in sizes or [window])).alias("known"),
                           "passage", "items")
    same = _joined(F.col("words"), F.col("at"), F.col("size")) == F.col("passage")
    if held <= BROADCAST_BYTES:
        found = own.join(F.broadcast(known), (F.col("hash") == F.col("known")) & same)
    else:
        # Only hashes and places are dealt out to the windows; what they find is compared with the
        # words of its text afterwards.
        alike = own.drop("words").join(known, F.col("hash") == F.col("known")).select(
            F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "at", "size",
            "passage", "items")
        texts = scanned.dropDuplicates(["doc_id", "text_key"])
        found = alike.join(texts, F.col("own_id").eqNullSafe(F.col("doc_id"))
                           & (F.col("own_key") == F.col("text_key"))).filter(same)
    return found.select("doc_id", "text_key", "at", "size", "items")


def mark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``leak`` to every row: ``n_words, n_hit, items`` and the ``spans`` of hit words.

    A word is hit if it lies in any window that occurs.  ``spans`` are the
    merged ``start`` and ``end`` of hit words in order, the end exclusive.
    Items without an id are found, but not named.
    """
    per_text = find_hits(docs, benchmark, window).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "size"))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    # From left to right, a place extends the last span or begins a new one.
    merged = F.aggregate("places", empty, lambda spans, place: F.when(
        (F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1)["end"] >= place["at"]),
        F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(F.struct(
            F.get(spans, F.size(spans) - 1)["start"].alias("start"),
            F.greatest(F.get(spans, F.size(spans) - 1)["end"],
                       place["at"] + place["size"]).alias("end"))))
    ).otherwise(F.concat(spans, F.array(F.struct(
        place["at"].alias("start"), (place["at"] + place["size"]).alias("end"))))))
    per_text = per_text.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
                               "items", merged.alias("spans"))
    carried = Carried(docs)
    own = carried.rows.select(
        "*", F.xxhash64(carried["text"]).alias("text_key"),
        F.regexp_count(F.coalesce(carried["text"], F.lit("")), F.lit(WORD)).alias("n_words"))
    joined = own.join(per_text, carried["doc_id"].eqNullSafe(F.col("hit_id"))
                      & (F.col("text_key") == F.col("hit_key")), "left")
    spans = F.coalesce("spans", empty)
    return joined.select(*carried.columns(), F.struct(
        F.col("n_words").cast("long").alias("n_words"),
        F.aggregate(spans, F.lit(0).cast("long"),
                    lambda n, span: n + span["end"] - span["start"]).alias("n_hit"),
        F.coalesce("items", F.array().cast(per_text.schema["items"].dataType)).alias("items"),
        spans.alias("spans")).alias("leak"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    return passing(docs, mark(docs, benchmark, window), lambda leak: leak["n_hit"] == 0)


def cut_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with hit words cut out of their texts, each with what stands before it."""
    carried = Carried(docs)
    body = carried["text"]
    pieces = F.regexp_extract_all(body, F.lit(f"(?s)[^0-9A-Za-z\\x{{80}}-\\x{{10FFFF}}]*{WORD}"),
                                  F.lit(0))
    rest = F.regexp_extract(body, r"[\x00-/:-@\[-`{-\x7F]*\z", 0)
    left = F.filter(pieces, lambda _, i: ~F.exists(
        "mark.spans", lambda span: (i >= span["start"]) & (i < span["end"])))
    cut = F.when(F.col("mark.n_hit") > 0, F.concat(F.array_join(left, ""), rest)).otherwise(body)
    marked = mark(docs, benchmark, window).toDF(*carried.rows.columns, "mark")
    return marked.select(*(cut.alias(name) if name == "text" else column
                           for name, column in zip(docs.columns, carried.columns())))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, by windows of ten words."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    names = F.sort_array(F.transform("leak.items", lambda item: item.cast("string")))
    return mark(docs, benchmark).select(
        "doc_id", "leak.n_words", "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"))
