"""Quality rules over whole texts, compiled from a threshold table.

Each rule bounds one measure of a text: its length, its symbols, its stop
words or its repeated lines and passages.  ``THRESHOLDS`` is the table to
edit; ``judge`` turns it into one Spark projection of built-in functions, so
a corpus is judged in a single pass without a shuffle.

White space is space, tab, line feed, vertical tab, form feed and carriage
return; a word is what stands between.  A null text has no words.  Repeated
rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.columns import Carried, passing
from tagstream.sources.topics import decoded_once

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, French, German and Spanish, and of languages written in the
# same letters that share few with them: Indonesian and Malay, Swahili, Basque and Albanian.
STOP_WORDS = (
    "a and are as at be by for from in is it not of on or that the this to was with you "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "als auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu "
    "al como con del el es las lo los más no para por se su una y "
    "yang dan di dengan untuk ini itu ya wa na kwa ni katika eta da ez dhe të në që"
).split()
# The letters of these languages.  A text with a larger share of others is in another language,
# whose function words are not known.
LETTERS = "A-Za-zÀÂÄÆÇÈÉÊËÎÏÔÖŒÙÛÜŸÁÍÓÚÑàâäæçèéêëîïôöœùûüÿáíóúñßẞ"
MOST_OTHER_LETTERS = 0.01


class Threshold(NamedTuple):
    """One rule: ``measure`` must lie in [``least``, ``most``] in texts of ``from_words`` words or
    more.  A text without the measure passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# A text below one of the first two bounds is never kept, whatever the others say.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=10),
    Threshold("repeated_passages", "repeat_percent", most=20),
)
THRESHOLDS = (
    Threshold("odd_word_length", "mean_word_chars", least=1.5, most=25),
    Threshold("too_many_symbols", "symbols_per_word", most=0.6),
    Threshold("repeated_lines", "duplicate_line_share", most=0.3),
    Threshold("few_stop_words", "stop_word_share", least=0.01, from_words=100),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas in the body use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \x09-\x0D]+"))


def count_in(text: Column, characters: str) -> Column:
    """How many characters of a text are among the given ones."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of consecutive words found twice or more in the text.

    Windows are compared by 64-bit hashes.  Sorting them brings equal ones
    together; the places of those are then merged from left to right.
    """
    def places(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(pairs, lambda own: F.sort_array(F.transform(
            F.filter(own, lambda x, k: F.coalesce(x["h"] == F.get(own, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(own, k + 1)["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, i: F.struct(
                (seen["n"] + i + window - F.greatest(seen["end"], i)).alias("n"),
                (i + window).alias("end")),
            lambda seen: seen["n"])

    def count(own: Column) -> Column:
        hashes = F.transform(
            F.slice(own, F.lit(1), F.greatest(F.size(own) - (window - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *(F.get(own, i + k) for k in range(1, window))))
        return bind(hashes, lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(places(found))))

    return bind(words, count).cast("long")


def measure(docs: DataFrame, text: Column) -> DataFrame:
    """Add the counts of each text and the ratios that thresholds bound, as ``counts`` and
    ``measures``.

    Texts in a language that ``STOP_WORDS`` does not cover have no share of stop words.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counted = docs.withColumn("counts", F.struct(words_of(text).alias("words"),
                                                 lines.alias("lines")))
    words, lines = F.col("counts.words"), F.col("counts.lines")
    counted = counted.withColumn("counts", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(body, BLANKS, "")).cast("long").alias("word_chars"),
        count_in(body, SYMBOLS).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        F.length(F.regexp_replace(body, rf"[\P{{L}}{LETTERS}]+", "")).alias("n_other_letters"),
    ))
    n = F.col("counts")
    per_word = F.greatest(n["n_words"], F.lit(1))
    return counted.withColumn("measures", F.struct(
        n["n_words"].alias("n_words"),
        (100 * n["n_repeat_words"] / per_word).alias("repeat_percent"),
        (n["word_chars"] / per_word).alias("mean_word_chars"),
        (n["n_symbols"] / per_word).alias("symbols_per_word"),
        (n["n_dup_lines"] / F.greatest(n["n_lines"], F.lit(1))).alias("duplicate_line_share"),
        F.when(n["n_other_letters"] <= MOST_OTHER_LETTERS * n["word_chars"],
               n["n_stop_words"] / per_word).alias("stop_word_share"),
    ))


def broken(rule: Threshold) -> Column:
    """Whether a measured text breaks a rule."""
    value = F.col("measures")[rule.measure]
    outside = F.lit(False)
    if rule.least is not None:
        outside |= value < rule.least
    if rule.most is not None:
        outside |= value > rule.most
    return F.coalesce(outside, F.lit(False)) & (F.col("measures.n_words") >= rule.from_words)


def judge(docs: DataFrame, base: Sequence[Threshold] = BASE_THRESHOLDS,
          rules: Sequence[Threshold] = THRESHOLDS, text: str = "text") -> DataFrame:
    """Add ``verdict`` to each row: its ``counts``, ``base_failed``, ``broken`` (names of all broken
    rules) and ``kept``."""
    carried = Carried(docs)
    judged = measure(carried.rows, carried[text])
    named = [F.when(broken(rule), F.lit(rule.name)) for rule in (*base, *rules)]
    verdict = F.struct(
        F.col("counts"),
        F.exists(F.array(*map(broken, base)), lambda x: x).alias("base_failed"),
        F.array_compact(F.array(*named)).alias("broken"))
    judged = judged.withColumn("verdict", verdict)
    kept = (F.size("verdict.broken") == 0).alias("kept")
    # A filter on the verdict stays above a generator; below it, each use would measure anew.
    return judged.select(*carried.columns(), decoded_once(
        F.struct("verdict.*", kept).alias("verdict")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns as they were."""
    return passing(docs, judge(docs), lambda verdict: verdict["kept"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return judge(docs.select("doc_id", "text")).select(
        "doc_id", "verdict.counts.n_words", "verdict.counts.word_chars",
        "verdict.counts.n_symbols", "verdict.counts.n_dup_lines",
        "verdict.counts.n_repeat_words", "verdict.base_failed", "verdict.kept",
        F.col("verdict.broken").alias("broken_rules"))
