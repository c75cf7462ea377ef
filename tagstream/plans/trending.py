"""Trending hashtags over sliding windows, and their variants.

Every job counts each element of a post's carried ``hashtags`` array as one
occurrence at the post's event time, in one-hour windows sliding by 30
minutes.  The flagship keeps counts above 2 and shows the bounds in Tehran
wall-clock time; the same DataFrame functions serve the complete-mode
stream in :mod:`tagstream.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.times import parse_event_time, tehran_wall_clock
from tagstream.operators.dedup import first_arrivals
from tagstream.operators.ranking import top_k_per_group, top_n
from tagstream.operators.watermark import arrival_watermarks
from tagstream.operators.windows import (
    above_threshold,
    tag_occurrences,
    tehran_bounds,
    utc_bounds,
    window_counts,
)
from tagstream.sources.topics import ENRICHED_POSTS_SQL, enriched_posts, posts_source

TREND_THRESHOLD = 2
WATERMARK_DELAY_SECONDS = 10 * 60


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_time``, the instant ``sendTime`` denotes (null when unparseable)."""
    return posts.withColumn("event_time", parse_event_time(F.col("sendTime")))


def timed_posts(topic: DataFrame, fields: tuple[str, ...] = ("sendTime", "hashtags")) -> DataFrame:
    """Decodable posts of a topic (batch or stream) with their event time."""
    return with_event_time(enriched_posts(topic, ("sendTime", *fields)))


def timed_report_posts(spark: SparkSession, base_dir: str,
                       fields: tuple[str, ...] = ("sendTime", "hashtags")) -> DataFrame:
    """Posts for a batch report (see ``posts_source``) with their event time."""
    return with_event_time(posts_source(spark, base_dir, ("sendTime", *fields)))


def trending_counts(timed: DataFrame, threshold: int = TREND_THRESHOLD) -> DataFrame:
    """Windowed counts above ``threshold`` with Tehran bounds; works on streams too."""
    counts = window_counts(tag_occurrences(timed))
    return tehran_bounds(above_threshold(counts, threshold))


def trending_from_topic(topic: DataFrame, threshold: int = TREND_THRESHOLD) -> DataFrame:
    """Trending counts of a topic, batch or stream."""
    return trending_counts(timed_posts(topic), threshold)


def trending_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag occurrences per sliding window over event time, counts above 2.

    Columns: window_start, window_end (TIMESTAMP_NTZ, Tehran time), hashtag, count.
    """
    return trending_counts(timed_report_posts(spark, base_dir))


def hashtag_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag's occurrences in every sliding window, no threshold (UTC bounds)."""
    return utc_bounds(window_counts(tag_occurrences(timed_report_posts(spark, base_dir))))


def trending_top_n(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n leading trending rows: newest window, then highest count, then hashtag."""
    trending = trending_hashtags(spark, base_dir)
    return top_n(trending, n, [F.col("window_start").desc(), F.col("count").desc(),
                               F.col("hashtag").asc()])


def trending_per_window_top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent hashtags of every window (UTC bounds), ties by hashtag."""
    counts = hashtag_window_counts(spark, base_dir)
    ranked = top_k_per_group(counts, k, ["window_start"],
                             [F.col("count").desc(), F.col("hashtag").asc()])
    return ranked.select("window_start", "window_end", "rank", "hashtag", "count")


def hashtag_window_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window's count against the same hashtag's count 30 minutes earlier.

    After aggregation a hashtag has at most one row per window, so the
    per-hashtag ordering holds a bounded number of rows however hot the tag.
    """
    counts = hashtag_window_counts(spark, base_dir)
    w = Window.partitionBy("hashtag").orderBy("window_start")
    prev_start = F.lag("window_start").over(w)
    prev_count = F.lag("count").over(w)
    adjacent = prev_start == F.col("window_start") - F.expr("INTERVAL 30 MINUTES")
    prev = F.when(adjacent, prev_count).otherwise(F.lit(0)).cast("long")
    return (counts.select("window_start", "hashtag", "count", prev.alias("prev_count"))
            .withColumn("growth", F.col("count") - F.col("prev_count")))


def trending_hashtags_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trending counts where republished copies of a post count once.

    Of the messages sharing a non-null id only the first to arrive counts,
    with its own hashtags and sendTime.
    """
    posts = posts_source(spark, base_dir, ("id", "sendTime", "hashtags"))
    firsts = first_arrivals(posts.select("id", "timestamp", "partition", "offset",
                                         "sendTime", "hashtags"))
    timed = firsts.withColumn("event_time", parse_event_time(F.col("sendTime")))
    counts = window_counts(tag_occurrences(timed))
    return tehran_bounds(above_threshold(counts, TREND_THRESHOLD))


def trending_hashtags_append(spark: SparkSession, base_dir: str,
                             delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Trending counts under a watermark in append mode, one message per batch.

    The watermark before a message is the greatest earlier event time minus
    the delay; a message at or before it is dropped whole.  Only windows
    closed by the final watermark are emitted.  The stream of
    :mod:`tagstream.streaming.lateness` gives the same.  The lighter
    :func:`tagstream.streaming.jobs.start_trending_append` uses Spark's watermark, which drops a late row only from windows already
    closed, judged one batch behind; the two agree whenever a late
    message's windows were closed a batch earlier.
    """
    posts = timed_report_posts(spark, base_dir).select(
        "timestamp", "partition", "offset", "event_time", "hashtags")
    marked = arrival_watermarks(posts, "event_time", delay_seconds)
    kept = marked.filter(F.col("watermark").isNull()
                         | (F.col("event_time") > F.col("watermark")))
    final_mark = posts.agg(F.max("event_time")
                           - F.expr(f"INTERVAL {delay_seconds} SECONDS")).scalar()
    counts = above_threshold(window_counts(tag_occurrences(kept)), TREND_THRESHOLD)
    return tehran_bounds(counts.filter(F.col("window.end") <= final_mark))


def late_messages_by_hour(spark: SparkSession, base_dir: str,
                          delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per Tehran hour of event time: posts, those that came late, and those behind the watermark.

    A post is late if both its windows were closed when it arrived.  The
    append-mode job drops every post at or behind the watermark.
    """
    posts = timed_report_posts(spark, base_dir, ("sendTime",)).select(
        "timestamp", "partition", "offset", "event_time")
    marked = arrival_watermarks(posts, "event_time", delay_seconds)
    last_end = F.timestamp_seconds(F.expr("unix_seconds(event_time) div 1800 * 1800 + 3600"))
    hour = F.date_trunc("hour", tehran_wall_clock(F.col("event_time"))).cast("timestamp_ntz")
    return (marked.filter(F.col("event_time").isNotNull()).groupBy(hour.alias("hour_start"))
            .agg(F.count("*").alias("messages"),
                 F.count_if(last_end <= F.col("watermark")).alias("late"),
                 F.count_if(F.col("event_time") <= F.col("watermark")).alias("behind_watermark")))


_WINDOWED_SQL = ENRICHED_POSTS_SQL + """
, occ AS (SELECT event_time, unnest(hashtags) AS hashtag FROM timed WHERE event_time IS NOT NULL)
, win AS (
  SELECT CAST(floor(epoch(event_time) / 1800) * 1800 - k * 1800 AS BIGINT) AS ws, hashtag
  FROM occ, (VALUES (0), (1)) AS shift(k)
)
"""

# Windowed counts over DuckDB, UTC bounds.
HASHTAG_WINDOW_COUNTS_SQL = _WINDOWED_SQL + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, hashtag,
       count(*) AS count
FROM win GROUP BY ALL
"""

# The flagship over DuckDB: counts above 2, bounds as Tehran wall-clock time.
TRENDING_HASHTAGS_SQL = _WINDOWED_SQL + """
SELECT make_timestamp((ws + 12600) * 1000000) AS window_start,
       make_timestamp((ws + 3600 + 12600) * 1000000) AS window_end, hashtag, count(*) AS count
FROM win GROUP BY ALL HAVING count(*) > 2
"""

HASHTAG_WINDOW_GROWTH_SQL = _WINDOWED_SQL + """
, counts AS (SELECT ws, hashtag, count(*) AS count FROM win GROUP BY ALL)
SELECT to_timestamp(c.ws) AS window_start, c.hashtag, c.count,
       coalesce(p.count, 0) AS prev_count, c.count - coalesce(p.count, 0) AS growth
FROM counts c LEFT JOIN counts p ON p.hashtag = c.hashtag AND p.ws = c.ws - 1800
"""

TRENDING_PER_WINDOW_TOP_K_SQL = _WINDOWED_SQL + """
, counts AS (SELECT ws, hashtag, count(*) AS count FROM win GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY count DESC, hashtag) AS INTEGER) AS rank,
       hashtag, count
FROM counts QUALIFY rank <= 5
"""

TRENDING_HASHTAGS_DISTINCT_SQL = ENRICHED_POSTS_SQL.replace(
    "FROM posts\n)", """FROM (SELECT * FROM posts WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1)
)""") + """
, occ AS (SELECT event_time, unnest(hashtags) AS hashtag FROM timed WHERE event_time IS NOT NULL)
, win AS (
  SELECT CAST(floor(epoch(event_time) / 1800) * 1800 - k * 1800 AS BIGINT) AS ws, hashtag
  FROM occ, (VALUES (0), (1)) AS shift(k)
)
SELECT make_timestamp((ws + 12600) * 1000000) AS window_start,
       make_timestamp((ws + 3600 + 12600) * 1000000) AS window_end, hashtag, count(*) AS count
FROM win GROUP BY ALL HAVING count(*) > 2
"""


BURST_RATIO = 5.0
BURST_MIN_COUNT = 10


def hashtag_bursts(spark: SparkSession, base_dir: str, ratio: float = BURST_RATIO,
                   min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Windows where a hashtag runs far above its typical window count.

    ``typical_count`` is the median of the hashtag's non-empty window counts
    (``percentile_approx``, a mergeable sketch computed partially per task).
    A burst is a window whose count is at least ``min_count`` and at least
    ``ratio`` times the typical count.  Per-hashtag rows are windows, so a
    hot hashtag contributes at most one row per window to its group.
    """
    counts = hashtag_window_counts(spark, base_dir)
    typical = counts.groupBy("hashtag").agg(
        F.percentile_approx("count", 0.5, 10000).alias("typical_count"))
    joined = counts.join(typical, "hashtag")
    bursts = joined.filter((F.col("count") >= min_count)
                           & (F.col("count") >= F.col("typical_count") * ratio))
    return bursts.select("window_start", "window_end", "hashtag", "count", "typical_count",
                         (F.col("count") / F.col("typical_count")).alias("ratio"))

HASHTAG_BURSTS_SQL = _WINDOWED_SQL + """
, counts AS (SELECT ws, hashtag, count(*) AS count FROM win GROUP BY ALL)
, typical AS (SELECT hashtag, quantile_disc(count, 0.5) AS typical_count FROM counts GROUP BY 1)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, hashtag, count,
       typical_count, count / typical_count AS ratio
FROM counts JOIN typical USING (hashtag)
WHERE count >= 10 AND count >= 5 * typical_count
"""

TRENDING_TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, count DESC, hashtag) AS INTEGER)
         AS rank, *
FROM (""" + TRENDING_HASHTAGS_SQL + """) AS t
ORDER BY rank LIMIT 20
"""

# The per-message watermark over DuckDB: a running maximum in arrival order.
TRENDING_HASHTAGS_APPEND_SQL = ENRICHED_POSTS_SQL + """
, ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed
), kept AS (
  SELECT * FROM ordered
  WHERE event_time IS NOT NULL AND (prior IS NULL OR event_time > prior - INTERVAL 10 MINUTE)
), occ AS (SELECT event_time, unnest(hashtags) AS hashtag FROM kept)
, win AS (
  SELECT CAST(floor(epoch(event_time) / 1800) * 1800 - k * 1800 AS BIGINT) AS ws, hashtag
  FROM occ, (VALUES (0), (1)) AS shift(k)
)
SELECT make_timestamp((ws + 12600) * 1000000) AS window_start,
       make_timestamp((ws + 3600 + 12600) * 1000000) AS window_end, hashtag, count(*) AS count
FROM win
WHERE to_timestamp(ws + 3600) <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM timed)
GROUP BY ALL HAVING count(*) > 2
"""
