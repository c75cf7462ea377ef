"""Sliding event-time windows over hashtag occurrences.

Windows are one hour long and start every 30 minutes on UTC boundaries,
half-open, so each instant falls in two of them.  Spark's ``window`` expands
each row into its windows just before the partial aggregation, so the
shuffle carries at most one row per (window, hashtag) per map task: a hot
hashtag is summed map-side and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.times import tehran_wall_clock

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "30 minutes"


def tag_occurrences(posts: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One row per element of a post's carried hashtags, at its event time.

    Posts without event time or without tags add nothing.
    """
    return (posts.filter(F.col(time_col).isNotNull())
            .select(F.col(time_col), F.explode("hashtags").alias("hashtag")))


def window_counts(occurrences: DataFrame, time_col: str = "event_time",
                  size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Occurrences per (window, hashtag): ``window`` struct, hashtag, count."""
    return (occurrences
            .groupBy(F.window(time_col, size, slide).alias("window"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count")))


def utc_bounds(counts: DataFrame) -> DataFrame:
    """Flatten the window struct into UTC instants."""
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"),
                         *[c for c in counts.columns if c != "window"])


def tehran_bounds(counts: DataFrame) -> DataFrame:
    """Flatten the window struct into Tehran wall-clock bounds."""
    return counts.select(tehran_wall_clock(F.col("window.start")).alias("window_start"),
                         tehran_wall_clock(F.col("window.end")).alias("window_end"),
                         *[c for c in counts.columns if c != "window"])


def above_threshold(counts: DataFrame, threshold: int = 2) -> DataFrame:
    """Keep counts strictly greater than the threshold (HAVING count > n)."""
    return counts.filter(F.col("count") > threshold)
