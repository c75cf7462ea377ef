"""First arrival of each post id.

Copies of a post arrive many times; the first to arrive is the one with the
smallest (timestamp, partition, offset).  The choice is an aggregate
(``min`` over a struct led by the arrival key), not a window function, so
it is computed partially on each map task: an id with millions of copies
sends one row per task through the shuffle instead of all its copies to a
single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(messages: DataFrame, key: str = "id",
                   order: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One row per non-null ``key``: the columns of its earliest message."""
    payload = [c for c in messages.columns if c not in (key, *order)]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    agg = (messages.filter(F.col(key).isNotNull())
           .groupBy(key).agg(F.min(ranked).alias("_first")))
    return agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *payload)])


def latest_versions(messages: DataFrame, key: str = "id",
                    order: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One row per non-null ``key``: the columns of its latest message."""
    payload = [c for c in messages.columns if c not in (key, *order)]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    agg = (messages.filter(F.col(key).isNotNull())
           .groupBy(key).agg(F.max(ranked).alias("_last")))
    return agg.select(key, *[F.col(f"_last.{c}").alias(c) for c in (*order, *payload)])
