"""Decoding the enriched topic once into a columnar posts table.

Every report over the topic parses its JSON again.  For repeated reporting
over a large topic, decode it once per landing into Parquet, partitioned by
the UTC date of the event time (posts without one land in the null
partition), and run the DataFrame-level operators on the table: queries
then read only the columns they use and the dates they filter on.
:func:`use_posts_table` points a session's batch reports over that topic at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.times import parse_event_time
from tagstream.sources.tables import ENRICHED_TOPIC, read_table
from tagstream.sources.topics import enriched_posts, posts_table_setting

DATE_PARTITION = "event_date"


def posts_table_rows(topic: DataFrame) -> DataFrame:
    """Decoded posts: message metadata, key, the eight post fields and the event date."""
    posts = enriched_posts(topic)
    return posts.withColumn(DATE_PARTITION, F.to_date(parse_event_time(F.col("sendTime"))))


def materialize_posts(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the decoded posts of the landed enriched topic to a new folder."""
    rows = posts_table_rows(read_table(spark, base_dir, ENRICHED_TOPIC))
    # Rebalancing gathers a day's posts, and splits a day that is too large for one task.
    (rows.hint("rebalance", DATE_PARTITION).write.mode("errorifexists")
     .partitionBy(DATE_PARTITION).parquet(out_path))


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a materialized posts table; filters on ``event_date`` prune folders."""
    return spark.read.parquet(path)


def use_posts_table(spark: SparkSession, base_dir: str, path: str | None) -> None:
    """Make this session's batch reports over ``base_dir`` read the table at ``path``.

    With None they read the topic again.  Reports over other folders are not affected.
    """
    if path is None:
        spark.conf.unset(posts_table_setting(base_dir))
    else:
        spark.conf.set(posts_table_setting(base_dir), path)
