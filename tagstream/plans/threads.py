"""Threads of quotes: which posts set off the longest discussions.

A post may quote another, so quotes form chains that end at a post that quotes
none, the root.  Chains are followed by pointer doubling.  Every quote first
points at the post it quotes, and in each round at what that one points at, so
the number of rounds grows with the logarithm of the longest chain.  A quote that
reaches a root takes no further part.  Once a round brings none of the others to
a root, they all lead into circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.dedup import latest_versions
from tagstream.session import ensure_checkpoint_dir
from tagstream.sources.raw import RAW_MESSAGES_SQL, good_raw_records, payload_field
from tagstream.sources.tables import RAW_TOPIC, read_table


def quoting_posts(raw: DataFrame) -> DataFrame:
    """The last message of every id: ``id, senderUsername`` and ``parent``, the id it quotes."""
    good = good_raw_records(raw, ("id", "senderUsername"))
    parent = payload_field(F.col("value"), "parentId")
    quoted = F.when(F.schema_of_variant(parent) == "STRING", F.nullif(parent.cast("string"), F.lit("")))
    return latest_versions(good.select("id", "timestamp", "partition", "offset", "senderUsername",
                                       quoted.alias("parent"))).select("id", "senderUsername", "parent")


def roots(links: DataFrame) -> DataFrame:
    """Where each chain ends: ``id, root`` and ``steps`` for every link ``id, parent``.

    An id has one link at most.  Links that lead into a circle are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col("parent").alias("root")).distinct().join(
        links.select(F.col("id").alias("root")), "root", "left_anti").withColumn("ends", F.lit(True))
    known = (links.select("id", F.col("parent").alias("root"), F.lit(1).alias("steps"))
             .join(ends, "root", "left").select("id", "root", "steps", F.col("ends").isNotNull()
                                                .alias("ended")).checkpoint())
    before, left = None, known.filter(~F.col("ended")).count()
    while left and left != before:
        there = known.select(F.col("id").alias("root"), F.col("root").alias("next"),
                             F.col("steps").alias("more"), F.col("ended").alias("then"))
        moved = known.filter(~F.col("ended")).join(there, "root").select(
            "id", F.col("next").alias("root"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("then").alias("ended"))
        known = known.filter("ended").union(moved).checkpoint()
        before, left = left, known.filter(~F.col("ended")).count()
    return known.filter("ended").drop("ended")


def quote_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per root that others lead to: its user, the quotes of its thread, their depth and users."""
    ensure_checkpoint_dir(spark)
    posts = quoting_posts(read_table(spark, base_dir, RAW_TOPIC)).checkpoint()
    found = roots(posts.filter("parent IS NOT NULL").select("id", "parent"))
    # Quotes are first added up by user, so a thread with very many quotes is small when it meets.
    users = (found.join(posts, "id").groupBy("root", "senderUsername")
             .agg(F.count("*").alias("quotes"), F.max("steps").alias("depth")))
    threads = users.groupBy("root").agg(
        F.sum("quotes").alias("quotes"), F.max("depth").alias("depth"),
        F.count("senderUsername").alias("users"))
    own = posts.select(F.col("id").alias("root"), F.col("senderUsername").alias("root_user"))
    return threads.join(own, "root", "left").select(
        F.col("root").alias("root_id"), "root_user", "quotes", "depth", "users")


# The same over DuckDB, by following every chain step by step.
QUOTE_THREADS_SQL = RAW_MESSAGES_SQL.replace("WITH msg", "WITH RECURSIVE msg", 1) + """
, posts AS (
  SELECT json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.senderUsername') AS senderUsername,
         CASE WHEN json_type(j, '$."raw-data".parentId') = 'VARCHAR'
              THEN nullif(json_extract_string(j, '$."raw-data".parentId'), '') END AS parent
  FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.id')
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), chains AS (
  SELECT id, senderUsername, parent AS root, 1 AS steps FROM posts WHERE parent IS NOT NULL
  UNION ALL
  SELECT c.id, c.senderUsername, p.parent, steps + 1
  FROM chains c JOIN posts p ON p.id = c.root
  WHERE p.parent IS NOT NULL AND steps <= (SELECT count(*) FROM posts)
)
SELECT c.root AS root_id, any_value(r.senderUsername) AS root_user, count(*) AS quotes,
       max(steps)::INT AS depth, count(DISTINCT c.senderUsername) AS users
FROM chains c LEFT JOIN posts r ON r.id = c.root
WHERE r.parent IS NULL GROUP BY c.root
"""
