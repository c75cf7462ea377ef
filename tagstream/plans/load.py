"""Loading posts into the posts table: from the archive, the feed or the topic.

The table holds at most one row per id.  A load picks one row per id from
its input (an aggregate per id, computed partially per task), then keeps
ids the table lacks with a left anti-join on ``id``.  The per-id aggregate
leaves its output hash-partitioned by id, so the join shuffles only the
table's ids.  Loading the same input again appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.hashtags import join_hashtags
from tagstream.functions.times import parse_event_time
from tagstream.operators.dedup import latest_versions
from tagstream.plans.feed import canonical_records
from tagstream.plans.rawtopic import enrich
from tagstream.sinks.posts_table import TABLE_COLUMNS, append_rows, keyed_id, read_posts_table
from tagstream.sinks.tsv import read_archive
from tagstream.sources.tables import (
    ARCHIVED_POSTS,
    ENRICHED_TOPIC,
    FEED_PAGES,
    STORED_POSTS,
    read_table,
)
from tagstream.sources.topics import ENRICHED_POSTS_SQL, POST_FIELDS, posts_source


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """One row per non-null id, all of its values taken from one input row."""
    payload = [c for c in rows.columns if c != "id"]
    return (rows.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min(F.struct(*payload)).alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in payload]))


def as_table_rows(text_rows: DataFrame) -> DataFrame:
    """Archive-shaped text rows as table rows: ``sendTime`` parsed to an instant."""
    return text_rows.select(*[parse_event_time(F.col(c)).alias(c) if c == "sendTime"
                              else F.col(c) for c in TABLE_COLUMNS])


def new_posts(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows for ids absent from ``table`` (exact match), one per id."""
    picked = one_row_per_id(rows.select(*TABLE_COLUMNS))
    return picked.join(keyed_id(table), "id", "left_anti")


def load_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows a load of the archived posts appends to the posts table."""
    archive = read_table(spark, base_dir, ARCHIVED_POSTS)
    return new_posts(as_table_rows(archive), read_table(spark, base_dir, STORED_POSTS))


def load_archive(spark: SparkSession, archive_path: str, table_path: str) -> dict:
    """Load a tab-separated archive into the posts table at ``table_path``.

    Returns the rows read and appended; the write is skipped when nothing is new.
    """
    archive = read_archive(spark, archive_path)
    read_count = archive.count()
    fresh = new_posts(as_table_rows(archive), read_posts_table(spark, table_path)).cache()
    appended = fresh.count()
    written = appended > 0 and append_rows(fresh, table_path)
    fresh.unpersist()
    return {"rows_read": read_count, "appended": appended, "written": bool(written)}


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of load counts: read, null ids, distinct, duplicates, existing, new."""
    archive = read_table(spark, base_dir, ARCHIVED_POSTS)
    per_id = archive.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    present = keyed_id(read_table(spark, base_dir, STORED_POSTS)).withColumn("present", F.lit(1))
    flagged = per_id.join(present, "id", "left")
    has_id = F.col("id").isNotNull()
    summary = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(has_id, F.col("n"))), F.lit(0)).cast("long").alias("_rows"),
        F.coalesce(F.sum("present"), F.lit(0)).cast("long").alias("existing_ids"))
    return summary.select(
        "rows_read", "null_ids", "distinct_ids",
        (F.col("_rows") - F.col("distinct_ids")).alias("duplicate_rows"), "existing_ids",
        (F.col("distinct_ids") - F.col("existing_ids")).alias("new_ids"),
        (F.col("distinct_ids") - F.col("existing_ids") > 0).alias("written"))


LOAD_SUMMARY_SQL = """
WITH per_id AS (SELECT id, count(*) AS n FROM archived_posts GROUP BY id),
present AS (SELECT DISTINCT id FROM stored_posts WHERE id IS NOT NULL)
SELECT sum(n)::BIGINT AS rows_read,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_ids,
       count(id) AS distinct_ids,
       (coalesce(sum(n) FILTER (WHERE id IS NOT NULL), 0) - count(id))::BIGINT AS duplicate_rows,
       count(present.id) AS existing_ids,
       count(id) - count(present.id) AS new_ids,
       count(id) - count(present.id) > 0 AS written
FROM per_id LEFT JOIN present USING (id)
"""


def topic_table_rows(posts: DataFrame) -> DataFrame:
    """Decoded topic posts as table rows: instant ``sendTime``, comma-joined tags."""
    return posts.select(*[parse_event_time(F.col(c)).alias(c) if c == "sendTime" else F.col(c)
                          for c in POST_FIELDS], join_hashtags(F.col("hashtags")).alias("hashtags"))


def upsert_latest(table: DataFrame, posts: DataFrame) -> DataFrame:
    """The table after merging each topic id's latest version over it."""
    latest = latest_versions(posts.select("id", "timestamp", "partition", "offset",
                                          *POST_FIELDS[1:], "hashtags"))
    incoming = topic_table_rows(latest).withColumn("_new", F.lit(True))
    merged = table.select(*TABLE_COLUMNS).join(incoming, "id", "full_outer")
    return merged.select("id", *[
        F.when(incoming["_new"], incoming[c]).otherwise(table[c]).alias(c)
        for c in TABLE_COLUMNS[1:]])


def posts_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts table after merging every topic id's latest version."""
    posts = posts_source(spark, base_dir)
    return upsert_latest(read_table(spark, base_dir, STORED_POSTS), posts)


def backfill_rows(pages: DataFrame) -> DataFrame:
    """Posts rebuilt from landed pages through cleanse and enrich, as table rows."""
    records = enrich(canonical_records(pages), keys=("page_id", "item_index"))
    return records.select(*[parse_event_time(F.col(c)).alias(c) if c == "sendTime" else F.col(c)
                            for c in POST_FIELDS],
                          join_hashtags(F.col("hashtags")).alias("hashtags"))


def backfill_posts_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a backfill from the landed pages appends to the posts table."""
    rows = backfill_rows(read_table(spark, base_dir, FEED_PAGES))
    return new_posts(rows, read_table(spark, base_dir, STORED_POSTS))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n archive rows by id, as the loader shows them before a load."""
    archive = as_table_rows(read_table(spark, base_dir, ARCHIVED_POSTS))
    return archive.orderBy(F.col("id").asc_nulls_last(), *TABLE_COLUMNS[1:]).limit(n)


def archive_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the number of archive rows a load reads."""
    return read_table(spark, base_dir, ARCHIVED_POSTS).agg(F.count(F.lit(1)).alias("rows"))


POSTS_UPSERT_LATEST_SQL = ENRICHED_POSTS_SQL + """
, latest AS (
  SELECT * FROM timed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC,
                                                      "offset" DESC) = 1
)
SELECT id, content, event_time AS sendTime, sendTimePersian, senderName, senderUsername, type,
       array_to_string(hashtags, ',') AS hashtags
FROM latest
UNION ALL
SELECT * FROM stored_posts WHERE id NOT IN (SELECT id FROM latest)
"""

ARCHIVE_ROW_COUNT_SQL = """
SELECT count(*) AS rows FROM archived_posts
"""

PREVIEW_ROWS_SQL = r"""
WITH rows AS (
  SELECT id, content,
         CASE WHEN regexp_full_match(sendTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
              THEN try_strptime(regexp_replace(sendTime, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
         END AS sendTime,
         sendTimePersian, senderName, senderUsername, type, hashtags
  FROM archived_posts
)
SELECT * FROM rows
ORDER BY id NULLS LAST, content NULLS FIRST, sendTime NULLS FIRST, sendTimePersian NULLS FIRST,
         senderName NULLS FIRST, senderUsername NULLS FIRST, type NULLS FIRST,
         hashtags NULLS FIRST
LIMIT 5
"""
