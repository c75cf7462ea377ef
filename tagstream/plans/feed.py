"""Cleansing landed feed pages into canonical raw post records.

A poll's page gives one row per item; an item becomes a raw record when it
is an object with non-empty ``content``, all seven keys and a string id.
Rejected items are listed with their reason instead of stopping the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.times import parse_event_time, tehran_wall_clock
from tagstream.operators.prefix import greatest_before
from tagstream.sources.feed import (
    FEED_ITEMS_SQL,
    item_reject_reason,
    item_text,
    page_items,
    page_items_array,
    raw_payload,
)
from tagstream.sources.tables import FEED_PAGES, read_table
from tagstream.sources.topics import POST_FIELDS, keep_repeated_keys


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    keep_repeated_keys(spark)
    return read_table(spark, base_dir, FEED_PAGES)


def feed_page_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item of every successful page, the item as JSON text."""
    items = page_items(_pages(spark, base_dir))
    return items.select("page_id", "fetched_at", "item_index", F.to_json("item").alias("item"))


def checked_items(pages: DataFrame) -> DataFrame:
    """Items of successful pages, each with its reject reason (null when good)."""
    items = page_items(pages)
    return items.withColumn("reason", item_reject_reason(F.col("item")))


def canonical_records(pages: DataFrame) -> DataFrame:
    """Raw records: the seven fields as text and the item, less a truthy image."""
    good = checked_items(pages).filter(F.col("reason").isNull())
    return good.select("page_id", "item_index",
                       *[item_text(F.col("item"), name).alias(name) for name in POST_FIELDS],
                       raw_payload(F.col("item")).alias("raw_data"))


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical raw post records of the landed pages, as published to the raw topic."""
    return canonical_records(_pages(spark, base_dir))


def feed_item_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that cannot become raw records, each with its reason and id text."""
    items = checked_items(_pages(spark, base_dir)).filter(F.col("reason").isNotNull())
    return items.select("page_id", "item_index", item_text(F.col("item"), "id").alias("id"),
                        "reason")


def feed_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Tehran day of polling: pages, failed, empty responses and items received."""
    pages = _pages(spark, base_dir)
    ok = F.col("status") == 200
    n_items = F.size(page_items_array(F.col("body")))
    items = F.when(ok, F.coalesce(F.when(n_items >= 0, n_items), F.lit(0))).otherwise(F.lit(0))
    empty = ok & F.coalesce(n_items <= 0, F.lit(True))
    day = F.to_date(tehran_wall_clock(F.col("fetched_at")))
    return (pages.groupBy(day.alias("fetch_day"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum((~ok).cast("long")).alias("failed"),
                 F.sum(empty.cast("long")).alias("empty"),
                 F.sum(items).cast("long").alias("items")))


def feed_new_items_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per successful page: its items and those whose id no earlier poll returned.

    Polls are ordered by fetch time, then page id; within a page, by position.
    The first sighting of an id is an aggregate per id, computed partially on
    each task, so a much-republished id never gathers on one reducer.
    """
    items = page_items(_pages(spark, base_dir))
    per_page = (_pages(spark, base_dir).filter(F.col("status") == 200)
                .select("page_id", "fetched_at",
                        F.size(page_items_array(F.col("body"))).alias("n"))
                .filter(F.col("n") >= 0))
    is_object = F.coalesce(F.schema_of_variant("item").startswith("OBJECT"), F.lit(False))
    ids = (items.filter(is_object)
           .select("page_id", "fetched_at", "item_index",
                   item_text(F.col("item"), "id").alias("id"))
           .filter(F.col("id").isNotNull()))
    firsts = (ids.groupBy("id").agg(F.min(F.struct("fetched_at", "page_id", "item_index"))
                                    .alias("f"))
              .groupBy(F.col("f.page_id").alias("page_id"))
              .agg(F.count(F.lit(1)).alias("new_items")))
    return (per_page.join(firsts, "page_id", "left")
            .select("page_id", "fetched_at", F.col("n").cast("long").alias("items"),
                    F.coalesce("new_items", F.lit(0)).cast("long").alias("new_items")))


def feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that share no item with any earlier one, and the time between whose posts may be missing.

    A poll returns only the newest posts.  If none of them was seen before, others
    may have come and gone since the last page.  The gap reaches from the newest
    event time of all earlier pages to the oldest of the page.
    """
    items = page_items(_pages(spark, base_dir)).filter(F.schema_of_variant("item").startswith("OBJECT"))
    seen = items.select("fetched_at", "page_id", item_text(F.col("item"), "id").alias("id"),
                        parse_event_time(item_text(F.col("item"), "sendTime")).alias("event_time")
                        ).filter("id IS NOT NULL")
    page = F.struct("fetched_at", "page_id")
    new = (seen.groupBy("id").agg(F.min(page).alias("page")).groupBy("page.page_id")
           .agg(F.count("*").alias("new")))
    pages = (seen.groupBy("fetched_at", "page_id")
             .agg(F.count_distinct("id").alias("ids"), F.min("event_time").alias("gap_end"),
                  F.max("event_time").alias("newest"))
             .withColumn("page", page).withColumn("day", F.to_date("fetched_at")))
    order = ("fetched_at", "page_id")
    known = greatest_before(greatest_before(pages, "page", "last_page", order, "day"),
                            "newest", "gap_start", order, "day")
    return (known.join(new, "page_id").filter("new = ids AND last_page IS NOT NULL")
            .select("page_id", "fetched_at", F.col("last_page.page_id").alias("last_page_id"),
                    "gap_start", "gap_end"))


FEED_GAPS_SQL = FEED_ITEMS_SQL + r"""
, seen AS (
  SELECT fetched_at, page_id, json_extract_string(item, '$.id') AS id,
         CASE WHEN regexp_full_match(json_extract_string(item, '$.sendTime'),
                                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
              THEN try_strptime(regexp_replace(json_extract_string(item, '$.sendTime'), 'Z$', '+00:00'),
                                '%Y-%m-%dT%H:%M:%S%z') END AS event_time
  FROM elems WHERE json_type(item) = 'OBJECT' AND json_extract_string(item, '$.id') IS NOT NULL
), pages_with_items AS (
  SELECT fetched_at, page_id, min(event_time) AS gap_end, max(event_time) AS newest
  FROM seen GROUP BY ALL
), placed AS (
  SELECT *, lag(page_id) OVER w AS last_page_id,
         max(newest) OVER (ORDER BY fetched_at, page_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
  FROM pages_with_items WINDOW w AS (ORDER BY fetched_at, page_id)
)
SELECT page_id, fetched_at, last_page_id, gap_start, gap_end FROM placed p
WHERE last_page_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM seen own JOIN seen earlier ON own.id = earlier.id
  WHERE own.page_id = p.page_id AND (earlier.fetched_at, earlier.page_id) < (p.fetched_at, p.page_id))
"""

FEED_STATUS_SUMMARY_SQL = """
WITH p AS (
  SELECT CAST(timezone('UTC', fetched_at) + INTERVAL 210 MINUTE AS DATE) AS fetch_day, status,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   AND json_type(body::JSON, '$.items') = 'ARRAY'
              THEN json_array_length(body::JSON, '$.items') END AS n
  FROM feed_pages
)
SELECT fetch_day, count(*) AS pages, count(*) FILTER (WHERE status <> 200) AS failed,
       count(*) FILTER (WHERE status = 200 AND coalesce(n, 0) = 0) AS empty,
       coalesce(sum(n), 0)::BIGINT AS items
FROM p GROUP BY fetch_day
"""

_CHECKED_ITEMS_SQL = FEED_ITEMS_SQL + """
, checked AS (
  SELECT page_id, idx, item,
    CASE WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(item, '$.content') IS NULL OR json_type(item, '$.content') = 'NULL'
              OR (json_type(item, '$.content') = 'VARCHAR'
                  AND json_extract_string(item, '$.content') = '') THEN 'empty_content'
         WHEN NOT list_has_all(json_keys(item), ['id', 'sendTime', 'sendTimePersian',
                                                 'senderName', 'senderUsername', 'type'])
              THEN 'missing_field'
         WHEN json_type(item, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_id'
    END AS reason
  FROM elems
)
"""

FEED_ITEM_REJECTS_SQL = _CHECKED_ITEMS_SQL + """
SELECT page_id, CAST(idx AS INTEGER) AS item_index,
       CASE WHEN json_type(item) = 'OBJECT' THEN json_extract_string(item, '$.id') END AS id,
       reason
FROM checked WHERE reason IS NOT NULL
"""

FEED_NEW_ITEMS_PER_PAGE_SQL = FEED_ITEMS_SQL + """
, ids AS (
  SELECT page_id, fetched_at, idx, json_extract_string(item, '$.id') AS id FROM elems
  WHERE json_type(item) = 'OBJECT' AND json_extract_string(item, '$.id') IS NOT NULL
), firsts AS (
  SELECT arg_min(page_id, (fetched_at, page_id, idx)) AS page_id FROM ids GROUP BY id
)
SELECT l.page_id, l.fetched_at, l.n::BIGINT AS items, count(f.page_id) AS new_items
FROM listed l LEFT JOIN firsts f USING (page_id)
GROUP BY l.page_id, l.fetched_at, l.n
"""

FEED_PAGE_ITEMS_SQL = FEED_ITEMS_SQL + """
SELECT page_id, fetched_at, CAST(idx AS INTEGER) AS item_index, item::VARCHAR AS item FROM elems
"""

FEED_INGEST_SQL = _CHECKED_ITEMS_SQL + """
, truthy AS (
  SELECT *, CASE json_type(item, '$.image')
              WHEN 'VARCHAR' THEN json_extract_string(item, '$.image') <> ''
              WHEN 'BOOLEAN' THEN json_extract_string(item, '$.image') = 'true'
              WHEN 'ARRAY' THEN json_array_length(item, '$.image') > 0
              WHEN 'OBJECT' THEN json_extract(item, '$.image')::VARCHAR <> '{}'
              WHEN 'NULL' THEN false
              ELSE CAST(json_extract_string(item, '$.image') AS DOUBLE) <> 0
            END AS image_truthy
  FROM checked WHERE reason IS NULL
)
SELECT page_id, CAST(idx AS INTEGER) AS item_index,
       json_extract_string(item, '$.id') AS id, json_extract_string(item, '$.content') AS content,
       json_extract_string(item, '$.sendTime') AS sendTime,
       json_extract_string(item, '$.sendTimePersian') AS sendTimePersian,
       json_extract_string(item, '$.senderName') AS senderName,
       json_extract_string(item, '$.senderUsername') AS senderUsername,
       json_extract_string(item, '$.type') AS type,
       CASE WHEN coalesce(image_truthy, false) THEN json_merge_patch(item, '{"image": null}')
            ELSE item END::VARCHAR AS raw_data
FROM truthy
"""
