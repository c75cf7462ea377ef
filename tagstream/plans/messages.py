"""Message-level jobs over the enriched topic: decoding, copies, lateness.

Copies of a post share an id.  "First to arrive" orders messages by
timestamp, then partition, then offset; every choice of a first or latest
copy is an aggregate over that key (see :mod:`tagstream.operators.dedup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.times import (
    parse_event_time,
    send_time_shape,
    tehran_wall_clock,
)
from tagstream.operators.dedup import first_arrivals
from tagstream.plans.activity import posts_view as build_posts_view
from tagstream.sources.tables import ENRICHED_TOPIC, read_table
from tagstream.sources.topics import ENRICHED_POSTS_SQL, decode_enriched, posts_source

WATERMARK_DELAY_SECONDS = 10 * 60
DAY_SECONDS = 24 * 60 * 60
MICROS = 1_000_000


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ENRICHED_TOPIC)


def enriched_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message as flat post columns under one schema, with ``malformed``."""
    return decode_enriched(_topic(spark, base_dir)).drop("topic", "timestamp")


def posts_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded posts with event time, Tehran time and Persian parts; view ``Tweets``."""
    view = build_posts_view(posts_source(spark, base_dir))
    view.createOrReplaceTempView("Tweets")
    return view


def _identified(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    posts = posts_source(spark, base_dir, ("id", *fields) if fields else None)
    return posts.filter(F.col("id").isNotNull())


def dedup_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id: its first arrival, with copies and content versions.

    ``versions`` counts distinct content values, a null content counting as one.
    """
    posts = _identified(spark, base_dir).drop("topic", "key")
    versions = (posts.groupBy("id", "content").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")))
    return first_arrivals(posts).join(versions, "id").select("id", "content", "sendTime", "sendTimePersian", "senderName",
                         "senderUsername", "type", "hashtags",
                         F.col("timestamp").alias("first_arrival"), "copies", "versions")


def edited_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every content version of ids whose copies carry more than one content."""
    posts = _identified(spark, base_dir, "content")
    versions = (posts.groupBy("id", "content")
                .agg(F.min("timestamp").alias("first_arrival"),
                     F.count(F.lit(1)).alias("copies")))
    # After aggregation an id has one row per distinct content: a handful of
    # edits, however many copies were republished.
    per_id = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return (versions.withColumn("_versions", per_id).filter(F.col("_versions") > 1)
            .select("id", "content", "first_arrival", "copies"))


def republished_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Tehran arrival day: messages, repeats of an earlier id, new ids."""
    posts = _identified(spark, base_dir, "id").select("id", "timestamp", "partition", "offset")
    day = F.to_date(tehran_wall_clock(F.col("timestamp")))
    per_day = posts.groupBy(day.alias("arrival_day")).agg(F.count(F.lit(1)).alias("messages"))
    firsts = (first_arrivals(posts).groupBy(day.alias("arrival_day"))
              .agg(F.count(F.lit(1)).alias("new_ids")))
    joined = per_day.join(firsts, "arrival_day", "left")
    new_ids = F.coalesce(F.col("new_ids"), F.lit(0)).cast("long")
    return joined.select("arrival_day", "messages",
                         (F.col("messages") - new_ids).alias("repeats"),
                         new_ids.alias("new_ids"))


def send_time_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable messages per shape of their event-time text."""
    posts = posts_source(spark, base_dir, ("sendTime",))
    return (posts.groupBy(send_time_shape(F.col("sendTime")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("messages")))


def _delays(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = posts_source(spark, base_dir, ("sendTime",))
    event = parse_event_time(F.col("sendTime"))
    return (posts.select("timestamp", event.alias("event_time"))
            .filter(F.col("event_time").isNotNull())
            .select(F.to_date(tehran_wall_clock(F.col("event_time"))).alias("event_day"),
                    (F.unix_micros("timestamp") - F.unix_micros("event_time")).alias("delay_us")))


def arrival_lag_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Tehran event day: messages, late beyond 10 minutes and one day, max delay."""
    late_10m = (F.col("delay_us") > WATERMARK_DELAY_SECONDS * MICROS).cast("long")
    late_1d = (F.col("delay_us") > DAY_SECONDS * MICROS).cast("long")
    return (_delays(spark, base_dir).groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(late_10m).alias("late_10m"),
                 F.sum(late_1d).alias("late_1d"),
                 F.floor(F.max("delay_us") / F.lit(MICROS)).cast("long").alias("max_delay_s")))


ARRIVAL_LAG_BY_DAY_SQL = ENRICHED_POSTS_SQL + """
, d AS (SELECT CAST(event_time + INTERVAL 210 MINUTES AS DATE) AS event_day,
               epoch_us("timestamp") - epoch_us(event_time) AS delay_us
        FROM timed WHERE event_time IS NOT NULL)
SELECT event_day, count(*) AS messages,
       count(*) FILTER (WHERE delay_us > 600000000) AS late_10m,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY event_day
"""


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Tehran event day: median and 95th-percentile arrival delay in seconds.

    Quantiles come from ``percentile_approx`` (a mergeable sketch computed
    partially per task); use them to choose a watermark delay.
    """
    delays = _delays(spark, base_dir).withColumn("delay_s", F.col("delay_us") / F.lit(MICROS))
    q = F.percentile_approx("delay_s", [0.5, 0.95], 10000)
    return (delays.groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("event_day", "messages", F.col("q")[0].alias("p50_delay_s"),
                    F.col("q")[1].alias("p95_delay_s")))


def persian_time_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts whose Persian time of day (characters 12-16) disagrees with the event time.

    ``expected`` is the event time's HH:mm in Tehran wall-clock time.
    """
    posts = posts_source(spark, base_dir, ("id", "sendTime", "sendTimePersian"))
    event = parse_event_time(F.col("sendTime"))
    checked = posts.select("partition", "offset", "id", "sendTime", "sendTimePersian",
                           F.date_format(tehran_wall_clock(event), "HH:mm").alias("expected"))
    return checked.filter(F.col("expected").isNotNull()
                          & (F.length("sendTimePersian") >= 16)
                          & (F.substring("sendTimePersian", 12, 5) != F.col("expected")))


def enriched_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable enriched messages per non-null id."""
    return (_identified(spark, base_dir, "id").groupBy("id")
            .agg(F.count(F.lit(1)).alias("messages")))


EDITED_POSTS_SQL = ENRICHED_POSTS_SQL + """
, versions AS (
  SELECT id, content, min("timestamp") AS first_arrival, count(*) AS copies
  FROM posts WHERE id IS NOT NULL GROUP BY id, content
)
SELECT * FROM versions WHERE id IN (SELECT id FROM versions GROUP BY id HAVING count(*) > 1)
"""

REPUBLISHED_POSTS_SQL = ENRICHED_POSTS_SQL + """
, ranked AS (
  SELECT CAST(timezone('UTC', "timestamp") + INTERVAL 210 MINUTE AS DATE) AS arrival_day,
         row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS n
  FROM posts WHERE id IS NOT NULL
)
SELECT arrival_day, count(*) AS messages, count(*) FILTER (WHERE n > 1) AS repeats,
       count(*) FILTER (WHERE n = 1) AS new_ids
FROM ranked GROUP BY arrival_day
"""

PERSIAN_TIME_CHECK_SQL = ENRICHED_POSTS_SQL + """
, checked AS (
  SELECT "partition", "offset", id, sendTime, sendTimePersian,
         strftime(timezone('UTC', event_time) + INTERVAL 210 MINUTE, '%H:%M') AS expected
  FROM timed WHERE event_time IS NOT NULL AND length(sendTimePersian) >= 16
)
SELECT * FROM checked WHERE substr(sendTimePersian, 12, 5) <> expected
"""


SEND_TIME_SHAPES_SQL = ENRICHED_POSTS_SQL + r"""
SELECT CASE
         WHEN sendTime IS NULL THEN 'missing'
         WHEN event_time IS NOT NULL AND sendTime LIKE '%Z' THEN 'utc'
         WHEN event_time IS NOT NULL THEN 'offset'
         WHEN regexp_full_match(sendTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+(Z|[+-]\d{2}:\d{2})')
              AND try_strptime(regexp_replace(regexp_replace(sendTime, '\.\d+', ''), 'Z$', '+00:00'),
                               '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL THEN 'fractional'
         ELSE 'other' END AS shape,
       count(*) AS messages
FROM timed GROUP BY 1
"""

DEDUP_POSTS_SQL = ENRICHED_POSTS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS n,
         count(*) OVER (PARTITION BY id) AS copies
  FROM posts WHERE id IS NOT NULL
), versions AS (
  SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, content FROM posts WHERE id IS NOT NULL)
  GROUP BY id
)
SELECT r.id, content, sendTime, sendTimePersian, senderName, senderUsername, type, hashtags,
       "timestamp" AS first_arrival, copies, v.versions
FROM ranked r JOIN versions v USING (id) WHERE n = 1
"""

ENRICHED_DECODE_SQL = r"""
WITH msg AS (
  SELECT "partition", "offset", decode(key) AS key,
         CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM enriched_topic
), flagged AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM msg)
SELECT "partition", "offset", key,
  CASE WHEN obj THEN json_extract_string(j, '$.id') END AS id,
  CASE WHEN obj THEN json_extract_string(j, '$.content') END AS content,
  CASE WHEN obj THEN json_extract_string(j, '$.sendTime') END AS sendTime,
  CASE WHEN obj THEN json_extract_string(j, '$.sendTimePersian') END AS sendTimePersian,
  CASE WHEN obj THEN json_extract_string(j, '$.senderName') END AS senderName,
  CASE WHEN obj THEN json_extract_string(j, '$.senderUsername') END AS senderUsername,
  CASE WHEN obj THEN json_extract_string(j, '$.type') END AS type,
  CASE WHEN obj AND json_type(j, '$.hashtags') = 'ARRAY'
       THEN json_extract_string(j, '$.hashtags[*]') END AS hashtags,
  NOT obj AS malformed
FROM flagged
"""

POSTS_VIEW_SQL = ENRICHED_POSTS_SQL + """
SELECT "partition", "offset", id, content, sendTime, sendTimePersian, senderName,
       senderUsername, type, hashtags, event_time AS timestamp,
       timezone('UTC', event_time) + INTERVAL 210 MINUTE AS persian_timestamp,
       substr(sendTimePersian, 1, 4) AS persianYear, substr(sendTimePersian, 6, 2) AS persianMonth,
       substr(sendTimePersian, 9, 2) AS persianDay
FROM timed
"""
