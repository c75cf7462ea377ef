"""Jobs over the raw topic and the consumer group's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.hashtags import extract_hashtags
from tagstream.plans.messages import enriched_ids
from tagstream.sources.raw import RAW_DATA_KEY, RAW_MESSAGES_SQL, decode_raw, good_raw_records
from tagstream.sources.tables import CONSUMER_OFFSETS, RAW_TOPIC, read_table
from tagstream.sources.topics import POST_FIELDS, decoded_once, is_json_object, keep_repeated_keys

ENRICH_GROUP = "tag-enricher"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_TOPIC)


def enrich(records: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Good raw records without the raw payload, plus the tags of their content."""
    return records.select(*keys, *POST_FIELDS,
                          extract_hashtags(F.col("content")).alias("hashtags"))


def enrich_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched records of every good raw message: seven fields and hashtags."""
    return enrich(good_raw_records(_raw(spark, base_dir)))


def raw_record_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw messages that cannot be enriched, each with the first reason that applies."""
    decoded = decode_raw(_raw(spark, base_dir), ())
    return (decoded.filter(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "reason"))


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejects per reason, for the run's report."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def raw_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key of the raw payload objects: messages carrying it, null and string values."""
    keep_repeated_keys(spark)
    text = F.col("value").cast("string")
    payload = F.from_json(text, f"struct<`{RAW_DATA_KEY}`: map<string, variant>>")
    rows = (_raw(spark, base_dir)
            .select(decoded_once(is_json_object(text).alias("obj"),
                                 payload[RAW_DATA_KEY].alias("raw")))
            .filter(F.col("obj") & F.col("raw").isNotNull())
            .select(F.explode("raw").alias("field", "v")))
    return (rows.groupBy("field")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.is_variant_null("v").cast("long")).alias("null_values"),
                 F.sum((F.schema_of_variant("v") == "STRING").cast("long")).alias("string_values")))


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition: position, time and commit count.

    The latest commit by time wins even if it moves back; equal times take
    the larger offset.
    """
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (offsets.groupBy("group_id", "topic", "partition")
            .agg(latest.alias("c"), F.count(F.lit(1)).alias("commits"))
            .select("group_id", "topic", "partition",
                    F.col("c.committed_offset").alias("position"),
                    F.col("c.commit_time").alias("last_commit"), "commits"))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and partition: committed position, end offset and lag."""
    positions = committed_positions(read_table(spark, base_dir, CONSUMER_OFFSETS))
    ends = (_raw(spark, base_dir).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))
    joined = positions.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("long")
    return joined.select("group_id", "topic", "partition", "position", "last_commit",
                         end.alias("end_offset"), (end - F.col("position")).alias("lag"),
                         "commits")


CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS position,
         max(commit_time) AS last_commit, count(*) AS commits
  FROM consumer_offsets GROUP BY ALL
), ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM raw_topic GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.position, l.last_commit,
       coalesce(e.end_offset, 0) AS end_offset, coalesce(e.end_offset, 0) - l.position AS lag,
       l.commits
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""


def resume_from_commits(raw: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Messages at or after the group's committed position, per topic partition.

    A partition the group never committed is read from its start.  The
    positions are one row per partition, a size bounded by the topic's
    partition count, so they are broadcast.
    """
    positions = (committed_positions(offsets.filter(F.col("group_id") == group))
                 .select("topic", "partition", "position"))
    joined = raw.join(F.broadcast(positions), ["topic", "partition"], "left")
    return joined.filter(F.col("position").isNull() | (F.col("offset") >= F.col("position")))


def raw_topic_resume(spark: SparkSession, base_dir: str, group: str = ENRICH_GROUP) -> DataFrame:
    """Raw messages a restarted consumer of ``group`` reads."""
    resumed = resume_from_commits(_raw(spark, base_dir),
                                  read_table(spark, base_dir, CONSUMER_OFFSETS), group)
    return resumed.select("partition", "offset", "timestamp",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def next_commits(processed: DataFrame, group: str) -> DataFrame:
    """Commit rows after processing: per partition, one past the last offset read."""
    return (processed.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                    F.current_timestamp().alias("commit_time"),
                    F.lit(None).cast("string").alias("metadata")))


def raw_enriched_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post ids that reached only one of the two topics, with their message counts."""
    raw_ids = (good_raw_records(_raw(spark, base_dir), ("id",)).groupBy("id")
               .agg(F.count(F.lit(1)).alias("raw_messages")))
    enriched = enriched_ids(spark, base_dir).withColumnRenamed("messages", "enriched_messages")
    both = raw_ids.join(enriched, "id", "full_outer")
    side = (F.when(F.col("enriched_messages").isNull(), F.lit("raw_only"))
            .when(F.col("raw_messages").isNull(), F.lit("enriched_only")))
    return (both.select("id", side.alias("side"),
                        F.coalesce("raw_messages", "enriched_messages").alias("messages"))
            .filter(F.col("side").isNotNull()))


def raw_topic_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw message decoded: key and value text, the seven fields, the payload and reason.

    ``raw_data`` is the ``raw-data`` object as JSON text; ``reason`` is null
    for records the enrich job accepts.
    """
    raw = _raw(spark, base_dir)
    decoded = decode_raw(raw)
    text = F.col("value")
    payload = F.from_json(text, f"struct<`{RAW_DATA_KEY}`: variant>")[RAW_DATA_KEY]
    return decoded.select("partition", "offset", "timestamp", "key", *POST_FIELDS,
                          F.when(~F.is_variant_null(payload), F.to_json(payload))
                          .alias("raw_data"), "reason")


ENRICH_POSTS_SQL = RAW_MESSAGES_SQL + r"""
SELECT "partition", "offset",
       json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.content') AS content,
       json_extract_string(j, '$.sendTime') AS sendTime,
       json_extract_string(j, '$.sendTimePersian') AS sendTimePersian,
       json_extract_string(j, '$.senderName') AS senderName,
       json_extract_string(j, '$.senderUsername') AS senderUsername,
       json_extract_string(j, '$.type') AS type,
       regexp_extract_all(json_extract_string(j, '$.content'), '#([\p{L}\p{N}_]+)', 1) AS hashtags
FROM checked WHERE reason IS NULL
"""

RAW_RECORD_REJECTS_SQL = RAW_MESSAGES_SQL + """
SELECT "partition", "offset", key, value, reason FROM checked WHERE reason IS NOT NULL
"""

RAW_TOPIC_RESUME_SQL = """
WITH positions AS (
  SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM consumer_offsets WHERE group_id = 'tag-enricher' GROUP BY ALL
)
SELECT r."partition", r."offset", r."timestamp", decode(r.key) AS key, decode(r.value) AS value
FROM raw_topic r LEFT JOIN positions p USING (topic, "partition")
WHERE p.position IS NULL OR r."offset" >= p.position
"""

RAW_FIELD_INVENTORY_SQL = RAW_MESSAGES_SQL + """
, payloads AS (
  SELECT j -> '$."raw-data"' AS rd FROM checked
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$."raw-data"') = 'OBJECT'
), entries AS (SELECT rd, unnest(json_keys(rd)) AS field FROM payloads)
SELECT field, count(*) AS messages,
       count(*) FILTER (WHERE json_type(rd, '$."' || field || '"') = 'NULL') AS null_values,
       count(*) FILTER (WHERE json_type(rd, '$."' || field || '"') = 'VARCHAR') AS string_values
FROM entries GROUP BY field
"""

RAW_ENRICHED_RECONCILE_SQL = RAW_MESSAGES_SQL + """
, raw_ids AS (SELECT json_extract_string(j, '$.id') AS id, count(*) AS n FROM checked
              WHERE reason IS NULL GROUP BY 1)
, enr AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM enriched_topic
), enr_ids AS (SELECT json_extract_string(j, '$.id') AS id, count(*) AS n FROM enr
               WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.id') IS NOT NULL
               GROUP BY 1)
SELECT coalesce(r.id, e.id) AS id,
       CASE WHEN e.id IS NULL THEN 'raw_only' ELSE 'enriched_only' END AS side,
       coalesce(r.n, e.n) AS messages
FROM raw_ids r FULL OUTER JOIN enr_ids e ON r.id = e.id
WHERE r.id IS NULL OR e.id IS NULL
"""

RAW_TOPIC_SCAN_SQL = RAW_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", key,
       json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.content') AS content,
       json_extract_string(j, '$.sendTime') AS sendTime,
       json_extract_string(j, '$.sendTimePersian') AS sendTimePersian,
       json_extract_string(j, '$.senderName') AS senderName,
       json_extract_string(j, '$.senderUsername') AS senderUsername,
       json_extract_string(j, '$.type') AS type,
       CASE WHEN json_type(j, '$."raw-data"') <> 'NULL'
            THEN json_extract(j, '$."raw-data"')::VARCHAR END AS raw_data,
       reason
FROM checked
"""
