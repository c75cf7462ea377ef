"""Likes, comments and reposts of posts, from the counters in the raw payload.

The feed returns a post again and again while people react to it, and each
message carries the counters as they stood.  A counter that is missing, or is
not a whole JSON number of 1 to 18 digits, counts as 0.

The history of a post's counters is kept as a table that later runs go on with.
Every run writes a folder of its own: the versions that ended, and for each
post the one that is still valid.  So a run reads one row per post of the
history, and never rewrites versions that ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.hashtags import extract_hashtags
from tagstream.operators.dedup import latest_versions
from tagstream.operators.prefix import greatest_before, sum_up_to
from tagstream.session import new_work_dir, path_exists
from tagstream.sources.raw import RAW_MESSAGES_SQL, good_raw_records, payload_fields
from tagstream.sources.tables import RAW_TOPIC, read_table
from tagstream.streaming.runs import committed_batches

COUNTERS = {"likes": "likeCount", "comments": "commentCount", "reposts": "retwitCount"}
ARRIVAL = ("timestamp", "partition", "offset")
HISTORY_COLUMNS = ["id", "version", "valid_from", "valid_to", *COUNTERS, "messages"]


def counted_messages(raw: DataFrame) -> DataFrame:
    """The messages the enrich job accepts: ``id``, arrival, ``content`` and the three counters."""
    good = good_raw_records(raw, ("id", "content")).withColumn(
        "payload", payload_fields(F.col("value"), list(COUNTERS.values())))

    def counter(name: str):
        value = F.col(f"payload.{name}")
        digits = F.when(F.schema_of_variant(value) == "BIGINT", value.cast("string"))
        return F.when(digits.rlike(r"^\d{1,18}$"), digits.cast("long")).otherwise(F.lit(0))

    return good.select("id", *ARRIVAL, "content",
                       *(counter(field).alias(name) for name, field in COUNTERS.items()))


def hashtag_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag: its posts, and the likes, comments and reposts they have drawn.

    The last message of a post decides its tags and its counters.
    """
    messages = counted_messages(read_table(spark, base_dir, RAW_TOPIC))
    tags = F.array_distinct(extract_hashtags(F.col("content")))
    posts = latest_versions(messages.select("id", *ARRIVAL, *COUNTERS, tags.alias("tags")))
    return (posts.select(F.explode("tags").alias("hashtag"), *COUNTERS).groupBy("hashtag")
            .agg(F.count("*").alias("posts"), *(F.sum(name).alias(name) for name in COUNTERS)))


def versions(messages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Versions of each post's counters, with ``last_at``, the arrival of their last message.

    ``current`` holds the versions that were valid when ``messages`` began.  They
    are taken as the first message of their posts, and keep their numbers.
    """
    rows = messages.select("id", *ARRIVAL, *COUNTERS, F.lit(1).cast("long").alias("messages"),
                           F.lit(1).cast("long").alias("version"), F.col("timestamp").alias("last_at"))
    if current is not None:
        rows = rows.unionByName(current.select(
            "id", F.col("valid_from").alias("timestamp"), F.lit(-1).alias("partition"),
            F.lit(-1).cast("long").alias("offset"), *COUNTERS, "messages", "version", "last_at"))
    day, state = F.to_date("timestamp"), F.struct(*COUNTERS)
    dated = rows.withColumn("day", day).withColumn("at", F.struct(*ARRIVAL, state.alias("state")))
    known = greatest_before(dated, "at", "earlier", ARRIVAL, "day", ["id"])
    step = (F.when(F.col("earlier").isNull(), F.col("version"))
            .when(F.col("earlier.state") != state, 1).otherwise(0))
    numbered = sum_up_to(known.withColumn("step", step).drop("at", "earlier"), "step", "number",
                         ARRIVAL, "day", ["id"])
    found = numbered.groupBy("id", F.col("number").alias("version")).agg(
        F.min("timestamp").alias("valid_from"), *(F.first(name).alias(name) for name in COUNTERS),
        F.sum("messages").alias("messages"), F.max("last_at").alias("last_at"))
    following = found.select("id", (F.col("version") - 1).alias("version"),
                             F.col("valid_from").alias("valid_to"))
    return found.join(following, ["id", "version"], "left").select(*HISTORY_COLUMNS, "last_at")


def update_history(raw: DataFrame, folder: str) -> None:
    """Go on with the history in ``folder`` with the messages that arrived since its last run.

    All messages up to the newest in ``raw`` must have arrived.  A run that
    breaks off leaves the history as it was.
    """
    spark, messages, current, run = raw.sparkSession, counted_messages(raw), None, 0
    done = committed_batches(spark, folder) if path_exists(spark, folder) else {}
    if done:
        run = max(done) + 1
        current = spark.read.parquet(done[run - 1]).filter("valid_to IS NULL")
        until = current.agg(F.max(F.unix_micros("last_at"))).first()[0]
        if until is not None:
            messages = messages.filter(F.unix_micros("timestamp") > until)
    versions(messages, current).write.parquet(f"{folder}/batch={run:012d}-{uuid.uuid4().hex[:8]}")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history: versions that ended, from every run, and those that the last run left valid."""
    done = committed_batches(spark, folder)
    ended = spark.read.parquet(*done.values()).filter("valid_to IS NOT NULL")
    valid = spark.read.parquet(done[max(done)]).filter("valid_to IS NULL")
    return ended.unionByName(valid).select(*HISTORY_COLUMNS)


def engagement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated history of every post's likes, comments and reposts, stored and read back."""
    folder = new_work_dir(spark, "engagement-history")
    update_history(read_table(spark, base_dir, RAW_TOPIC), folder)
    return read_history(spark, folder)


# The same counters over DuckDB.
_COUNTED_SQL = RAW_MESSAGES_SQL + """
, counted AS (
  SELECT json_extract_string(j, '$.id') AS id, "timestamp", "partition", "offset",
         json_extract_string(j, '$.content') AS content,
""" + ",\n".join(f"""
         CASE WHEN json_type(j, '$."raw-data".{field}') IN ('UBIGINT', 'BIGINT')
                   AND regexp_full_match(json_extract_string(j, '$."raw-data".{field}'), '[0-9]{{1,18}}')
              THEN json_extract_string(j, '$."raw-data".{field}')::BIGINT ELSE 0 END AS {name}"""
                 for name, field in COUNTERS.items()) + """
  FROM checked WHERE reason IS NULL
)
"""

HASHTAG_ENGAGEMENT_SQL = _COUNTED_SQL + r"""
, latest AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC,
                             "offset" DESC) = 1
), tagged AS (
  SELECT unnest(list_distinct(regexp_extract_all(content, '#([\p{L}\p{N}_]+)', 1))) AS hashtag,
         likes, comments, reposts
  FROM latest
)
SELECT hashtag, count(*) AS posts, sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments,
       sum(reposts)::BIGINT AS reposts
FROM tagged GROUP BY hashtag
"""

ENGAGEMENT_HISTORY_SQL = _COUNTED_SQL + """
, steps AS (
  SELECT *, coalesce((likes, comments, reposts) IS DISTINCT FROM lag((likes, comments, reposts)) OVER w,
                     true) AS changed
  FROM counted WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset")
), numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset"
                                    ROWS UNBOUNDED PRECEDING)::BIGINT AS version
  FROM steps
), grouped AS (
  SELECT id, version, min("timestamp") AS valid_from, any_value(likes) AS likes,
         any_value(comments) AS comments, any_value(reposts) AS reposts, count(*) AS messages
  FROM numbered GROUP BY id, version
)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       likes, comments, reposts, messages
FROM grouped
"""
