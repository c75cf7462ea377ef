"""Streams that publish records to the next topic: feed ingest and enrichment.

Offline, a topic is a folder of Parquet files of ``(key, value)`` messages
written by Spark's file sink, whose manifest makes every micro-batch
visible exactly once: a batch replayed after a failure is not published
twice, and readers of the folder see only committed files.  Rejected items
and messages go to a quarantine folder with their reason, from a second
query over the same source, and the jobs keep running past them.  With the
Kafka connector the same DataFrames go to ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream.plans.feed import canonical_records, checked_items
from tagstream.plans.rawtopic import enrich
from tagstream.sources.raw import decode_raw
from tagstream.sources.topics import POST_FIELDS, to_topic_messages
from tagstream.streaming.runs import append_to_files

RAW_RECORD_FIELDS = [*POST_FIELDS, "raw-data"]
ENRICHED_FIELDS = [*POST_FIELDS, "hashtags"]


def raw_topic_messages(records: DataFrame) -> DataFrame:
    """Canonical raw records as raw-topic messages; ``raw-data`` nested as an object."""
    nested = records.withColumn("raw-data", F.parse_json("raw_data"))
    value = F.to_json(F.struct(*[F.col(f"`{f}`") for f in RAW_RECORD_FIELDS]),
                      {"ignoreNullFields": "false"})
    return nested.select(F.col("id").cast("binary").alias("key"),
                         value.cast("binary").alias("value"))


def item_rejects(pages: DataFrame) -> DataFrame:
    """Items that cannot become raw records, with the item text and reason."""
    return (checked_items(pages).filter(F.col("reason").isNotNull())
            .select("page_id", "item_index", F.to_json("item").alias("item"), "reason"))


def start_feed_ingest(pages: DataFrame, topic_path: str, rejects_path: str, checkpoint: str,
                      available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Landed pages to raw-topic messages, and rejected items to quarantine.

    ``checkpoint`` holds one sub-folder per query.
    """
    records = append_to_files(raw_topic_messages(canonical_records(pages)), topic_path,
                              f"{checkpoint}/records", available_now=available_now)
    rejects = append_to_files(item_rejects(pages), rejects_path, f"{checkpoint}/rejects",
                              available_now=available_now)
    return records, rejects


def enriched_messages(raw: DataFrame) -> DataFrame:
    """Good raw messages as enriched-topic messages (null fields written)."""
    good = decode_raw(raw).filter(F.col("reason").isNull())
    return to_topic_messages(enrich(good), ENRICHED_FIELDS)


def raw_rejects(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Raw messages the enrich job rejects, with key and value text and the reason.

    ``more`` names further columns of the messages to keep.
    """
    return (decode_raw(raw, ()).filter(F.col("reason").isNotNull())
            .select(*more, "partition", "offset", "key", "value", "reason"))


def start_enrich(raw: DataFrame, topic_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Raw topic to enriched-topic messages; bad messages quarantined with a reason.

    Reject counts per reason come from reading the quarantine folder
    (:func:`tagstream.plans.rawtopic.reject_counts`).
    """
    records = append_to_files(enriched_messages(raw), topic_path, f"{checkpoint}/records",
                              available_now=available_now)
    rejects = append_to_files(raw_rejects(raw), quarantine_path, f"{checkpoint}/rejects",
                              available_now=available_now)
    return records, rejects
