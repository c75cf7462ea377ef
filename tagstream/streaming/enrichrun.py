"""Scheduled runs of the enrich job, each going on from where the last one ended.

A run reads the raw messages from the group's committed positions up to those
landed when it began.  It publishes the enriched records, puts rejected messages
in quarantine, and only then appends the new positions to the commit log.  All
that a run writes lies in folders of its own, whose name its commit carries.
Readers take the folders that a commit names.  So a run that breaks off at any
point leaves nothing that anyone sees, and the next run does its work again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.plans.rawtopic import committed_positions, resume_from_commits
from tagstream.session import ensure_checkpoint_dir, new_work_dir, path_exists
from tagstream.sources.raw import RAW_MESSAGES_SQL
from tagstream.sources.tables import CONSUMER_OFFSETS, RAW_TOPIC, read_table
from tagstream.streaming.publish import enriched_messages, raw_rejects

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time", "metadata"]


def read_commits(spark: SparkSession, log_path: str, earlier: DataFrame) -> DataFrame:
    """The commits of the log, which may not exist yet, and those from ``earlier``."""
    earlier = earlier.select(*COMMIT_COLUMNS)
    if not path_exists(spark, log_path):
        return earlier
    return earlier.union(spark.read.schema(earlier.schema).parquet(log_path))


def read_runs(spark: SparkSession, folder: str, log_path: str) -> DataFrame | None:
    """What committed runs wrote below ``folder``, the topic's or the quarantine; null before the
    first run."""
    if not path_exists(spark, log_path):
        return None
    runs = [row.metadata for row in spark.read.parquet(log_path).select("metadata").distinct().collect()]
    return spark.read.parquet(*(f"{folder}/{run}" for run in sorted(runs)))


def run_enrichment(raw: DataFrame, earlier: DataFrame, group: str, topic_path: str,
                   quarantine_path: str, log_path: str) -> DataFrame:
    """Enrich what is new for ``group``; returns a row per topic and partition read.

    ``earlier`` has commits from before the log began.  Without new messages
    nothing is written and the result is empty.  Runs of one group must not
    overlap.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    commits = read_commits(spark, log_path, earlier)
    positions = committed_positions(commits.filter(F.col("group_id") == group)).select(
        "topic", "partition", F.col("position").alias("from_offset"))
    # The ends are fixed first: what lands meanwhile is left to the next run.
    ranges = (resume_from_commits(raw, commits, group).groupBy("topic", "partition")
              .agg((F.max("offset") + 1).alias("next_offset"), F.count("*").alias("messages"))
              .join(positions, ["topic", "partition"], "left")
              .withColumn("from_offset", F.coalesce("from_offset", F.lit(0).cast("long")))
              .checkpoint())
    run = f"run-{uuid.uuid4().hex}"
    rejected = None
    if not ranges.isEmpty():
        bounds = ranges.select("topic", "partition", "from_offset", "next_offset")
        fresh = raw.join(F.broadcast(bounds), ["topic", "partition"]).filter(
            (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("next_offset")))
        enriched_messages(fresh).write.parquet(f"{topic_path}/{run}")
        raw_rejects(fresh, ("topic",)).write.parquet(f"{quarantine_path}/{run}")
        rejected = spark.read.parquet(f"{quarantine_path}/{run}").groupBy("topic", "partition").agg(
            F.count("*").alias("rejected")).checkpoint()
        ranges.select(F.lit(group).alias("group_id"), "topic", "partition",
                      F.col("next_offset").alias("committed_offset"),
                      F.current_timestamp().alias("commit_time"), F.lit(run).alias("metadata")
                      ).coalesce(1).write.mode("append").parquet(log_path)
    counts = (ranges.join(rejected, ["topic", "partition"], "left") if rejected is not None
              else ranges.withColumn("rejected", F.lit(0)))
    bad = F.coalesce("rejected", F.lit(0)).cast("long")
    return counts.select("topic", "partition", "from_offset", "next_offset",
                         (F.col("messages") - bad).alias("published"), bad.alias("rejected"))


def enrich_next_run(spark: SparkSession, base_dir: str, group: str = "tag-enricher-replay") -> DataFrame:
    """One run over the landed raw topic, into a new topic, quarantine and log: its record."""
    work = new_work_dir(spark, "enrich-run")
    return run_enrichment(read_table(spark, base_dir, RAW_TOPIC),
                          read_table(spark, base_dir, CONSUMER_OFFSETS), group,
                          f"{work}/topic", f"{work}/quarantine", f"{work}/commits")


# The same record over DuckDB.
ENRICH_NEXT_RUN_SQL = RAW_MESSAGES_SQL.replace(
    'SELECT "partition"', 'SELECT topic, "partition"', 1) + """
, positions AS (
  SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM consumer_offsets WHERE group_id = 'tag-enricher-replay' GROUP BY ALL
)
SELECT topic, "partition", coalesce(any_value(position), 0) AS from_offset,
       max("offset") + 1 AS next_offset, count(*) FILTER (WHERE reason IS NULL) AS published,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM checked LEFT JOIN positions USING (topic, "partition")
WHERE position IS NULL OR "offset" >= position GROUP BY topic, "partition"
"""
