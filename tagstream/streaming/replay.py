"""Replaying a topic day by day, to see what a live view showed and when it changed.

The topic is written once, split by the Tehran day of arrival, into a folder that
streams don't look into.  Day after day is then moved in front of a running
stream, which takes it as one micro-batch.  A move is a single step on HDFS and
local disks, so no batch sees half a day.  Batches are numbered from 0 without
gaps, which tells a batch's day also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.times import tehran_wall_clock
from tagstream.session import new_work_dir, path_exists
from tagstream.sources.tables import ENRICHED_TOPIC, read_table
from tagstream.sources.topics import ENRICHED_POSTS_SQL, TOPIC_SCHEMA
from tagstream.streaming.jobs import trending_stream
from tagstream.streaming.runs import batches_to_folder, committed_batches

DAY = "arrival_day"
# A file is decoded by one task, so busy days are cut into several.
MESSAGES_PER_FILE = 10_000


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started inside keep their state in at most ``most`` partitions.

    Every partition writes files of its own in every batch, however small, and
    Spark merges small partitions in batch jobs only.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def replay_days(topic: DataFrame, view: Callable[[DataFrame], DataFrame], mode: str,
                work: str) -> DataFrame:
    """What ``view`` emits over the topic's stream after each arrival day: ``arrival_day`` and its rows.

    ``mode`` is the stream's output mode.  A replay that broke off goes on where
    it ended when it is started again over the same topic and ``work`` folder.
    """
    spark = topic.sparkSession
    dated = topic.withColumn(DAY, F.to_date(tehran_wall_clock(F.col("timestamp"))))
    if not path_exists(spark, f"{work}/_staged/_SUCCESS"):
        (dated.write.partitionBy(DAY).option("maxRecordsPerFile", MESSAGES_PER_FILE)
         .parquet(f"{work}/_staged"))
    days = [row[DAY] for row in dated.select(DAY).distinct().orderBy(DAY).collect()]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    landing = path(f"{work}/landing")
    files = landing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(landing)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(
        f"{work}/landing")
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        query = batches_to_folder(view(stream), f"{work}/batches", f"{work}/checkpoint", mode,
                                  available_now=False, more=lambda batch: {DAY: F.lit(days[batch])})
    try:
        query.processAllAvailable()
        for day in days:
            # Spark lists a folder with more than 32 folders by a job of its own, in every batch.
            landed = path(landing, f"{day:%Y/%m}/{day}")
            if files.exists(landed):
                continue
            files.mkdirs(landed.getParent())
            if not files.rename(path(f"{work}/_staged/{DAY}={day}"), landed):
                raise OSError(f"{day} could not be moved to {work}/landing")
            query.processAllAvailable()
    finally:
        query.stop()
    names = view(topic).columns
    batches = committed_batches(spark, f"{work}/batches").values()
    shown = spark.read.parquet(*batches) if batches else view(topic).withColumn(DAY, F.current_date())
    return shown.select(DAY, *names)


def trending_hashtags_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending view as it stood after each arrival day of a replay in arrival order."""
    return replay_days(read_table(spark, base_dir, ENRICHED_TOPIC), trending_stream, "complete",
                       new_work_dir(spark, "trending-replay"))


def trending_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending view as a table of changes: per arrival day its new rows and new counts."""
    return replay_days(read_table(spark, base_dir, ENRICHED_TOPIC), trending_stream, "update",
                       new_work_dir(spark, "trending-changes"))


def compact_changes(changes: DataFrame) -> DataFrame:
    """The latest count of every window and hashtag in a table of changes: the view as it stands."""
    return changes.groupBy("window_start", "window_end", "hashtag").agg(
        F.max_by("count", DAY).alias("count"))


# Both over DuckDB: counts of all messages up to each arrival day.
_SHOWN_SQL = ENRICHED_POSTS_SQL + """
, occ AS (
  SELECT ("timestamp"::TIMESTAMP + INTERVAL 210 MINUTE)::DATE AS arrival_day,
         epoch(event_time)::BIGINT // 1800 * 1800 AS slot, unnest(hashtags) AS hashtag
  FROM timed WHERE event_time IS NOT NULL
), daily AS (
  SELECT arrival_day, slot - back AS start, hashtag, count(*) AS n
  FROM occ, (VALUES (0), (1800)) AS b(back) GROUP BY ALL
), days AS (
  SELECT DISTINCT ("timestamp"::TIMESTAMP + INTERVAL 210 MINUTE)::DATE AS arrival_day
  FROM enriched_topic
), shown AS (
  SELECT days.arrival_day, to_timestamp(start)::TIMESTAMP + INTERVAL 210 MINUTE AS window_start,
         to_timestamp(start)::TIMESTAMP + INTERVAL 270 MINUTE AS window_end, hashtag,
         sum(n)::BIGINT AS count
  FROM days JOIN daily ON daily.arrival_day <= days.arrival_day
  GROUP BY ALL HAVING sum(n) > 2
)
"""

TRENDING_HASHTAGS_PER_BATCH_SQL = _SHOWN_SQL + "SELECT * FROM shown"

TRENDING_CHANGES_SQL = _SHOWN_SQL + """
SELECT * FROM shown
QUALIFY count IS DISTINCT FROM lag(count) OVER (PARTITION BY window_start, hashtag ORDER BY arrival_day)
"""
