"""Trending counts as a stream that judges every message's lateness by itself.

Spark's own watermark moves once per micro-batch, so which late rows count
depends on how the stream was cut into batches.  Here a message is late if its
event time is at or before the newest event time of all earlier messages, less
the delay.  Each batch is scanned in arrival order for that, starting from the
newest event time of the batches before it.

What the next batch needs, open windows and the newest event time, is written as a
table per batch.  A batch that is run again after a failure starts from the same
table, and readers take one result of each batch.  Batches must come in arrival
order, as a topic's offsets do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream.operators.watermark import arrival_watermarks
from tagstream.operators.windows import above_threshold, tag_occurrences, tehran_bounds, window_counts
from tagstream.plans.trending import TREND_THRESHOLD, WATERMARK_DELAY_SECONDS, timed_posts
from tagstream.session import new_work_dir, path_exists
from tagstream.sources.tables import ENRICHED_TOPIC, table_path
from tagstream.streaming.runs import committed_batches, run_to_end
from tagstream.streaming.sources import topic_stream


def _state_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Open windows, and a row without a window that has the newest event time."""
    if not path_exists(spark, folder):
        return None
    earlier = {n: path for n, path in committed_batches(spark, folder).items() if n < batch_id}
    return spark.read.parquet(earlier[max(earlier)]) if earlier else None


def count_batch(batch: DataFrame, before: DataFrame | None, delay_seconds: int
                ) -> tuple[DataFrame, DataFrame]:
    """The windows that a batch closes, with their counts, and the state after it."""
    posts = timed_posts(batch).select("timestamp", "partition", "offset", "event_time", "hashtags")
    marked = arrival_watermarks(posts, "event_time", delay_seconds)

    def newest(rows: DataFrame, column: str) -> int | None:
        return rows.agg(F.max(F.unix_micros(column))).first()[0]

    def less_delay(micros: int | None) -> Column:
        return F.timestamp_micros(F.lit(micros).cast("long") - delay_seconds * 1_000_000)

    known = newest(before, "newest") if before is not None else None
    seen = max((x for x in (known, newest(marked, "event_time")) if x is not None), default=None)
    mark = F.greatest("watermark", less_delay(known))
    counts = window_counts(tag_occurrences(marked.filter(mark.isNull() | (F.col("event_time") > mark))))
    if before is not None:
        counts = (counts.union(before.filter("window IS NOT NULL").select(*counts.columns))
                  .groupBy("window", "hashtag").agg(F.sum("count").alias("count")))
    counts = counts.checkpoint()
    closed = F.coalesce(F.col("window.end") <= less_delay(seen), F.lit(False))
    last = batch.sparkSession.range(1).select(F.timestamp_micros(F.lit(seen).cast("long")).alias("newest"))
    return counts.filter(closed), counts.filter(~closed).unionByName(last, allowMissingColumns=True)


def start_trending_exact(topic: DataFrame, folder: str, checkpoint: str,
                         delay_seconds: int = WATERMARK_DELAY_SECONDS,
                         available_now: bool = True) -> StreamingQuery:
    """Emit every window once, when closed, into ``folder``; see :func:`read_closed_windows`."""
    def step(batch: DataFrame, batch_id: int) -> None:
        before = _state_before(batch.sparkSession, f"{folder}/state", batch_id)
        closed, state = count_batch(batch, before, delay_seconds)
        attempt = f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        tehran_bounds(above_threshold(closed, TREND_THRESHOLD)).write.parquet(
            f"{folder}/closed/{attempt}")
        state.write.parquet(f"{folder}/state/{attempt}")

    writer = topic.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All windows closed so far with counts above the threshold, each once."""
    return spark.read.parquet(*committed_batches(spark, f"{folder}/closed").values())


def trending_hashtags_append_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trending counts of the topic read as a stream, without late messages and open windows."""
    work = new_work_dir(spark, "trending-exact")
    topic = topic_stream(spark, table_path(base_dir, ENRICHED_TOPIC))
    run_to_end(start_trending_exact(topic, f"{work}/result", f"{work}/checkpoint"))
    return read_closed_windows(spark, f"{work}/result")
