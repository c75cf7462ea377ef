"""Arrival-order watermarks, computed as a distributed prefix scan.

A streaming query that sees one message per micro-batch sets its watermark
before a message to the greatest event time among earlier messages minus
the delay, and drops a message whose event time is at or before that.  To
reproduce this exactly over a whole table:

1. range-partition the messages by arrival key (timestamp, partition,
   offset); the key is unique, so ranges stay balanced even when one burst
   holds a large share of all messages;
2. per range, a running maximum of event time over the sorted rows
   (vectorised in pandas, one pass, constant state);
3. the maximum of all earlier ranges comes from a table with one row per
   range, small by construction, joined by broadcast.

The ranged data is checkpointed to the shared folder so both passes see the
same ranges and the lineage is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.session import ensure_checkpoint_dir

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def _running_max_exclusive(time_col: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for pdf in batches:
            micros = pdf[time_col].astype("float64")
            running = micros.cummax().ffill()
            before = running.shift(1)
            if carried is not None:
                before = before.fillna(carried).clip(lower=carried)
            if len(running):
                last = running.iloc[-1]
                if pd.notna(last):
                    carried = last if carried is None else max(carried, last)
            pdf["_prior_max"] = before
            yield pdf
    return scan


def arrival_watermarks(messages: DataFrame, time_col: str, delay_seconds: int,
                       num_ranges: int | None = None) -> DataFrame:
    """Add ``watermark``: max event time of earlier messages minus the delay.

    ``messages`` needs the arrival-order columns and ``time_col`` (nullable
    TIMESTAMP).  ``watermark`` is null before the first event time.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = messages.withColumn("_t_us", F.unix_micros(F.col(time_col)))
    ranged = (keyed.repartitionByRange(n, *ARRIVAL_ORDER)
              .sortWithinPartitions(*ARRIVAL_ORDER)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    schema = T.StructType(ranged.schema.fields + [T.StructField("_prior_max", T.DoubleType())])
    scanned = ranged.mapInPandas(_running_max_exclusive("_t_us"), schema)
    per_range = ranged.groupBy("_range").agg(F.max("_t_us").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_range", F.max("_range_max").over(earlier).alias("_before_range"))
    joined = scanned.join(F.broadcast(prefix), "_range", "left")
    prior = F.greatest(F.col("_prior_max").cast("long"), F.col("_before_range"))
    return (joined
            .withColumn("watermark", F.timestamp_micros(prior - F.lit(delay_seconds * 1_000_000)))
            .drop("_t_us", "_range", "_prior_max", "_before_range"))
