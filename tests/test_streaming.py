"""Streaming runs: stream equals batch, late rows under a watermark, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F
from tagstream.sources.tables import read_table
from tagstream.sources.topics import TOPIC_SCHEMA


def _work():
    return tempfile.mkdtemp(prefix="tagstream-stream-")


def _land(spark, landing, i, event_time):
    value = json.dumps({"id": str(i), "content": "#a", "sendTime": event_time, "hashtags": ["a"]})
    row = (str(i).encode(), value.encode(), "t", 0, i, dt.datetime(2024, 3, 1, 0, 0, i), 0)
    spark.createDataFrame([row], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    # The stream takes files in modification-time order; keep them a clear second apart.
    time.sleep(1.1)


def test_arrival_delay_quantiles_match_exact_ones(spark, sf001):
    from tagstream.plans import messages

    exact = messages._delays(spark, sf001).groupBy("event_day").agg(
        F.sort_array(F.collect_list(F.col("delay_us") / 1e6)).alias("delays"))
    delays = {row.event_day: row.delays for row in exact.collect()}
    found = messages.approx_arrival_delay_quantiles(spark, sf001).collect()
    assert {row.event_day for row in found} == set(delays)
    for row in found:
        own = delays[row.event_day]
        assert row.messages == len(own)
        for share, value in ((0.5, row.p50_delay_s), (0.95, row.p95_delay_s)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below - 1 <= share * len(own) <= upto + 1
