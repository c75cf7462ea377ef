"""Decoding topic messages and feed items built by hand, malformed ones included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tagstream.plans.feed import canonical_records, checked_items
from tagstream.plans.rawtopic import committed_positions, resume_from_commits
from tagstream.sources.raw import decode_raw
from tagstream.sources.topics import TOPIC_SCHEMA, decode_enriched

T0 = dt.datetime(2024, 3, 1, 12, 0)


def topic_of(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        key = (keys[i] if keys else "k").encode() if (keys is None or keys[i]) else None
        rows.append((key, None if v is None else v.encode("utf-8"), "t", 0, i,
                     T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_enriched_decode_marks_malformed(spark):
    # Made up for the test: valid, truncated, non-object and heartbeat values.
    values = [
        json.dumps({"id": "1", "content": "#a", "hashtags": ["a"]}),
        json.dumps({"id": 12, "content": {"x": 1}, "hashtags": "notarr"}),
        '{"id": "9", "content": "trunc',
        "[1, 2]",
        "null",
        json.dumps({"heartbeat": 1, "source": "monitor"}),
        None,
    ]
    topic = topic_of(spark, values).union(spark.createDataFrame(
        [(b"k", b'{"id": "\xff"}', "t", 0, 99, T0, 0)], TOPIC_SCHEMA))
    got = decode_enriched(topic).orderBy("offset").collect()
    assert [r.malformed for r in got] == [False, False, True, True, True, False, True, True]
    assert (got[0].id, got[0].hashtags) == ("1", ["a"])
    assert (got[1].id, got[1].content, got[1].hashtags) == ("12", '{"x":1}', None)
    assert got[5].id is None and got[5].hashtags is None


def test_raw_reject_reasons(spark):
    # Made up for the test: one good message, then one per reject reason.
    values = [
        json.dumps({"id": "1", "content": "x", "raw-data": {"id": "1"}}),
        "not json",
        json.dumps({"id": "2", "content": "x"}),
        json.dumps({"id": "3", "content": None, "raw-data": None}),
        json.dumps({"id": 4, "content": "x", "raw-data": {}}),
        json.dumps({"content": "x", "raw-data": {}}),
        json.dumps({"id": "6", "raw-data": {}}),
    ]
    topic = topic_of(spark, values).union(spark.createDataFrame(
        [(b"k", b'{"id": "\xff", "content": "x", "raw-data": {}}', "t", 0, 99, T0, 0)],
        TOPIC_SCHEMA))
    got = [r.reason for r in decode_raw(topic).orderBy("offset").collect()]
    assert got == [None, "invalid_json", "no_raw_data", "bad_content", "bad_id", "bad_id",
                   "bad_content", "invalid_json"]


def pages_of(spark, bodies):
    rows = [(i, T0 + dt.timedelta(minutes=i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, fetched_at timestamp, status int, body string")


def _item(**kw):
    base = {"id": "1", "content": "c", "sendTime": "2024-03-01T00:00:00Z",
            "sendTimePersian": "1402/12/11 03:30", "senderName": "n", "senderUsername": "u",
            "type": "twit"}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def test_feed_items_cleansed_with_reasons(spark):
    # Made up for the test: feed items with each kind of defect, and broken pages.
    items = [
        _item(),
        _item(content=" "),
        _item(content=""),
        _item(content=None),
        _item(content=...),
        _item(senderName=...),
        _item(id=7),
        "a string item",
        _item(image="http://img"),
        _item(image=""),
        _item(image=None),
    ]
    pages = pages_of(spark, [(200, json.dumps({"items": items})), (500, "<html>"),
                             (200, None), (200, '{"items": [1'), (200, '{"items": "x"}')])
    reasons = {r.item_index: r.reason for r in checked_items(pages).collect()}
    assert reasons == {0: None, 1: None, 2: "empty_content", 3: "empty_content",
                       4: "empty_content", 5: "missing_field", 6: "bad_id", 7: "not_object",
                       8: None, 9: None, 10: None}
    records = {r.item_index: r for r in canonical_records(pages).collect()}
    assert records[1].content == " "
    assert "image" not in json.loads(records[8].raw_data)
    assert json.loads(records[9].raw_data)["image"] == ""
    assert json.loads(records[10].raw_data)["image"] is None


def test_resume_from_latest_commit(spark):
    raw = topic_of(spark, ["{}"] * 6)
    offsets = spark.createDataFrame([
        ("g", "t", 0, 4, T0, None),
        ("g", "t", 0, 2, T0 + dt.timedelta(hours=1), None),
        ("g", "t", 0, 5, T0 + dt.timedelta(hours=1), None),
        ("other", "t", 0, 1, T0 + dt.timedelta(hours=2), None),
    ], "group_id string, topic string, partition int, committed_offset long, "
       "commit_time timestamp, metadata string")
    positions = committed_positions(offsets).filter(F.col("group_id") == "g").first()
    assert (positions.position, positions.commits) == (5, 3)
    resumed = resume_from_commits(raw, offsets, "g")
    assert sorted(r.offset for r in resumed.collect()) == [5]
    assert resume_from_commits(raw, offsets, "nobody").count() == 6


def test_next_commits_point_past_the_last_offset_read(spark):
    from tagstream.plans.rawtopic import next_commits

    processed = topic_of(spark, ["{}"] * 4).union(
        spark.createDataFrame([(None, b"{}", "t", 1, 7, T0, 0)], TOPIC_SCHEMA))
    commits = {(r.group_id, r.topic, r.partition): r.committed_offset
               for r in next_commits(processed, "g").collect()}
    assert commits == {("g", "t", 0): 4, ("g", "t", 1): 8}
