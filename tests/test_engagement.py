"""Histories of counters, gaps between polls and influence, on small made-up messages."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tagstream.plans.engagement import counted_messages, read_history, update_history
from tagstream.plans.feed import feed_gaps
from tagstream.plans.influence import scores, user_influence
from tagstream.session import new_work_dir

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
TOPIC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _topic(spark, messages):
    """Raw messages from ``id, hours since the start, payload``."""
    rows = [(b"", json.dumps({"id": id_, "content": "x", "senderUsername": payload.get("user"),
                              "raw-data": payload}).encode(), "raw", 0, i,
             START + dt.timedelta(hours=hours), 0) for i, (id_, hours, payload) in enumerate(messages)]
    return spark.createDataFrame(rows, TOPIC)


def _rows(history):
    return sorted(tuple(row) for row in history.withColumns({
        name: F.unix_timestamp(name) for name in ("valid_from", "valid_to")}).collect())


def test_history_in_runs_equals_one_run(spark):
    chance = random.Random(3)
    messages = sorted(((f"p{chance.randrange(6)}", chance.randrange(100), {"likeCount": chance.randrange(2)})
                       for _ in range(200)), key=lambda message: message[1])
    topic = _topic(spark, messages)
    whole, parts = new_work_dir(spark, "whole"), new_work_dir(spark, "parts")
    update_history(topic, whole)
    for hours in (0, 30, 30, 99):  # the third run finds nothing new
        update_history(topic.filter(F.col("timestamp") <= F.lit(START + dt.timedelta(hours=hours))), parts)
    assert _rows(read_history(spark, parts)) == _rows(read_history(spark, whole))
    counts = read_history(spark, parts).agg(F.sum("messages"), F.count_if(F.isnull("valid_to"))).first()
    assert tuple(counts) == (200, 6)


@pytest.mark.parametrize("value,likes", [
    (7, 7), ("7", 0), (-7, 0), (7.5, 0), (10 ** 17, 10 ** 17), (10 ** 18, 0), (10 ** 30, 0), (None, 0),
    (True, 0), ([7], 0)])
def test_only_whole_numbers_count(spark, value, likes):
    assert counted_messages(_topic(spark, [("a", 0, {"likeCount": value})])).first()["likes"] == likes


def test_gaps_between_polls(spark):
    def page(number, hours, *items):
        return number, START + dt.timedelta(hours=hours), 200, json.dumps({"items": [
            {"id": id_, "sendTime": f"2024-03-01T{hour:02}:00:00Z"} for id_, hour in items]})

    folder = new_work_dir(spark, "polls")
    pages = [page(1, 1, ("a", 0), ("b", 1)), page(2, 30, ("b", 1), ("c", 2)), page(3, 31),
             page(4, 60, ("d", 7), ("e", 6)), page(5, 61, ("a", 0)), page(6, 61, ("f", 5), ("f", 5))]
    spark.createDataFrame(pages, "page_id long, fetched_at timestamp, status int, body string").write.parquet(
        f"{folder}/feed_pages.parquet")
    gaps = feed_gaps(spark, folder).select(
        "page_id", "last_page_id", F.hour("gap_start"), F.hour("gap_end")).collect()
    assert sorted(map(tuple, gaps)) == [(4, 2, 2, 6), (6, 5, 7, 5)]


def _exact(users, quotes):
    """Scores by following readers for long, those of users who quote nobody dealt out to all."""
    given = {user: sum(n for (source, _), n in quotes.items() if source == user) for user in users}
    score = dict.fromkeys(users, 1 / len(users))
    for _ in range(300):
        idle = sum(score[user] for user in users if not given[user])
        new = dict.fromkeys(users, (0.15 + 0.85 * idle) / len(users))
        for (source, target), n in quotes.items():
            new[target] += 0.85 * score[source] * n / given[source]
        score = new
    return score


def test_scores_match_following_readers(spark):
    chance = random.Random(5)
    users = [f"u{i}" for i in range(30)]
    quotes = {("u1", "u2"): 3, ("u2", "u1"): 1}
    for _ in range(60):
        source, target = chance.sample(users[:20], 2)
        quotes[source, target] = chance.randrange(1, 5)
    table = spark.createDataFrame([(*pair, n) for pair, n in quotes.items()], "source string, target string, n long")
    names = spark.createDataFrame([(user,) for user in users], "senderUsername string")
    found = dict(map(tuple, scores(names, table).collect()))
    assert found == pytest.approx(_exact(users, quotes), rel=1e-4)
    assert dict(map(tuple, scores(names, table.limit(0)).collect())) == pytest.approx(dict.fromkeys(users, 1 / 30))


def test_influence_counts_quotes_between_users(spark):
    folder = new_work_dir(spark, "quotes")
    _topic(spark, [("1", 0, {"user": "a"}), ("2", 1, {"user": "b", "parentId": "1"}),
                   ("3", 2, {"user": "b", "parentId": "1"}), ("4", 3, {"user": "a", "parentId": "1"}),
                   ("5", 4, {"user": None, "parentId": "2"}), ("6", 5, {"user": "c", "parentId": "9"}),
                   ]).write.parquet(f"{folder}/raw_topic.parquet")
    rows = {row.senderUsername: row for row in user_influence(spark, folder).collect()}
    assert {name: (row.quotes, row.quoted_by) for name, row in rows.items()} == {
        "a": (2, 1), "b": (0, 0), "c": (0, 0)}
    assert sum(row.score for row in rows.values()) == pytest.approx(1)
    assert rows["a"].score > rows["b"].score == rows["c"].score
