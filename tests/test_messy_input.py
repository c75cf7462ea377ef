"""Input that the landed test tables happen not to hold.  All rows are made up for the tests."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagstream.plans import  messages, trending
from tagstream.sinks.tsv import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, read_archive, write_archive
from tagstream.sources.feed import item_text, page_items
from tagstream.sources.raw import decode_raw
from tagstream.sources.topics import TOPIC_SCHEMA, decode_enriched


def topic(spark, values: list[str]):
    rows = [(b"k", value.encode(), "t", 0, i, None, 0) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_files_that_land_later_are_read(spark, odd_dir, tmp_path):
    folder = tmp_path / "enriched_topic.parquet"
    folder.mkdir()
    shutil.copyfile(f"{odd_dir}/enriched_topic.parquet", folder / "one.parquet")
    before = messages.enriched_decode(spark, str(tmp_path)).count()
    pq.write_table(pa.table(pq.read_table(folder / "one.parquet")), folder / "two.parquet")
    assert messages.enriched_decode(spark, str(tmp_path)).count() == 2 * before > 0


def test_an_item_that_repeats_a_key_keeps_its_page(spark):
    body = '{"items": [{"id": "1", "id": "2"}, {"id": "3"}, 4]}'
    pages = spark.createDataFrame([(1, None, 200, body)],
                                  "page_id long, fetched_at timestamp, status int, body string")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")  # as in a caller's own session
    found = page_items(pages).orderBy("item_index").select(item_text(F.col("item"), "id"))
    assert [row[0] for row in found.collect()] == ["2", "3", None]


def test_only_one_strict_object_is_a_post(spark):
    good = ['{"id": "1", "content": "a", "raw-data": {}}', ' {"id": "1", "id": "2"} ', "{}"]
    bad = ['{"id": "1"} trailing', '{"id": "2"}{"id": "3"}', '{"id": "2"}, {"id": "3"}', "[1]",
           "{'id': '5'}", '{"id": "a\nb"}', '{"id": NaN}', "null", "", "7", '{"id": "1"', "{}]",
           "{}],[{}", '{}, "mark": 1}, {"a": {}']
    decoded = decode_enriched(topic(spark, good + bad)).orderBy("offset").collect()
    assert [row.malformed for row in decoded] == [False] * len(good) + [True] * len(bad)
    reasons = decode_raw(topic(spark, good + bad)).orderBy("offset").collect()
    assert [row.reason for row in reasons] == (
        [None, "no_raw_data", "no_raw_data"] + ["invalid_json"] * len(bad))


def test_archive_keeps_texts_that_look_like_null(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", "N", "", None, "a\\N", "\\N\n"]
    rows = spark.createDataFrame([(str(i), text, *[None] * 6) for i, text in enumerate(texts)],
                                 ARCHIVE_SCHEMA)
    write_archive(rows, f"{tmp_path}/archive")
    back = {row.id: row.content for row in read_archive(spark, f"{tmp_path}/archive").collect()}
    assert [back[str(i)] for i in range(len(texts))] == texts


def test_archives_of_the_backslash_dialect(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "\t".join(ARCHIVE_COLUMNS) + '\n1\t"He said \\"no\\"\n and left"\t\t\tA\ta\ttwit\t""\n')
    row = read_archive(spark, str(tmp_path), backslash=True).collect()
    assert [tuple(one) for one in row] == [
        ("1", 'He said "no"\n and left', None, None, "A", "a", "twit", "")]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_late_messages_match_a_replay(spark, data_root, table):
    folder = f"{data_root}/{table}"
    posts = trending.timed_report_posts(spark, folder).select(
        "timestamp", "partition", "offset", F.unix_seconds("event_time").alias("at"),
        F.col("event_time").cast("timestamp").alias("event_time")).collect()
    hours, newest = defaultdict(lambda: [0, 0, 0]), None
    for post in sorted(posts, key=lambda row: (row.timestamp, row.partition, row.offset)):
        if post.at is None:
            continue
        mark = None if newest is None else newest - 600
        own = hours[(post.at + 12600) // 3600]
        own[0] += 1
        own[1] += mark is not None and post.at // 1800 * 1800 + 3600 <= mark
        own[2] += mark is not None and post.at <= mark
        newest = post.at if newest is None else max(newest, post.at)
    found = trending.late_messages_by_hour(spark, folder).collect()
    epoch = min(found).hour_start - timedelta(hours=min(hours))
    assert {(row.hour_start - epoch) // timedelta(hours=1): [*row[1:]] for row in found} == hours
    assert epoch.isoformat() == "1970-01-01T00:00:00"
