"""Runs that go on where the last one ended: the enrich job, and the view replayed by day."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tagstream.plans.trending import TRENDING_HASHTAGS_APPEND_SQL, trending_from_topic
from tagstream.sources.tables import read_table
from tagstream.sources.topics import TOPIC_SCHEMA
from tagstream.streaming import enrichrun, replay
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_run_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(enrichrun.enrich_next_run(spark, base), base, enrichrun.ENRICH_NEXT_RUN_SQL)


def test_enrich_runs_publish_every_message_once(spark, sf001, tmp_path):
    raw, earlier = (read_table(spark, sf001, name) for name in ("raw_topic", "consumer_offsets"))
    topic, bad, log = (f"{tmp_path}/{name}" for name in ("topic", "quarantine", "log"))
    assert enrichrun.read_runs(spark, topic, log) is None

    def run(messages):
        return enrichrun.run_enrichment(messages, earlier, "a new group", topic, bad, log).collect()

    def halves_read() -> int:
        return (enrichrun.read_runs(spark, topic, log).count()
                + enrichrun.read_runs(spark, bad, log).count())

    # Made up: what a run that broke off before its commit would leave behind.
    spark.createDataFrame([(b"lost", b"{}")], "key binary, value binary").write.parquet(f"{topic}/run-x")
    early = raw.filter("offset < 1000")
    first = run(early)
    assert [(row.from_offset, row.next_offset) for row in first] == [(0, 1000)]
    assert halves_read() == early.count() == sum(row.published + row.rejected for row in first)
    assert run(early) == [] and halves_read() == early.count()
    second = run(raw)
    assert [row.from_offset for row in second] == [1000] and halves_read() == raw.count()
    published = enrichrun.read_runs(spark, topic, log)
    good = raw.filter("offset is not null")
    assert spark_rows(published.select(F.col("key").cast("string"))) == spark_rows(
        enrichrun.enriched_messages(good).select(F.col("key").cast("string")))


@pytest.fixture(scope="module")
def some_days(spark, odd_dir, tmp_path_factory) -> str:
    """A landing folder with the first days of the enriched topic, and a few late messages."""
    base = str(tmp_path_factory.mktemp("days"))
    topic = read_table(spark, odd_dir, "enriched_topic")
    first = topic.agg(F.min("timestamp")).first()[0]
    since = F.unix_timestamp("timestamp") - int(first.timestamp())
    busy = topic.filter((since < 4 * 86400) | (F.col("offset") % 97 == 0) & (since < 7 * 86400))
    busy.coalesce(1).write.parquet(f"{base}/enriched_topic.parquet")
    return base


@pytest.mark.parametrize("job,sql", [
    (replay.trending_hashtags_per_batch, replay.TRENDING_HASHTAGS_PER_BATCH_SQL),
    (replay.trending_changes, replay.TRENDING_CHANGES_SQL)], ids=["whole", "changes"])
def test_replay_matches_sql(spark, some_days, job, sql):
    shown = job(spark, some_days)
    assert shown.select("arrival_day").distinct().count() > 2
    assert_same(shown, some_days, sql)


def test_changes_are_kept_once_over_a_restart(spark, some_days, tmp_path, monkeypatch):
    topic = read_table(spark, some_days, "enriched_topic")
    start = replay.batches_to_folder

    class Breaks:
        """A query that fails after two days."""

        def __init__(self, *args, **more):
            self.query, self.calls = start(*args, **more), 0
            self.stop = self.query.stop

        def processAllAvailable(self):  # the name that Spark gives it
            self.calls += 1
            if self.calls == 4:
                raise RuntimeError("stopped for the test")
            self.query.processAllAvailable()

    monkeypatch.setattr(replay, "batches_to_folder", Breaks)
    with pytest.raises(RuntimeError):
        replay.replay_days(topic, trending_from_topic, "update", str(tmp_path))
    monkeypatch.undo()
    changes = replay.replay_days(topic, trending_from_topic, "update", str(tmp_path))
    once = changes.groupBy("arrival_day", "window_start", "hashtag").count().filter("count > 1")
    assert once.isEmpty()
    assert spark_rows(replay.compact_changes(changes)) == spark_rows(trending_from_topic(topic))


@pytest.fixture
def two_days(spark):
    """Made-up messages: three posts with one hashtag on each of two days."""
    value = b'{"id": "1", "sendTime": "2024-03-01T10:00:00Z", "hashtags": ["gold"]}'
    return spark.createDataFrame(
        [(b"1", value, "enriched", 0, i, datetime(2024, 3, 1 + i // 3, 12, tzinfo=UTC), 0) for i in range(6)],
        TOPIC_SCHEMA).coalesce(1)


def test_replay_keeps_its_state_in_as_many_partitions_as_cores(spark, two_days, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    usual, many = spark.conf.get(setting), str(4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, many)
    try:
        shown = replay.replay_days(two_days, trending_from_topic, "update", str(tmp_path))
        assert spark.conf.get(setting) == many
    finally:
        spark.conf.set(setting, usual)
    kept = [part for part in (tmp_path / "checkpoint/state/0").iterdir() if part.name.isdigit()]
    assert 0 < len(kept) <= spark.sparkContext.defaultParallelism
    counts = shown.groupBy("arrival_day").agg(F.max("count"), F.count("*")).orderBy("arrival_day").collect()
    assert [tuple(row)[1:] for row in counts] == [(3, 2), (6, 2)]


def test_replay_lands_days_by_month_and_cuts_busy_ones(two_days, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "MESSAGES_PER_FILE", 2)
    shown = replay.replay_days(two_days, trending_from_topic, "complete", str(tmp_path))
    landed = sorted(str(file.parent.relative_to(tmp_path)) for file in tmp_path.glob("landing/**/*.parquet"))
    assert landed == ["landing/2024/03/2024-03-01"] * 2 + ["landing/2024/03/2024-03-02"] * 2
    assert sorted(row["count"] for row in shown.collect()) == [3, 3, 6, 6]
