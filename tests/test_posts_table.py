"""Reports over the materialized posts table equal reports over the topic."""

from __future__ import annotations

import tempfile

import pytest

from tagstream.plans import messages, trending
from tagstream.plans.posts import materialize_posts, read_posts, use_posts_table
from tagstream.sources.tables import read_table
from tagstream.sources.topics import enriched_posts


@pytest.fixture(scope="module")
def posts_path(spark, sf001):
    path = tempfile.mkdtemp(prefix="tagstream-posts-") + "/posts"
    materialize_posts(spark, sf001, path)
    return path


def test_table_holds_every_decodable_message(spark, sf001, posts_path):
    assert read_posts(spark, posts_path).count() == enriched_posts(
        read_table(spark, sf001, "enriched_topic")).count()


def test_reports_scan_the_table_not_the_topic(spark, sf001, posts_path):
    import contextlib
    import io

    use_posts_table(spark, sf001, posts_path)
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            trending.trending_hashtags(spark, sf001).explain()
    finally:
        use_posts_table(spark, sf001, None)
    plan = out.getvalue()
    assert posts_path in plan and "enriched_topic" not in plan
    assert "from_json" not in plan
