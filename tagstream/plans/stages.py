"""Following posts through all stages, from the feed to the posts table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.plans.feed import FEED_INGEST_SQL, feed_ingest
from tagstream.sources.raw import RAW_MESSAGES_SQL, good_raw_records
from tagstream.sources.tables import ARCHIVED_POSTS, ENRICHED_TOPIC, RAW_TOPIC, STORED_POSTS, read_table
from tagstream.sources.topics import ENRICHED_POSTS_SQL, enriched_posts


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Per ``id`` the records of each stage, and ``lost_at``, the first that lacks an id of an
    earlier one.

    The stages' ids are put under each other and counted in one aggregation, so
    adding a stage adds no shuffle.  Records without id count nowhere.
    """
    ids = reduce(DataFrame.union, (table.select("id", F.lit(name).alias("stage"))
                                   for name, table in stages.items()))
    counts = ids.filter(F.col("id").isNotNull()).groupBy("id").agg(
        *(F.count_if(F.col("stage") == name).alias(name) for name in stages))
    names = list(stages)
    lost = F.coalesce(*(
        F.when((F.col(name) == 0) & (F.greatest(F.lit(0), *names[:i]) > 0), F.lit(name))
        for i, name in enumerate(names) if i))
    return counts.withColumn("lost_at", lost)


def post_stage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post's records in the feed, both topics, the archive and the table, and where it got lost."""
    return stage_counts({
        "feed": feed_ingest(spark, base_dir),
        "raw": good_raw_records(read_table(spark, base_dir, RAW_TOPIC), ("id",)),
        "enriched": enriched_posts(read_table(spark, base_dir, ENRICHED_TOPIC), ("id",)),
        "archived": read_table(spark, base_dir, ARCHIVED_POSTS),
        "stored": read_table(spark, base_dir, STORED_POSTS)})


# The same over DuckDB, joining the stages one by one.
POST_STAGE_AUDIT_SQL = f"""
WITH feed AS (SELECT id, count(*) AS n FROM ({FEED_INGEST_SQL}) GROUP BY id),
raw AS (SELECT json_extract_string(j, '$.id') AS id, count(*) AS n
        FROM ({RAW_MESSAGES_SQL} SELECT * FROM checked) WHERE reason IS NULL GROUP BY 1),
enriched AS (SELECT id, count(*) AS n FROM ({ENRICHED_POSTS_SQL} SELECT * FROM posts) GROUP BY id),
archived AS (SELECT id, count(*) AS n FROM archived_posts GROUP BY id),
stored AS (SELECT id, count(*) AS n FROM stored_posts GROUP BY id),
wide AS (
  SELECT id, coalesce(feed.n, 0) AS feed, coalesce(raw.n, 0) AS raw, coalesce(enriched.n, 0) AS enriched,
         coalesce(archived.n, 0) AS archived, coalesce(stored.n, 0) AS stored
  FROM feed FULL JOIN raw USING (id) FULL JOIN enriched USING (id) FULL JOIN archived USING (id)
       FULL JOIN stored USING (id)
  WHERE id IS NOT NULL
)
SELECT *, CASE WHEN feed > 0 AND raw = 0 THEN 'raw' WHEN feed + raw > 0 AND enriched = 0 THEN 'enriched'
               WHEN feed + raw + enriched > 0 AND archived = 0 THEN 'archived'
               WHEN feed + raw + enriched + archived > 0 AND stored = 0 THEN 'stored' END AS lost_at
FROM wide
"""
