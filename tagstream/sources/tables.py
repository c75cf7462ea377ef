"""Reading the landed Parquet tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.  Every call looks at the files anew, so
files that landed since are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENRICHED_TOPIC = "enriched_topic"
RAW_TOPIC = "raw_topic"
CONSUMER_OFFSETS = "consumer_offsets"
ARCHIVED_POSTS = "archived_posts"
STORED_POSTS = "stored_posts"
FEED_PAGES = "feed_pages"


def table_path(base_dir: str, name: str) -> str:
    """The path of a landed table under its folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table."""
    return spark.read.parquet(table_path(base_dir, name))
