"""The SQL table of posts, keyed by ``id``.

The table is a Parquet dataset (a Spark SQL table can be declared over the
path).  Loads append only ids the table lacks; an upsert writes the merged
table once, as a new version at a new path, with each id's latest version.  Writes are skipped when there is
nothing new.  :func:`jdbc_append` sends the same rows to a database table
over JDBC when the posts table lives in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("sendTime", T.TimestampType()),
    T.StructField("sendTimePersian", T.StringType()),
    T.StructField("senderName", T.StringType()),
    T.StructField("senderUsername", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("hashtags", T.StringType()),
])
TABLE_COLUMNS = [f.name for f in TABLE_SCHEMA.fields]


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the posts table at a path under its declared schema."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def append_rows(rows: DataFrame, path: str) -> bool:
    """Append rows to the table; skip the write when there are none."""
    if rows.isEmpty():
        return False
    rows.select(*TABLE_COLUMNS).write.mode("append").parquet(path)
    return True


def write_table_version(merged: DataFrame, new_path: str) -> None:
    """Write the merged table in one write, as a new version at ``new_path``.

    Nothing is deleted: readers move to the new version, and the table's
    owner retires old ones.  The write fails if ``new_path`` exists.
    """
    merged.select(*TABLE_COLUMNS).write.mode("errorifexists").parquet(new_path)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> bool:
    """Append rows to a database table over JDBC; skip when there are none.

    The database's primary key stays the backstop against concurrent loaders.
    """
    if rows.isEmpty():
        return False
    rows.select(*TABLE_COLUMNS).write.jdbc(url, table, mode="append", properties=properties)
    return True


def keyed_id(df: DataFrame) -> DataFrame:
    """The distinct non-null ids of a table of posts."""
    return df.select("id").filter(F.col("id").isNotNull()).distinct()
