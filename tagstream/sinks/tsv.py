"""The tab-separated archive dialect.

Post text holds newlines, tabs, quotes, backslashes and padding.  A lossless
round trip needs RFC-4180 quoting (a quote is escaped by doubling it, so a
backslash stays a plain character), no whitespace trimming on write, ``\\N``
for null (a text of that look gets one more backslash) so that ``""`` reads back as the empty string, and multi-line
parsing on read.  Files carry a header line.  Multi-line files cannot be
split by the reader, so writers keep files to bounded sizes
(``maxRecordsPerFile``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.sources.topics import POST_FIELDS

# Text marking a null field in archive files.
NULL_TEXT = "\\N"

WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "maxRecordsPerFile": "200000",
}

READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

ARCHIVE_COLUMNS = [*POST_FIELDS, "hashtags"]
ARCHIVE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ARCHIVE_COLUMNS])


# Of files whose quotes are escaped by a backslash, and whose nulls are empty fields
# without quotes; a character that no text has stands for those.
BACKSLASH_OPTIONS = {**READ_OPTIONS, "escape": "\\", "nullValue": "\0"}


def escape_null_text(rows: DataFrame) -> DataFrame:
    """Add a backslash to texts that would read back as null, or as one that was escaped."""
    return rows.select(*(
        F.when(F.col(c).rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), F.col(c)))
        .otherwise(F.col(c)).alias(c) for c in rows.columns))


def read_archive(spark: SparkSession, path: str, schema: T.StructType = ARCHIVE_SCHEMA,
                 backslash: bool = False) -> DataFrame:
    """Read archive files under a declared schema, every column as text.

    ``backslash`` reads files of the older dialect instead.

    Reading the folder (not a glob) lets a streaming sink's manifest hide
    files of uncommitted batches.
    """
    options = BACKSLASH_OPTIONS if backslash else READ_OPTIONS
    rows = spark.read.options(**options).schema(schema).csv(path)
    if backslash:
        return rows
    return rows.select(*(
        F.when(F.col(c).rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 2**31 - 1))
        .otherwise(F.col(c)).alias(c) for c in rows.columns))


def write_archive(df: DataFrame, path: str, mode: str = "append",
                  partition_by: list[str] | None = None) -> None:
    """Write rows as archive files (tab-separated, header, lossless quoting)."""
    writer = escape_null_text(df).write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def migrate_archive(spark: SparkSession, old_path: str, new_path: str) -> None:
    """Write the rows of archive files in the older dialect as an archive in the current form.

    The old files stay as they are.  Nothing is written if ``new_path`` exists, so
    a repeated run cannot add the rows twice.
    """
    write_archive(read_archive(spark, old_path, backslash=True), new_path, mode="errorifexists")
