"""Spreading rows evenly by a hash, however often ids or whole rows repeat.

The hash of a row depends on its values alone, so a task that runs again deals its
rows as before, whatever their order.  Rows that are equal in every column can't be
told apart; where there are many, they are counted and written out again with a
number each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import new_work_dir

#: Rows that may share a hash.
REPEATS = 16
#: Copies of one row that a task writes out at a time.
COPIES = 1000


def scattered(rows: DataFrame, *by: str, seed: int = 0, repeats: int = REPEATS) -> DataFrame:
    """Add ``key``, a hash of the columns ``by``, which at most ``repeats`` rows share.

    Rows beyond that get keys from all their columns and a number among their equals.
    Columns must be of types that Spark can group by.
    """
    spark, names = rows.sparkSession, rows.columns
    keyed = rows.withColumn("key", F.xxhash64(F.lit(seed), *by))
    path = new_work_dir(spark, "repeated-keys")
    keyed.groupBy("key").count().filter(F.col("count") > repeats).select("key").write.parquet(path)
    often = spark.read.parquet(path)  # from a file, so that Spark knows its size when it joins
    if often.isEmpty():
        return keyed
    equal = (keyed.join(often, "key", "left_semi").groupBy(*names).agg(F.count("*").alias("copies"))
             .withColumn("first", F.explode(F.expr(f"sequence(0, copies - 1, {COPIES})"))))
    number = F.explode(F.expr(f"sequence(first, least(first + {COPIES}, copies) - 1)"))
    spread = equal.repartition(F.xxhash64(*names, "first")).withColumn("number", number).select(
        *names, F.xxhash64(F.lit(seed), *names, "number").alias("key"))
    return keyed.join(often, "key", "left_anti").select(*names, "key").unionByName(spread)
