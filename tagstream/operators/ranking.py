"""Ranked cuts: a global top-n and a top-k within each group.

The global cut is ``orderBy(...).limit(n)``, which Spark plans as
TakeOrderedAndProject: each task keeps its own n best rows and only those
reach the final merge.  Numbering the n survivors needs one tiny window.
The per-group cut is ``row_number() <= k``, which Spark turns into a
group-limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (which must break ties), with ``rank``."""
    cut = df.orderBy(*order).limit(n)
    ranked = cut.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *df.columns)


def top_k_per_group(df: DataFrame, k: int, group: list[str], order: list[Column]) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))
