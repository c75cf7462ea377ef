"""Aggregates over everything that comes before a row in a long order.

A window over a whole order would bring all rows of a key into one task.  Here
rows are taken in blocks, such as days.  A window inside each block sees the
earlier rows of that block, and a second one sees one row per earlier block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _blocks_before(rows: DataFrame, keys: Sequence[str], block: str, value: str,
                   fold: Callable[[str], Column]) -> DataFrame:
    """``_before``: what ``fold`` makes of ``value`` over the key's earlier blocks."""
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*keys, block).agg(fold(value).alias("_total")).select(
        *keys, block, fold("_total").over(earlier).alias("_before"))


def _inside(keys: Sequence[str], block: str, order: Sequence[str]):
    return Window.partitionBy(*keys, block).orderBy(*order)


def greatest_before(rows: DataFrame, value: str, name: str, order: Sequence[str], block: str,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the greatest ``value`` of the key's earlier rows; null if there is none.

    ``block`` must not fall along ``order``.  Neither it nor ``keys`` may be null.
    """
    carried = _blocks_before(rows, keys, block, value, F.max)
    own = F.max(value).over(_inside(keys, block, order).rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_own", own).join(carried, [*keys, block])
            .withColumn(name, F.greatest("_own", "_before")).drop("_own", "_before"))


def sum_up_to(rows: DataFrame, value: str, name: str, order: Sequence[str], block: str,
              keys: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the key's earlier rows and the row itself."""
    carried = _blocks_before(rows, keys, block, value, F.sum)
    own = F.sum(value).over(_inside(keys, block, order).rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_own", own).join(carried, [*keys, block])
            .withColumn(name, F.col("_own") + F.coalesce("_before", F.lit(0))).drop("_own", "_before"))
