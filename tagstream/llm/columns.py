"""Carrying a caller's columns through a plan without clashes of names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Carried:
    """The rows of ``docs`` with columns named ``c0``, ``c1`` and so on.

    Working columns may then have any other name.  ``carried["text"]`` is a
    column by the caller's name, and ``columns()`` gives all of them back
    under their own names.
    """

    def __init__(self, docs: DataFrame):
        self.names = docs.columns
        self.rows = docs.toDF(*(f"c{i}" for i in range(len(self.names))))

    def __getitem__(self, name: str) -> Column:
        return F.col(f"c{self.names.index(name)}")

    def columns(self) -> list[Column]:
        return [F.col(f"c{i}").alias(name) for i, name in enumerate(self.names)]


def passing(docs: DataFrame, marked: DataFrame, passes: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``docs`` whose mark passes; ``marked`` is ``docs`` with the mark as last column."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    chosen = marked.toDF(*names, "mark").filter(passes(F.col("mark")))
    return chosen.select(*names).toDF(*docs.columns)
