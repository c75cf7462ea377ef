"""Connected components of a graph held as DataFrames.

Star contraction: two steps take turns until nothing changes.  The large
step links every larger neighbour of a node to the smallest node it sees; the
small step does so for the smaller ones.  Both keep components as they are,
and the edges become one star per component around its smallest node.  The
number of rounds grows with the logarithm of the component sizes, and edges
never outgrow the input.

A node with very many edges is reduced before each shuffle of the minima.
Joins look one row up per node, so adaptive execution can split the rows of
a crowded node over tasks.  Each round is checkpointed to the shared folder:
a lost executor costs one round, not all of them.  There is no round cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import ensure_checkpoint_dir


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high"))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct())


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").filter("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.toDF("high", "low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """Each node that has an edge and isn't the smallest of its component, with the smallest.

    ``edges`` has two columns of one orderable type, taken as undirected.
    Returns ``node, component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    one, two = (F.col(f"`{name}`") for name in edges.columns)
    edges = (edges.filter(one != two)
             .select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
             .distinct().checkpoint())
    before, now = None, _state(edges)
    while before != now and now[0]:
        edges = _small_step(_large_step(edges)).checkpoint()
        before, now = now, _state(edges)
    return edges.toDF("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (taken
    as undirected; endpoints must be nodes).  Returns ``node, component``.
    """
    stars = component_stars(edges.select("src", "dst"))
    return (nodes.select("node").distinct().join(stars, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
