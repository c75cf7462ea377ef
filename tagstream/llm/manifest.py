"""Merkle manifest of a dataset, with a proof for every row.

Every row is hashed to a leaf, and the rows of each partition of the dataset
form a binary tree in key order.  The roots of these trees form one more tree,
whose root vouches for the whole dataset.  A row's proof lists the siblings met
on its way up: whoever holds the root can check the row with them alone.

Leaves get their places by a range-partitioned count.  Trees grow eight levels
at a time out of runs of 256 neighbours, so no task holds a whole tree.  Proofs
come from pointer jumping.  A node first holds the one step to its parent.  Then
nodes are joined with the node that they have reached, whose steps follow on
theirs: each join doubles the distance, until every leaf reaches the root.  Only
nodes that others can still reach are carried on, a fraction of those before.

Digests are lowercase hex where they are hashed again.  A step is 33 bytes: the
side of the sibling and its digest, all zero for a node without a sibling.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.columns import Carried
from tagstream.session import ensure_checkpoint_dir

#: Levels that grow in one pass, out of two to the power of so many neighbours.
LEVELS = 8
STEP_BYTES = 33
LEFT, RIGHT, ALONE = b"\1", b"\2", bytes(STEP_BYTES)
#: A table of steps is broadcast if it has at most so many bytes; a larger one has so many
#: different nodes that a join by them spreads well.
BROADCAST_BYTES = 4 << 20

NODES = "tree string, level int, place long, digest binary, steps binary"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; nulls as ``-``."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(told, values)), 256))


def _joined(digests: list[bytes]) -> bytes:
    return sha256("".join(digest.hex() for digest in digests).encode()).digest()


def fold(leaf: bytes, steps: bytes) -> bytes:
    """The root that a leaf and the steps of its proof lead to."""
    for at in range(0, len(steps), STEP_BYTES):
        side, sibling = steps[at:at + 1], steps[at + 1:at + STEP_BYTES]
        leaf = _joined([sibling, leaf] if side == LEFT else [leaf, sibling] if side == RIGHT else [leaf])
    return leaf


def siblings(steps: bytes) -> list[bytes]:
    """The siblings of a proof, from the leaf to the root."""
    parts = (steps[at:at + STEP_BYTES] for at in range(0, len(steps), STEP_BYTES))
    return [part[1:] for part in parts if part != ALONE]


def _climb(levels: int):
    """Grow runs of neighbours by ``levels``, or up to the root of their tree."""
    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for run in batch.itertuples(index=False):
                digests = [bytes(node["digest"]) for node in run.nodes]
                level, place, height = run.level, run.run << levels, (run.leaves - 1).bit_length()
                for level in range(run.level, min(run.level + levels, height)):
                    for i, digest in enumerate(digests):
                        other = digests[i ^ 1:(i ^ 1) + 1]
                        step = (LEFT if i % 2 else RIGHT) + other[0] if other else ALONE
                        rows.append((run.tree, level, place + i, digest, step))
                    digests = [_joined(digests[i:i + 2]) for i in range(0, len(digests), 2)]
                    place >>= 1
                rows.append((run.tree, min(run.level + levels, height), place, digests[0], None))
            yield pd.DataFrame(rows, columns=["tree", "level", "place", "digest", "steps"])
    return grown


def grow(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees: ``tree, level, place, digest`` and the step to the parent as ``steps``.

    ``leaves`` has ``tree, place, digest`` and ``leaves``, the size of the tree;
    places count from 0.  Roots have no step.
    """
    waiting = leaves.withColumn("level", F.lit(0))
    sizes = leaves.groupBy("tree").agg(F.first("leaves").alias("leaves")).checkpoint()
    found, level = None, 0
    while not waiting.isEmpty():
        runs = (waiting.groupBy("tree", "level", F.shiftright("place", LEVELS).alias("run"))
                .agg(F.first("leaves").alias("leaves"),
                     F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes")))
        nodes = runs.mapInPandas(_climb(LEVELS), NODES).checkpoint()
        done = nodes.filter(F.col("steps").isNotNull())
        level += LEVELS
        tops = nodes.filter(F.col("steps").isNull()).join(sizes, "tree")
        ended = F.col("leaves") <= F.lit(2).cast("double") ** F.col("level")
        done = done.union(tops.filter(ended).select(*nodes.columns))
        found = done if found is None else found.union(done)
        waiting = tops.filter(~ended).select("tree", "place", "digest", "leaves", "level").checkpoint()
    return found if found is not None else leaves.sparkSession.createDataFrame([], NODES)


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number in its tree, and ``leaves``, the rows of the tree.

    Rows are dealt into ranges.  Places follow from the numbers inside a range
    and a small table of how many rows of a tree the ranges before it hold.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
              .withColumn("number", F.monotonically_increasing_id())
              .withColumn("part", F.spark_partition_id()).checkpoint())
    held = ranged.groupBy("part", tree).agg(F.count("*").alias("n"), F.min("number").alias("first"))
    own = Window.partitionBy(tree)
    before = F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("part", tree, (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(own).alias("leaves"))
    return (ranged.join(starts, ["part", tree])
            .withColumn("place", F.col("number") + F.col("shift")).drop("part", "number", "shift"))


def _sized(table: DataFrame, steps: int) -> DataFrame:
    """``table``, broadcast if its steps have few bytes."""
    small = table.count() * (steps * STEP_BYTES + 64) <= BROADCAST_BYTES
    return F.broadcast(table) if small else table


def with_proofs(rows: DataFrame, tree: str, order: list[str], digest: str) -> DataFrame:
    """Add ``top``, the root digest of a row's tree, and ``steps``, those from the row to it.

    Rows of a tree stand in the given order; columns are named other than the
    ones used here.
    """
    leaves = placed(rows, tree, order).checkpoint()
    nodes = grow(leaves.select(F.col(tree).alias("tree"), "place", F.col(digest).alias("digest"),
                               "leaves"))
    tops = nodes.filter(F.col("steps").isNull()).select(F.col("tree").alias(tree),
                                                        F.col("digest").alias("top"))
    hops = nodes.filter(F.col("steps").isNotNull()).select("tree", "level", "place", "steps")
    height = hops.agg(F.max("level")).first()[0]
    height = 0 if height is None else height + 1

    def reached(left: DataFrame, right: DataFrame, distance: Column | int) -> DataFrame:
        """``left`` with the steps of the node that lies ``distance`` further up."""
        names = [name for name in left.columns if name != "steps"]
        there = right.select(F.col("tree").alias(tree), F.col("place").alias("up"),
                             F.col("level").alias("on"), F.col("steps").alias("more"))
        level = F.col("level") if "level" in names else F.lit(0)
        key = left.withColumn("up", F.expr(f"shiftright(place, {distance})")).withColumn(
            "on", level + distance)
        return key.join(there, [tree, "up", "on"], "left").select(
            *names, F.concat("steps", F.coalesce("more", F.lit(b""))).alias("steps"))

    # Leaves take their own step, then those of their parent, and so on at twice the distance.
    proofs = reached(leaves.withColumn("steps", F.lit(b"")), hops.filter("level = 0"), 0)
    hops = hops.filter("level > 0").withColumnRenamed("tree", tree)
    distance = 1
    while distance < height:
        here = hops.filter(F.col("level") == distance).withColumnRenamed(tree, "tree")
        proofs = reached(proofs, _sized(here, distance), distance)
        if 2 * distance < height:
            lower = hops.filter(F.col("level") % (2 * distance) == 0)
            upper = hops.filter(F.col("level") % (2 * distance) == distance)
            hops = reached(lower, upper.withColumnRenamed(tree, "tree"), distance).checkpoint()
        distance *= 2
    return proofs.join(tops, tree).drop("place", "leaves")


def manifest(rows: DataFrame, partition: str, order: str, digest: str) -> DataFrame:
    """Add ``proof`` to every row: ``subroot``, ``root`` and ``steps``, the siblings up to the root.

    The rows of each value of ``partition`` form a tree, in the order of
    ``order``; rows equal in it stand by their digests.  Trees are ordered by
    that value as text, null first.  A tree's only row is its own root.  Columns
    of any name are carried along.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    carried = Carried(rows)
    # A text that tells null from '' and keeps the order.
    tree = F.concat(F.lit("="), carried[partition].cast("string"))
    leaves = carried.rows.withColumns({"own_tree": F.coalesce(tree, F.lit("")),
                                       "own_order": carried[order], "own_digest": carried[digest]})
    low = with_proofs(leaves, "own_tree", ["own_order", "own_digest"], "own_digest").withColumnsRenamed(
        {"top": "subroot", "steps": "low_steps"}).checkpoint()
    trees = low.groupBy("own_tree").agg(F.first("subroot").alias("digest")).withColumn("all", F.lit(""))
    high = with_proofs(trees, "all", ["own_tree"], "digest").select("own_tree", "top", "steps")
    return low.join(high, "own_tree").select(*carried.columns(), F.struct(
        "subroot", F.col("top").alias("root"),
        F.concat("low_steps", "steps").alias("steps")).alias("proof"))


def folded(leaf: Column, steps: Column) -> Column:
    """The ``root`` that a leaf's proof leads to, and ``siblings``, a digest of the proof's."""
    @F.pandas_udf("root binary, siblings string")
    def both(leaves: pd.Series, steps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"root": [fold(*row) for row in zip(leaves, steps)],
                             "siblings": [_joined(siblings(own)).hex() for own in steps]})

    return both(leaf, steps)


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in the dataset's manifest, and whether its proof holds.

    To show that a change is found out, a seventh of the documents are checked
    with one character more in ``n_chars`` than when the manifest was made.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    shown = F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), shown.alias("shown"))
    proved = manifest(rows, "lang", "doc_id", "leaf").withColumn(
        "found", folded(F.coalesce("shown", "leaf"), F.col("proof.steps")))

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return proved.select(
        "doc_id", text("leaf").alias("leaf"), text("proof.subroot").alias("subroot"),
        text("proof.root").alias("root"), F.col("found.siblings").alias("proof_sha256"),
        text("found.root").alias("folded_root"),
        (F.col("found.root") == F.col("proof.root")).alias("verified"))
