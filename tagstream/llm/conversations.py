"""Collapse of conversations that were logged again after every turn.

A chat log often holds a snapshot per turn, so that short conversations are
the beginnings of longer ones.  A rolling hash of the turns so far identifies
every beginning.  Conversations that equal a beginning of a longer one, or a
whole one with a smaller id, are left out by an anti-join.  The maximal ones
are rendered as chat-formatted text.

Turns are compared by role and text.  A null text equals an empty one, and a
null role is ``user``.  Turns that repeat a number, with their contents, count
once; different turns of one number follow each other by role and text.  Turns
without a ``conv_id`` belong to no conversation and are left out.

A text may hold the marks that begin and end a turn.  They get blanks inside, so
that no text can pose as a turn of another role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.session import ensure_checkpoint_dir

#: Turns in one rendered part; longer conversations have several, in order.
PART_TURNS = 500
MARK = r"<\|(im_start|im_end)\|>"


def rolling(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 and add two hashes of all turns so far."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("n", F.row_number().over(order))
    return numbered.select("*", *(
        F.bit_xor(F.xxhash64(F.lit(seed), "n", "role", "text")).over(so_far).alias(name)
        for seed, name in ((1, "hash"), (2, "check"))))


def maximal(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that no other one continues or repeats.

    Returns ``conv_id, n, role, text`` and ``n_turns``.  Of equal
    conversations, the one with the smallest id stays.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    known = rolling(turns).checkpoint()
    lengths = known.groupBy("conv_id").agg(F.max("n").alias("n_turns"))
    states = known.select("conv_id", "n", "hash", "check").join(lengths, "conv_id")
    beginnings = states.filter("n < n_turns").select("n", "hash", "check").distinct()
    whole = (states.filter("n = n_turns").groupBy("n", "hash", "check")
             .agg(F.min("conv_id").alias("conv_id")))
    kept = whole.join(beginnings, ["n", "hash", "check"], "left_anti")
    return known.select("conv_id", "n", "role", "text").join(
        kept.select("conv_id", F.col("n").alias("n_turns")), "conv_id")


def render(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Chat-formatted text: ``conv_id, part, n_turns, text``, parts numbered from 0."""
    role, text = (F.regexp_replace(name, MARK, "<| $1 |>") for name in ("role", "text"))
    turn = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))
    pieces = F.sort_array(F.collect_list(F.struct("n", turn.alias("turn"))))
    return (turns.withColumn("part", F.expr(f"cast((n - 1) div {part_turns} as int)"))
            .groupBy("conv_id", "part", "n_turns").agg(pieces.alias("pieces"))
            .select("conv_id", "part", "n_turns", F.array_join("pieces.turn", "").alias("text")))


def chat_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every maximal conversation of the log, rendered for training."""
    return render(maximal(spark.read.parquet(f"{base_dir}/conversations.parquet")))
