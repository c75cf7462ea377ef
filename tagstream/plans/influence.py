"""Influence of users, by who quotes them.

A quote is a vote of its user for the user of the quoted post, and votes of
influential users weigh more: a random reader follows quotes, and from time to
time, or where nobody is quoted, goes on with any user.  Where such readers are
found most often, influence is highest.

Readers who go on with any user do so alike for all, so that part only scales the
scores.  It is left out of the iteration, and scores are scaled to add up to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.plans.threads import quoting_posts
from tagstream.session import ensure_checkpoint_dir
from tagstream.sources.tables import RAW_TOPIC, read_table

#: How often a reader follows a quote.
FOLLOWED = 0.85
#: The largest relative change of a score at which iteration ends, and the steps between two looks.
CHANGE = 1e-6
STEPS = 4


def _step(votes: DataFrame, found: DataFrame) -> DataFrame:
    """The scores that follow from ``found``; users that it lacks have the score 1."""
    votes = votes.join(found.withColumnRenamed("user", "source"), "source", "left")
    received = F.sum(F.col("share") * F.coalesce("score", F.lit(1.0)))
    return votes.groupBy(F.col("target").alias("user")).agg((received + 1).alias("score"))


def scores(users: DataFrame, quotes: DataFrame) -> DataFrame:
    """``senderUsername, score`` of all ``users``, from ``source, target, n``: quotes between them.

    Users whom nobody quotes take no part in the iteration, as their score stays 1
    until all are scaled.
    """
    ensure_checkpoint_dir(users.sparkSession)
    given = quotes.groupBy("source").agg(F.sum("n").alias("given"))
    votes = quotes.join(given, "source").select(
        "source", "target", (F.lit(FOLLOWED) * F.col("n") / F.col("given")).alias("share")).checkpoint()
    found = votes.select(F.col("target").alias("user"), F.lit(1.0).alias("score")).distinct()
    change = 1.0
    while change > CHANGE:
        for _ in range(STEPS - 1):
            found = _step(votes, found)
        before = found.checkpoint()
        found = _step(votes, before).checkpoint()
        change = found.join(before.withColumnRenamed("score", "before"), "user").agg(
            F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0
    scored = users.join(found.withColumnRenamed("user", "senderUsername"), "senderUsername", "left").select(
        "senderUsername", F.coalesce("score", F.lit(1.0)).alias("score")).checkpoint()
    total = scored.agg(F.sum("score")).first()[0]
    return scored.withColumn("score", F.col("score") / F.lit(total))


def user_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: the score, the quotes received from others, and from how many users."""
    ensure_checkpoint_dir(spark)
    posts = quoting_posts(read_table(spark, base_dir, RAW_TOPIC)).checkpoint()
    targets = posts.select(F.col("id").alias("parent"), F.col("senderUsername").alias("target"))
    quotes = (posts.filter("parent IS NOT NULL").select("parent", F.col("senderUsername").alias("source"))
              .join(targets, "parent").filter("source <> target")
              .groupBy("source", "target").agg(F.count("*").alias("n")).checkpoint())
    users = posts.select("senderUsername").filter("senderUsername IS NOT NULL").distinct()
    received = quotes.groupBy(F.col("target").alias("senderUsername")).agg(
        F.sum("n").alias("quotes"), F.count("*").alias("quoted_by"))
    return scores(users, quotes).join(received, "senderUsername", "left").fillna(
        0, ["quotes", "quoted_by"])
