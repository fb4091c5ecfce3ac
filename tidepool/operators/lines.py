"""Users and behaviors parsed from delimited lines: joins and per-user latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import salted_inner_join


def latest_user_names(users: DataFrame) -> DataFrame:
    """Per user_id the name of its highest-seq line: user_id, user_name."""
    return (users.groupBy("user_id")
            .agg(F.max_by("user_name", "seq").alias("user_name")))


def latest_behaviors(behaviors: DataFrame) -> DataFrame:
    """Per user_id its highest-seq behavior: user_id, item_id, behavior."""
    last = F.max_by(F.struct("item_id", "behavior"), F.col("seq"))
    return (behaviors.groupBy("user_id").agg(last.alias("_b"))
            .select("user_id", "_b.item_id", "_b.behavior"))


def latest_user_behavior(users: DataFrame, behaviors: DataFrame) -> DataFrame:
    """One row per user with a line: latest name with latest behavior, or NULLs.

    Both sides are reduced to one row per user before the join, so the join is
    one-to-one and a user with many lines does not skew it.
    """
    return (latest_user_names(users)
            .join(latest_behaviors(behaviors), "user_id", "left")
            .select("user_id", "user_name", "item_id", "behavior"))


def behavior_orphans(users: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Users with behaviors but no user line: user_id, behavior_lines, first_seq, last_seq."""
    counts = behaviors.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("behavior_lines"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    known = users.select("user_id").distinct()
    return counts.join(known, "user_id", "left_anti")


def user_behavior_left_join(users: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Left outer join of user lines with behavior lines on user_id, bag semantics.

    Every pair of a user line and a behavior line with the same user_id gives a row;
    a user line without behaviors gives one row with NULL behavior columns. The
    matched pairs come from a salted join, so a user with a large share of behaviors
    is spread over many tasks; unmatched users come from an anti join against the
    distinct behavior user_ids.
    """
    u = users.select(F.col("seq").alias("user_seq"), "user_id", "user_name")
    b = behaviors.select(F.col("seq").alias("behavior_seq"), "user_id", "item_id", "behavior")
    pairs = salted_inner_join(u, b, "user_id", "behavior_seq")
    lonely = (u.join(b.select("user_id").distinct(), "user_id", "left_anti")
              .select("user_seq", "user_id", "user_name",
                      F.lit(None).cast("bigint").alias("behavior_seq"),
                      F.lit(None).cast("bigint").alias("item_id"),
                      F.lit(None).cast("string").alias("behavior")))
    cols = ["user_seq", "user_id", "user_name", "behavior_seq", "item_id", "behavior"]
    return pairs.select(*cols).unionByName(lonely.select(*cols))
