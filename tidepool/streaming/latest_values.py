"""Latest name and latest behavior per user, kept by a streaming aggregation.

State is one row per user: the values with the highest arrival number. Each task first reduces
its lines to one row per user, so a user with very many lines sends few rows to the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_values(users: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Parsed users and behaviors as one relation: each row has the arrival number of its kind."""
    u = users.select("user_id", F.col("seq").alias("user_seq"), "user_name")
    b = behaviors.select("user_id", F.col("seq").alias("behavior_seq"), "item_id", "behavior")
    return u.unionByName(b, allowMissingColumns=True)


def latest_record_stream(values: DataFrame) -> DataFrame:
    """The current record of every user with a name; in update mode, of those a batch changed."""
    return (values.groupBy("user_id")
            .agg(F.max("user_seq").alias("user_seq"),
                 F.max_by("user_name", "user_seq").alias("user_name"),
                 F.max_by(F.struct("item_id", "behavior"), "behavior_seq").alias("last"))
            .where(F.col("user_seq").isNotNull())
            .select("user_id", "user_name", "last.item_id", "last.behavior"))
