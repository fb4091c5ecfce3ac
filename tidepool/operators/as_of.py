"""As-of join: each event with the latest state of its key at the event's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def latest_at(events: DataFrame, states: DataFrame, key: str, time: str, order: str, block: str = "hour") -> DataFrame:
    """``events`` with ``state``: the ``states.state`` of the same key in force at ``time``, or NULL.

    Both sides have ``key`` and ``time``; of states with equal times the one with the highest
    ``order`` counts. Events without key or time get NULL. Rows are compared within blocks of
    time, each of which starts from the last state of the key's earlier blocks, so a key with very
    many events is spread over tasks.
    """
    columns = events.columns
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    left = events.where(usable).select(key, time, F.struct(*columns).alias("_event"))
    right = states.where(usable).select(key, time, F.struct(F.col(order).alias("order"), "state").alias("_state"))
    both = materialize(left.unionByName(right, allowMissingColumns=True)
                       .withColumn("_block", F.date_trunc(block, time)))
    ends = (both.groupBy(key, "_block")
            .agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.struct(time, "_state.order"))).alias("_end")))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    # At equal times states come before events.
    in_time = (Window.partitionBy(key, "_block")
               .orderBy(time, F.col("_event").isNotNull(), F.col("_state.order"))
               .rowsBetween(Window.unboundedPreceding, 0))
    found = (both.join(ends, [key, "_block"])
             .withColumn("_found", F.coalesce(F.last("_state", ignorenulls=True).over(in_time), "_carried"))
             .where(F.col("_event").isNotNull()).select("_event.*", F.col("_found.state").alias("state")))
    return found.unionByName(events.where(~usable), allowMissingColumns=True)
