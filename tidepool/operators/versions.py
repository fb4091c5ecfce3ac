"""Histories over change events: row versions with their time spans, and commit delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.changefeed import event_key
from .ranking import number_within_groups

# Feed positions per block when scanning the whole feed in order.
SCAN_BLOCK = 1 << 20


def row_versions(events: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Every version of every row: key, version, values, valid_from, valid_to (NULL while current).

    ``events`` has one event per position. An event takes effect at its commit time, or at the
    latest commit time among the key's earlier events if that is later. Events that leave
    ``values`` unchanged open no version.
    """
    history = Window.partitionBy("_key").orderBy("pos")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    row = F.when(F.col("op") != "d", F.struct(*[F.col(f"after.{v}").alias(v) for v in values]))
    steps = (events.select(event_key(key).alias("_key"), "pos", "ts", row.alias("_row"))
             .withColumn("_at", F.max("ts").over(so_far))
             .withColumn("_before", F.lag("_row").over(history))
             .where(~F.col("_row").eqNullSafe(F.col("_before"))))
    spans = (steps.withColumn("valid_to", F.lead("_at").over(history))
             .withColumn("version", F.count("_row").over(so_far)))
    return (spans.where(F.col("_row").isNotNull())
            .select(F.col("_key").alias(key), "version", *[F.col(f"_row.{v}").alias(v) for v in values],
                    F.col("_at").alias("valid_from"), "valid_to"))


def commit_lag(events: DataFrame, block_positions: int = SCAN_BLOCK) -> DataFrame:
    """Per commit hour: hour, events, late_events, max_lag_ms.

    An event is late if one at a lower position has a later commit time; its lag is the distance
    to the latest such time. The feed is scanned in blocks of positions, each of which gets the
    latest time of all earlier blocks, so no task holds the whole feed.
    """
    timed = materialize(events.select("pos", "ts", F.floor(F.col("pos") / block_positions).alias("block")))
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy("block").agg(F.max("ts").alias("_latest"))
               .select("block", F.max("_latest").over(earlier_blocks).alias("_carried")))
    earlier = Window.partitionBy("block").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("ts").over(earlier), F.col("_carried"))
    lag = F.greatest(F.timestamp_diff("MILLISECOND", F.col("ts"), F.col("_seen")), F.lit(0))
    return (timed.join(carried, "block").withColumn("_seen", latest)
            .select(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"),
                    F.coalesce(lag, F.lit(0)).cast("bigint").alias("lag"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("events"),
                                 F.count_if(F.col("lag") > 0).alias("late_events"),
                                 F.max("lag").alias("max_lag_ms")))


def status_stays(versions: DataFrame, key: str) -> DataFrame:
    """``status, ms`` of every stay: the time a row spends in one status without a break.

    Successive versions with the same status belong to one stay if the later one starts when the
    earlier one ends, whatever else changes. ``ms`` is NULL for a stay that has not ended.
    """
    order = Window.partitionBy(key).orderBy("version")
    same = F.col("status").eqNullSafe(F.lag("status").over(order)) & (F.col("valid_from") == F.lag("valid_to").over(order))
    marked = versions.withColumn("_start", F.when(same, 0).otherwise(1))
    stays = (marked.withColumn("_stay", F.sum("_start").over(order)).groupBy(key, "_stay", "status")
             .agg(F.min("valid_from").alias("since"), F.max_by(F.struct("valid_to"), "version").alias("last")))
    seconds = F.expr("CAST(CAST(last.valid_to - since AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return stays.select("status", (seconds * 1000).cast("long").alias("ms"))


def status_durations(versions: DataFrame, key: str) -> DataFrame:
    """Per status: ended and open stays, and the mean, median and longest duration of those that ended.

    The median is read from numbered durations, so no task holds all stays of a status.
    """
    stays = materialize(status_stays(versions, key))
    totals = stays.groupBy("status").agg(
        F.count("ms").alias("ended"), F.sum(F.when(F.col("ms").isNull(), 1).otherwise(0)).alias("still_open"),
        F.avg("ms").alias("avg_ms"), F.max("ms").alias("max_ms"))
    numbered = number_within_groups(stays.where("ms IS NOT NULL"), ["status"], [F.col("ms").asc()])
    sizes = totals.select(F.col("status").alias("_status"), "ended")
    middle = (numbered.join(sizes, F.col("status").eqNullSafe(F.col("_status")))
              .where("rn IN (FLOOR((ended + 1) / 2), CEIL((ended + 1) / 2))")
              .groupBy("_status").agg(F.avg("ms").alias("median_ms")))
    return (totals.join(middle, F.col("status").eqNullSafe(F.col("_status")), "left")
            .select("status", "ended", "still_open", "avg_ms", "median_ms", "max_ms"))
