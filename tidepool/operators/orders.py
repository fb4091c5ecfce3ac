"""Aggregates and event-time checks over decoded order rows.

Input rows are those of ``functions.json_payload.accepted_orders``: partition,
offset, user_id, order_amount, log_ts (TIMESTAMP_NTZ). Aggregations are partial
before their shuffle, so a user holding a large share of orders costs one row per
input partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import day_text, hour_text
from ..session import materialize
from .ranking import top_n

# Offsets per block when scanning a topic partition in offset order.
SCAN_BLOCK = 1 << 20


def with_hour_partition(orders: DataFrame) -> DataFrame:
    """Adds ``dt`` (yyyy-MM-dd) and ``hr`` (00-23) of log_ts; NULL log_ts gives NULL parts."""
    return orders.withColumn("dt", day_text(F.col("log_ts"))).withColumn(
        "hr", hour_text(F.col("log_ts")))


def running_count(orders: DataFrame) -> DataFrame:
    """Orders per user_id: user_id, order_count; NULL user_ids form one group counting 0."""
    return orders.groupBy("user_id").agg(F.count("user_id").alias("order_count"))


def hourly_totals(orders: DataFrame) -> DataFrame:
    """Per event-time hour: dt, hr, orders, distinct users, amount_sum."""
    hourly = with_hour_partition(orders)
    return hourly.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.sum("order_amount").alias("amount_sum"))


def channel_totals(orders: DataFrame) -> DataFrame:
    """Per sales channel and event-time hour: channel, dt, hr, orders, amount_sum."""
    return with_hour_partition(orders).groupBy("channel", "dt", "hr").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("amount_sum"))


def hourly_users_estimate(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event-time hour: dt, hr, users_est, a HyperLogLog++ estimate of distinct users."""
    hourly = with_hour_partition(orders)
    return hourly.groupBy("dt", "hr").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))


def user_daily_totals(orders: DataFrame) -> DataFrame:
    """Per user_id and event-time day: user_id, dt, order_count, amount_sum."""
    return (orders.withColumn("dt", day_text(F.col("log_ts")))
            .groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("order_count"),
                                          F.sum("order_amount").alias("amount_sum")))


def top_users(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n users with most orders: rank, user_id, order_count; ties by user_id."""
    counts = (orders.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count")))
    ranked = top_n(counts.withColumn("_all", F.lit(0)), ["_all"],
                   [F.col("order_count").desc(), F.col("user_id").asc()], n, rn="rank")
    return ranked.select("rank", "user_id", "order_count")


def watermark_summary(orders: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """One row: max_log_ts, watermark (max less the delay), accepted_rows, rows_without_time."""
    s = orders.agg(F.max("log_ts").alias("max_log_ts"),
                   F.count(F.lit(1)).alias("accepted_rows"),
                   F.count_if(F.col("log_ts").isNull()).alias("rows_without_time"))
    return s.select("max_log_ts",
                    F.timestamp_add("SECOND", F.lit(-delay_seconds), F.col("max_log_ts"))
                    .alias("watermark"),
                    "accepted_rows", "rows_without_time")


def late_rows(orders: DataFrame, delay_seconds: int = 5,
              block_offsets: int = SCAN_BLOCK) -> DataFrame:
    """Records behind the watermark of their topic partition.

    Within a partition, in offset order, a record's watermark is the largest earlier
    non-null log_ts less the delay. A partition is scanned in blocks of offsets: a
    window runs within each block, and the maximum of all earlier blocks is carried in
    from a per-block summary, so no task holds a whole partition.
    """
    timed = (orders.where(F.col("log_ts").isNotNull())
             .withColumn("_blk", F.floor(F.col("offset") / block_offsets))
             .repartition("partition", "_blk"))
    timed = materialize(timed)
    ordered = Window.partitionBy("partition", "_blk").orderBy("offset")
    inner = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("partition", "_blk")
    timed = (timed.withColumn("_in", F.max("log_ts").over(inner))
             .withColumn("_bmax", F.max("log_ts").over(whole))
             .withColumn("_first", F.row_number().over(ordered) == 1))
    # One row per block, taken from the same exchange and window as the rows.
    blocks = timed.where("_first").select("partition", "_blk", "_bmax")
    earlier = Window.partitionBy("partition").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("partition").alias("_p"), F.col("_blk").alias("_b"),
                           F.max("_bmax").over(earlier).alias("_carry"))
    j = timed.join(blocks, (F.col("partition") == F.col("_p")) & (F.col("_blk") == F.col("_b")),
                   "left")
    seen = F.greatest(F.col("_in"), F.col("_carry"))
    wm = F.timestamp_add("SECOND", F.lit(-delay_seconds), seen)
    late = j.select("partition", "offset", "user_id", "log_ts", wm.alias("watermark"))
    late = late.where(F.col("log_ts") < F.col("watermark"))
    return late.withColumn("lateness_ms",
                           F.timestamp_diff("MILLISECOND", F.col("log_ts"), F.col("watermark")))
