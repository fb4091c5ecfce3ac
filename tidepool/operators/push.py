"""Push-message operators over decoded messages.

Input rows are those of the protobuf ingest: partition, offset, timestamp and the
six message fields. A message's ``targetValue`` is a comma-separated device list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def device_pieces(target_value):
    return F.split(target_value, ",", -1)


def device_count(target_value):
    """Number of non-empty comma-separated pieces."""
    return F.size(F.filter(device_pieces(target_value), lambda x: x != ""))


def device_targets(messages: DataFrame) -> DataFrame:
    """One row per non-empty device piece: partition, offset, idx, taskId, targetType, device_id.

    ``idx`` counts every piece from 1, empty ones included.
    """
    exploded = messages.select("partition", "offset", "taskId", "targetType",
                               F.posexplode(device_pieces(F.col("targetValue"))).alias("_i", "device_id"))
    return (exploded.where(F.col("device_id") != "")
            .select("partition", "offset", (F.col("_i") + 1).cast("int").alias("idx"),
                    "taskId", "targetType", "device_id"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per messageId: the copy with the earliest broker time, then partition, offset."""
    order = F.struct("timestamp", "partition", "offset")
    first = F.min_by(F.struct("partition", "offset", "taskId", "targetType", "targetValue",
                              "pushType", "targetCount"), order)
    return (messages.groupBy("messageId").agg(first.alias("_m"))
            .select("messageId", "_m.*"))


def target_type_counts(messages: DataFrame) -> DataFrame:
    """Per (targetType, pushType): messages and device rows."""
    return (messages.groupBy("targetType", "pushType")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(device_count(F.col("targetValue"))).cast("bigint").alias("devices")))


def task_devices(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per device entry with its task; a message without devices gives one row with NULL."""
    devices = F.filter(device_pieces(F.col("targetValue")), lambda x: x != "")
    return messages.select("taskId", *columns, F.explode_outer(devices).alias("device_id"))


def task_reach(messages: DataFrame) -> DataFrame:
    """Per taskId: distinct messages, device rows (resends included), distinct devices.

    Distinct values are reduced before the shuffle and counted from there, so a task with many
    messages is not gathered in one place.
    """
    return task_devices(messages, "messageId").groupBy("taskId").agg(
        F.count_distinct("messageId").alias("messages"),
        F.count("device_id").alias("deliveries"),
        F.count_distinct("device_id").alias("devices"))


def task_reach_estimate(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per taskId: devices_est, a HyperLogLog++ estimate of distinct devices (0 if none)."""
    return task_devices(messages).groupBy("taskId").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est"))


def task_completion(messages: DataFrame) -> DataFrame:
    """Per taskId: target_count, devices, first_sent, and reached_at, when its devices reached the target.

    ``messages`` carries ``timestamp``. A device counts from its first delivery. New devices are
    summed per hour first, and only the hour in which a task reaches its target is scanned in
    order of time, so no task's deliveries are gathered in one place.
    """
    first = (task_devices(messages, "timestamp", "targetCount").groupBy("taskId", "device_id")
             .agg(F.min("timestamp").alias("sent"), F.max("targetCount").alias("target")))
    new = materialize(first.groupBy("taskId", "sent").agg(F.count("device_id").alias("new"),
                                                          F.max("target").alias("target"))
                      .withColumn("hour", F.date_trunc("hour", "sent")))
    tasks = new.groupBy("taskId").agg(F.max("target").alias("target_count"), F.sum("new").alias("devices"),
                                      F.min("sent").alias("first_sent"))
    hours = Window.partitionBy("taskId").orderBy("hour")
    hourly = (new.groupBy("taskId", "hour").agg(F.sum("new").alias("in_hour"))
              .withColumn("before", F.sum("in_hour").over(hours) - F.col("in_hour")))
    crossing = (hourly.join(tasks.select("taskId", "target_count"), "taskId")
                .where((F.col("before") < F.col("target_count"))
                       & (F.col("before") + F.col("in_hour") >= F.col("target_count")))
                .select("taskId", "hour", "before", "target_count"))
    in_order = Window.partitionBy("taskId", "hour").orderBy("sent")
    reached = (new.join(crossing, ["taskId", "hour"])
               .withColumn("so_far", F.col("before") + F.sum("new").over(in_order))
               .where(F.col("so_far") >= F.col("target_count"))
               .groupBy("taskId").agg(F.min("sent").alias("reached_at")))
    # A target of zero or less is reached by the first message.
    at = F.when(F.col("target_count") <= 0, F.col("first_sent")).otherwise(F.col("reached_at"))
    return tasks.join(reached, "taskId", "left").select("taskId", "target_count", "devices", "first_sent",
                                                        at.alias("reached_at"))


def device_overlap(messages: DataFrame) -> DataFrame:
    """Devices targeted by more than one task: device_id, tasks, messages, deliveries.

    ``tasks`` and ``messages`` count distinct taskId and messageId values, and
    ``deliveries`` counts device rows, resends included. The distinct counts are
    planned as partial aggregations of (device, value) pairs, so no device's values
    are gathered in one place.
    """
    rows = messages.select("messageId", "taskId", F.explode(
        F.filter(device_pieces(F.col("targetValue")), lambda x: x != "")).alias("device_id"))
    return (rows.groupBy("device_id")
            .agg(F.count_distinct("taskId").alias("tasks"),
                 F.count_distinct("messageId").alias("messages"),
                 F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("tasks") > 1))
