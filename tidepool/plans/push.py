"""Push-message jobs: protobuf ingest with quarantine, publishing, device expansion,
deduplication of resends, reach per task, and delivery to a warehouse table and to
LZ4-compressed ORC archives in hourly folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as S
from ..functions.protobuf import PUSH_FIELDS, decode_push_column, encode_push_column
from ..functions.random_columns import random_columns
from ..operators import push as U
from ..sinks.topic import write_kafka, write_record_files
from ..streaming.runner import start_to_files, wait
from ..sources.topic import spread
from ..tables import TOPIC_RECORD, stream_path, table_path, utc_wall_clock

FIELD_NAMES = [name for _, name, _ in PUSH_FIELDS]
MESSAGE = ("messageId string, taskId string, targetType int, targetValue string, "
           "pushType int, targetCount int")
HOUR_FOLDER = "yyyy-MM-dd--HH"


def push_records(spark: SparkSession, root: str) -> DataFrame:
    """Push-topic records, spread for decoding."""
    return spread(spark.read.schema(TOPIC_RECORD).parquet(table_path(root, "push_topic")))


def decode(records: DataFrame) -> DataFrame:
    """Records with the decoded message struct ``m`` (``m.ok`` false when undecodable)."""
    return records.withColumn("m", decode_push_column(F.col("value")))


def decoded_messages(records: DataFrame, with_timestamp: bool = False) -> DataFrame:
    """Accepted messages: partition, offset[, timestamp] and the six fields.

    Records are kept with a generator over the decoded struct (zero or one row per
    record), so the optimizer cannot move the keep-or-drop test below the decoder,
    which therefore runs once per record.
    """
    extra = ["timestamp"] if with_timestamp else []
    kept = F.explode(F.filter(F.array("m"), lambda m: m["ok"])).alias("_m")
    return (decode(records).select("partition", "offset", *extra, kept)
            .select("partition", "offset", *extra, *[F.col(f"_m.{n}").alias(n) for n in FIELD_NAMES]))


def rejected_messages(records: DataFrame) -> DataFrame:
    """Records whose payload does not decode into a complete message: partition, offset, value."""
    dropped = F.explode(F.filter(F.array(F.struct(F.col("m.ok").alias("ok"), F.col("value"))),
                                 lambda r: ~r["ok"])).alias("_r")
    return decode(records).select("partition", "offset", dropped).select("partition", "offset",
                                                                         "_r.value")


def encode(messages: DataFrame) -> DataFrame:
    """Messages with their protobuf ``payload``."""
    return messages.withColumn("payload", encode_push_column(*[F.col(n) for n in FIELD_NAMES]))


def publish(messages: DataFrame, path: str | None = None, batch_id: int = 0,
            kafka: dict | None = None) -> None:
    """Write encoded messages as unkeyed topic records, to Kafka or to record files."""
    records = encode(messages).select(F.lit(None).cast("binary").alias("key"),
                                      F.col("payload").alias("value"))
    if kafka:
        write_kafka(records, kafka["bootstrap_servers"], kafka["topic"])
    elif path:
        write_record_files(records, path, batch_id)


# ---------------------------------------------------------------- batch queries

def push_protobuf_ingest(spark: SparkSession, root: str) -> DataFrame:
    return decoded_messages(push_records(spark, root))


def push_protobuf_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_messages(push_records(spark, root))


def push_protobuf_publish(spark: SparkSession, root: str) -> DataFrame:
    return encode(push_protobuf_ingest(spark, root)).select("partition", "offset", "messageId",
                                                           "payload")


def push_device_targets(spark: SparkSession, root: str) -> DataFrame:
    return U.device_targets(push_protobuf_ingest(spark, root))


def push_message_dedup(spark: SparkSession, root: str) -> DataFrame:
    return U.first_deliveries(decoded_messages(push_records(spark, root), with_timestamp=True))


def push_target_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return U.target_type_counts(push_protobuf_ingest(spark, root))


def push_task_device_reach(spark: SparkSession, root: str) -> DataFrame:
    return U.task_reach(push_protobuf_ingest(spark, root))


def push_task_completion(spark: SparkSession, root: str) -> DataFrame:
    """Whether and when each push task had reached its declared number of targets."""
    messages = decoded_messages(push_records(spark, root), with_timestamp=True)
    return U.task_completion(messages.withColumn("timestamp", utc_wall_clock(F.col("timestamp"))))


def push_device_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Devices that more than one push task targets, to size deduplicated sends."""
    return U.device_overlap(push_protobuf_ingest(spark, root))


def push_task_device_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return U.task_reach_estimate(push_protobuf_ingest(spark, root))


# ---------------------------------------------------------------- streams

def push_stream(spark: SparkSession, root: str) -> DataFrame:
    return spark.readStream.schema(TOPIC_RECORD).parquet(stream_path(root, "push_topic"))


def start_warehouse_append(spark: SparkSession, records: DataFrame, table: str, path: str,
                           checkpoint: str, trigger: str | None = "1 second"):
    """Decoded messages with both fields present appended to a warehouse table in bulk.

    The table is created if absent. Files are appended by the file sink, whose log
    makes each batch visible exactly once to readers of the table's folder.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (message_id STRING, content STRING) "
              f"USING parquet LOCATION '{path}'")
    rows = (decoded_messages(records)
            .where(F.col("messageId").isNotNull() & F.col("targetValue").isNotNull())
            .select(F.col("messageId").alias("message_id"), F.col("targetValue").alias("content")))
    return start_to_files(rows, path, checkpoint, trigger=trigger)


def push_messages_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    run = S.fresh_dir(spark, "push-to-warehouse")
    table = f"push_messages_{run.rsplit('-', 1)[-1]}"
    wait(start_warehouse_append(spark, push_stream(spark, root), table, f"{run}/table",
                                f"{run}/checkpoint", trigger=None))
    return spark.read.parquet(f"{run}/table")


def start_orc_archive(rows: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = "1 second"):
    """Rows to LZ4-compressed ORC files in folders named by processing-time hour.

    The file sink's log makes every batch's files visible exactly once after a restart.
    """
    bucketed = rows.withColumn("hour", F.date_format(F.current_timestamp(), HOUR_FOLDER))
    return start_to_files(bucketed, path, checkpoint, fmt="orc", partition_by=["hour"],
                          trigger=trigger, options={"compression": "lz4"})


def push_messages_to_orc(spark: SparkSession, root: str) -> DataFrame:
    """Per decoded message a row of three random values in [0, 100), archived as ORC."""
    run = S.fresh_dir(spark, "push-to-orc")
    rows = random_columns(decoded_messages(push_stream(spark, root)))
    wait(start_orc_archive(rows, f"{run}/orc", f"{run}/checkpoint", trigger=None))
    return spark.read.orc(f"{run}/orc").select("a1", "b2", "c3")


def push_message_orc_archive(spark: SparkSession, root: str) -> DataFrame:
    run = S.fresh_dir(spark, "push-orc-archive")
    rows = decoded_messages(push_stream(spark, root)).select(*FIELD_NAMES)
    wait(start_orc_archive(rows, f"{run}/orc", f"{run}/checkpoint", trigger=None))
    return spark.read.orc(f"{run}/orc").select(*FIELD_NAMES)
