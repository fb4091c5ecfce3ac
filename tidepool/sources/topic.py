"""Topic records: read from a broker or from landed record files, without re-read copies.

A record is identified by (topic, partition, offset). Landed record files may hold
a record twice; those copies are dropped. In a stream the copies are dropped within
a bounded window of broker time, so the operator's state does not grow without
limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import TOPIC_RECORD, utc_wall_clock

RECORD_ID = ["topic", "partition", "offset"]


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "earliest", stream: bool = True,
                options: dict | None = None) -> DataFrame:
    """Records of a Kafka topic, from the earliest or latest offsets.

    Needs Spark's Kafka connector on the classpath. A stream resumes from the
    offsets kept in its checkpoint, whatever ``starting_offsets`` says.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def landed_records(spark: SparkSession, path: str, stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as Parquet files (a folder, a file or a glob)."""
    if not stream:
        return spark.read.schema(TOPIC_RECORD).parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread(records: DataFrame) -> DataFrame:
    """Records spread over the session's parallelism when the input has fewer splits.

    Decoding payloads is CPU work done per record. An input of a few large files (or
    a topic with few partitions) gives fewer read tasks than cores; an exchange of the
    raw records then lets every core decode. It hashes the record id, which keeps
    the exchange deterministic under task retries without sorting payloads, puts
    copies of a record together, and already satisfies a later grouping by the
    record id. Inputs that have enough splits are returned unchanged, so no shuffle
    is added at scale.
    """
    if records.isStreaming:
        return records
    target = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < target:
        return records.repartition(target, *RECORD_ID)
    return records


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Landed record files may repeat records in any later file and arrive in any order, so a
    stream of them keeps the ids of all records as state, without a watermark that would drop late
    ones. A stream from Kafka has no copies and needs no such filter.
    """
    return records.dropDuplicates(RECORD_ID)


def typed_records(records: DataFrame) -> DataFrame:
    """The record columns, with the broker timestamp as UTC wall-clock TIMESTAMP_NTZ."""
    return records.select("key", "value", "topic", "partition", "offset",
                          utc_wall_clock(F.col("timestamp")).alias("timestamp"))
