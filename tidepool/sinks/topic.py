"""Keyed topic records: JSON key and value, tombstones for deletes, one partition per key.

Records can go to a Kafka topic through Spark's Kafka writer, or to record files
with the topic-record columns, which ``upsert_topic_table`` reads back the same
way as a topic. Record files can be compacted: a snapshot holds the last record of every key up to a
batch, and reads start there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import TOPIC_RECORD
from .files import FileSystem


def key_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a key: a hash of the key bytes, so a key always lands in one."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def upsert_records(rows: DataFrame, keys: list[str], deleted: Column | None = None) -> DataFrame:
    """Records with JSON ``key`` of the key columns and JSON ``value`` of all columns.

    Null fields are written explicitly. Where ``deleted`` is true the value is NULL,
    a tombstone that removes the key.
    """
    opts = {"ignoreNullFields": "false"}
    cols = [c for c in rows.columns]
    value = F.to_json(F.struct(*cols), opts).cast("binary")
    if deleted is not None:
        value = F.when(~deleted, value)
    return rows.select(F.to_json(F.struct(*keys), opts).cast("binary").alias("key"),
                       value.alias("value"))


def numbered_records(records: DataFrame, topic: str, partitions: int, batch_id: int) -> DataFrame:
    """Topic-record rows for one write: partition by key hash, offsets rising per partition.

    Offsets are the batch id in the high 32 bits and the record's rank within its
    partition in the low bits, so later batches always follow earlier ones.
    """
    with_part = records.withColumn("partition", key_partition(F.col("key"), partitions))
    rank = F.row_number().over(Window.partitionBy("partition").orderBy("key"))
    return with_part.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.lit(batch_id).cast("bigint") * F.lit(1 << 32) + rank).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def write_record_files(records: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of records under ``path``, replacing an earlier attempt of the batch."""
    records.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch-{batch_id:012d}")


def _stored(fs: FileSystem, path: str, kind: str) -> dict[int, str]:
    """Complete folders ``<kind>-<batch>`` below ``path``, by batch."""
    names = [name for name in fs.list_names(path) if name.startswith(f"{kind}-")]
    return {int(name[len(kind) + 1:]): f"{path}/{name}" for name in sorted(names) if fs.exists(f"{path}/{name}/_SUCCESS")}


def _read_up_to(spark: SparkSession, path: str, last: int | None = None) -> DataFrame:
    """The latest snapshot and the batches after it, up to batch ``last``."""
    path = path.rstrip("/")
    fs = FileSystem(spark, path)
    snapshots = [(b, p) for b, p in _stored(fs, f"{path}/snapshots", "upto").items() if last is None or b <= last]
    start, folders = (snapshots[-1][0], [snapshots[-1][1]]) if snapshots else (-1, [])
    # Folders of batches that a snapshot covers aren't opened.
    later = {int(name[6:]): f"{path}/{name}" for name in fs.list_names(path) if name.startswith("batch-")}
    folders += [p for b, p in sorted(later.items()) if b > start and (last is None or b <= last) and fs.exists(f"{p}/_SUCCESS")]
    return spark.read.schema(TOPIC_RECORD).parquet(*folders) if folders else spark.createDataFrame([], TOPIC_RECORD)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Records written by ``write_record_files``, those superseded before the latest snapshot left out."""
    return _read_up_to(spark, path)


def compact_record_files(spark: SparkSession, path: str, key_schema: str) -> int | None:
    """Store the last record of every key as a snapshot, and return the last batch it covers.

    Deleted keys are left out. The newest batch is too, since a restarted job may write it again. Batches stay as
    they are, so readers that have begun are not disturbed, and a stop midway leaves the earlier snapshot in use.
    """
    path = path.rstrip("/")
    fs = FileSystem(spark, path)
    covered = sorted(int(name[6:]) for name in fs.list_names(path) if name.startswith("batch-"))[:-1]
    if not covered:
        return None
    target = f"{path}/snapshots/upto-{covered[-1]:012d}"
    if not fs.exists(f"{target}/_SUCCESS"):
        records = _read_up_to(spark, path, covered[-1])
        last = F.max_by(F.struct(*records.columns), F.struct("offset", "partition")).alias("last")
        key = F.from_json(F.col("key").cast("string"), key_schema).alias("_key")
        (records.select("*", key).groupBy("_key").agg(last).where("last.value IS NOT NULL").select("last.*")
         .write.mode("overwrite").parquet(target))
    return covered[-1]


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write records to a Kafka topic; the producer partitions by key."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def decoded_row(value: Column, value_schema: str) -> Column:
    """A record's JSON value as a struct. Writers may leave raw tabs and the like inside strings."""
    return F.from_json(value.cast("string"), value_schema, {"allowUnquotedControlChars": "true"})


def keyed_records(records: DataFrame, key_schema: str, value_schema: str, key_field: str) -> DataFrame:
    """Every record of a keyed topic: the key field from its JSON key, partition, offset, timestamp,
    ``value`` and ``row`` (NULL for a delete)."""
    key = F.from_json(F.col("key").cast("string"), key_schema)[key_field]
    return (records.select(key.alias(key_field), "partition", "offset", "timestamp", "value",
                           decoded_row(F.col("value"), value_schema).alias("row"))
            .where(F.col(key_field).isNotNull()))


def upsert_topic_table(records: DataFrame, key_schema: str, value_schema: str,
                       key_field: str) -> DataFrame:
    """A keyed upsert topic read as a table: last record per key wins, NULL value deletes.

    The key is decoded from its JSON, so keys that differ only in spacing are one key.
    Write order is offset order within the key's partition. The key column of the
    result comes from the key; the other columns from the JSON value.
    """
    last = F.max_by(F.struct("value"), F.struct("offset", "partition"))
    latest = (keyed_records(records, key_schema, value_schema, key_field)
              .groupBy(key_field).agg(last.alias("_r")).where(F.col("_r.value").isNotNull()))
    return latest.select(key_field, decoded_row(F.col("_r.value"), value_schema).alias("_v")).select(
        key_field, *[F.col(f"_v.{c}") for c in _field_names(value_schema) if c != key_field])


def _field_names(ddl: str) -> list[str]:
    from pyspark.sql.types import StructType
    return [f.name for f in StructType.fromDDL(ddl).fields]
