"""Which topic records a stream has processed, at one bit per record.

The offsets of every micro-batch are kept as bitmaps, one per topic partition and block of offsets.
A later batch drops the records that an earlier one has processed, however much later a copy arrives,
and other jobs can ask what the stream has processed so far. A batch reads only the
blocks that its own offsets fall into, and a repeated batch replaces its own bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.files import FileSystem

BLOCK = ["topic", "partition", "block"]
SCHEMA = "topic string, partition int, block bigint, bits binary, batch bigint"


def _bit(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


class SeenOffsets:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def record(self, records: DataFrame, batch_id: int) -> None:
        """Keep the offsets of a batch."""
        (records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block"))
         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
         .sort(*BLOCK).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}"))

    def latest(self) -> int:
        """The last batch that is kept, -1 if there is none."""
        names = FileSystem(self.spark, self.path).list_names(self.path)
        return max((int(name[6:]) for name in names if name.startswith("batch=")), default=-1)

    def _marked(self, records: DataFrame, before: int) -> DataFrame | None:
        """``records`` with ``_seen``: whether a batch before ``before`` has processed them."""
        if not FileSystem(self.spark, self.path).exists(self.path):
            return None
        bitmaps = self.spark.read.schema(SCHEMA).parquet(self.path).where(F.col("batch") < before)
        own = records.select(F.bitmap_bucket_number("offset").alias("block"))
        low, high = own.agg(F.min("block"), F.max("block")).first()
        if low is None or bitmaps.isEmpty():
            return None
        known = (bitmaps.where(F.col("block").between(low, high)).groupBy(*BLOCK)
                 .agg(F.bitmap_or_agg("bits").alias("_bits")).withColumnRenamed("block", "_block"))
        return (records.withColumn("_block", F.bitmap_bucket_number("offset")).join(known, ["topic", "partition", "_block"], "left")
                .withColumn("_seen", F.coalesce(_bit(F.col("_bits"), F.bitmap_bit_position("offset")), F.lit(False))))

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records that no batch before ``batch_id`` has processed. Copies within ``records`` stay."""
        marked = self._marked(records, batch_id)
        return records if marked is None else marked.where("NOT _seen").select(*records.columns)

    def seen(self, records: DataFrame, before: int) -> DataFrame:
        """Records that a batch before ``before`` has processed."""
        marked = self._marked(records, before)
        return records.limit(0) if marked is None else marked.where("_seen").select(*records.columns)
