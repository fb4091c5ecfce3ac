"""Query-wide counters for streams: per-batch counts saved by batch id, summed on read.

``df.observe`` reports a batch's counts in the query progress; to keep totals that
cover every micro-batch and survive a restart, each batch's counts are also written
under its batch id (replacing an earlier attempt) and added up when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def observed(df: DataFrame, name: str = "line_metrics") -> DataFrame:
    """The stream with a counter (+1 per row) and a gauge (+2 per row) in its progress."""
    return df.observe(name, F.count(F.lit(1)).alias("counter"),
                      F.sum(F.lit(2)).cast("bigint").alias("gauge"))


def save_batch_counts(batch: DataFrame, batch_id: int, path: str) -> None:
    counts = batch.agg(F.count(F.lit(1)).alias("counter"),
                       (F.count(F.lit(1)) * 2).alias("gauge"))
    counts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    per_batch = spark.read.schema("counter bigint, gauge bigint, batch bigint").parquet(path)
    return per_batch.agg(F.coalesce(F.sum("counter"), F.lit(0)).cast("bigint").alias("counter"),
                         F.coalesce(F.sum("gauge"), F.lit(0)).cast("bigint").alias("gauge"))
