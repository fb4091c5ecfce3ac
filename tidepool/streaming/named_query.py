"""SQL over a stream that is registered under a name, with its result kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .runner import start_foreach_batch


def start_sql_over_stream(stream: DataFrame, name: str, sql: str, path: str, checkpoint: str,
                          trigger: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Register ``stream`` as the view ``name`` and run the aggregating query ``sql`` over it.

    Each micro-batch writes the result rows it changed to its own folder under ``path``; a
    batch that is run again replaces its folder. ``current_result`` reads the result.
    """
    stream.createOrReplaceTempView(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return start_foreach_batch(stream.sparkSession.sql(sql), write, checkpoint, trigger=trigger,
                               output_mode="update", partitions=partitions)


def current_result(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row of every key among the changes written by ``start_sql_over_stream``."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_row.*")
