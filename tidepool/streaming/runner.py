"""Starting streaming queries with a checkpoint and a trigger, and waiting for bounded runs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def state_partitions(df: DataFrame, partitions: int | None):
    """Start a query with ``partitions`` shuffle (and state-store) partitions.

    A streaming query fixes its number of state partitions at its first start and
    keeps it in the checkpoint. The default is the cluster's parallelism, so each
    core holds one state partition; the caller's session setting is restored once the
    query has started.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def apply_trigger(writer, trigger: str | None):
    """``None`` or ``'available_now'`` runs until the input present at start is done;
    ``'once'`` runs one batch; any other text is a processing-time interval such as
    ``'10 seconds'``."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None, trigger: str | None = None,
                   options: dict | None = None, query_name: str | None = None,
                   partitions: int | None = None) -> StreamingQuery:
    """Append a stream to files with the file sink, exactly once for readers of ``path``.

    The sink's metadata log lists the files of committed batches; readers that read
    ``path`` see only those, so a restarted batch never shows twice.
    """
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if query_name:
        w = w.queryName(query_name)
    with state_partitions(df, partitions):
        return apply_trigger(w, trigger).start(path)


def start_foreach_batch(df: DataFrame, handler, checkpoint: str, trigger: str | None = None,
                        output_mode: str = "append", query_name: str | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    w = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .outputMode(output_mode))
    if query_name:
        w = w.queryName(query_name)
    with state_partitions(df, partitions):
        return apply_trigger(w, trigger).start()


def wait(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded run to finish and re-raise its failure, if any."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query
