"""Text line streams: landed line files read as a stream, upper-cased while metered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session as S
from ..functions.text import upper_full
from ..sources.lines import line_files
from ..streaming import metrics as M
from ..streaming.runner import start_foreach_batch, start_to_files, wait
from ..tables import stream_path


def line_stream_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the stream, exactly as stored, landed and read back."""
    run = S.fresh_dir(spark, "line-stream-scan")
    lines = line_files(spark, stream_path(root, "text_lines"))
    wait(start_to_files(lines, f"{run}/lines", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/lines")


def metered_upper_handler(spark: SparkSession, out: str, metrics: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select(upper_full(batch["value"]).alias("value")).write.mode("overwrite").parquet(
            f"{out.rstrip('/')}/batch={batch_id}")
        M.save_batch_counts(batch, batch_id, metrics)
        batch.unpersist()
    return handle


def start_metered_upper(spark: SparkSession, lines: DataFrame, out: str, metrics: str,
                        checkpoint: str, trigger: str | None = None):
    """Upper-case every line while counting lines: a counter +1 and a gauge +2 per line."""
    handler = metered_upper_handler(spark, out, metrics)
    return start_foreach_batch(M.observed(lines), handler, checkpoint, trigger=trigger)


def metered_uppercase_lines(spark: SparkSession, root: str) -> DataFrame:
    run = S.fresh_dir(spark, "metered-uppercase")
    wait(start_metered_upper(spark, line_files(spark, stream_path(root, "text_lines")),
                             f"{run}/upper", f"{run}/metrics", f"{run}/checkpoint"))
    return spark.read.schema("value string").parquet(f"{run}/upper").select("value")


def line_stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    run = S.fresh_dir(spark, "line-stream-metrics")
    wait(start_metered_upper(spark, line_files(spark, stream_path(root, "text_lines")),
                             f"{run}/upper", f"{run}/metrics", f"{run}/checkpoint"))
    return M.totals(spark, f"{run}/metrics")
