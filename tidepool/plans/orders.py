"""Order-log jobs: topic scan, JSON ingest, hourly landing with partition commit,
running counts, watermarks, late rows and event-time aggregates.

The order log is a topic of JSON payloads ``{"user_id", "order_amount", "log_ts"}``.
"""

from __future__ import annotations

from collections import defaultdict
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as S
from ..functions.json_payload import accepted_orders, rejected_orders
from ..operators import orders as O
from ..operators.as_of import latest_at
from ..sources.topic import distinct_records, landed_records, spread, typed_records
from ..streaming import partition_commit as PC
from ..streaming.compaction import finish_merges, merge_files, merged_hours
from ..streaming.runner import start_foreach_batch, start_to_files, wait
from ..streaming.seen_offsets import SeenOffsets
from ..sinks.files import FileSystem, move_batch_files
from ..sinks.topic import keyed_records
from ..tables import stream_path, table_path, utc_wall_clock

ORDER_TOPIC = "order_topic"
LANDED_SCHEMA = "user_id string, order_amount double, dt string, hr string"
WATERMARK_LAG_S = 5
COMMIT_DELAY_S = 5


# ---------------------------------------------------------------- inputs

def order_records(spark: SparkSession, root: str) -> DataFrame:
    """Order-topic records as stored, copies included, spread for decoding."""
    return spread(landed_records(spark, table_path(root, ORDER_TOPIC)))


def order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted order rows, each record once: partition, offset, user_id, order_amount, log_ts."""
    return accepted_orders(order_records(spark, root))


# ---------------------------------------------------------------- batch queries

def order_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    return order_rows(spark, root)


def order_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_orders(order_records(spark, root))


def order_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    return O.hourly_totals(order_rows(spark, root))


def order_amount_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Hourly order totals per sales channel."""
    return O.channel_totals(accepted_orders(order_records(spark, root), channel=True))


def order_profile_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the member's profile as it stood at the order's event time."""
    records = landed_records(spark, table_path(root, "profile_topic"))
    profiles = keyed_records(records, "user_id bigint", "user_name string, item_id bigint, behavior string", "user_id")
    states = profiles.select(F.col("user_id").cast("string").alias("user_id"), "offset",
                             utc_wall_clock(F.col("timestamp")).alias("log_ts"), F.col("row").alias("state"))
    found = latest_at(order_rows(spark, root), states, "user_id", "log_ts", "offset")
    return found.select("partition", "offset", "user_id", "order_amount", "log_ts", "state.*")


def order_hourly_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return O.hourly_users_estimate(order_rows(spark, root))


def order_user_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return O.user_daily_totals(order_rows(spark, root))


def order_top_users(spark: SparkSession, root: str) -> DataFrame:
    return O.top_users(order_rows(spark, root), 10)


def order_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return O.late_rows(order_rows(spark, root), WATERMARK_LAG_S)


# ---------------------------------------------------------------- streams

def order_topic_scan(spark: SparkSession, root: str) -> DataFrame:
    """The topic read as a stream from the earliest offsets, landed exactly once, read back.

    A restart with the same checkpoint resumes after the last committed offsets.
    """
    run = S.fresh_dir(spark, "order-topic-scan")
    stream = landed_records(spark, stream_path(root, ORDER_TOPIC), stream=True)
    q = start_to_files(typed_records(distinct_records(stream)), f"{run}/records",
                       f"{run}/checkpoint")
    wait(q)
    return spark.read.parquet(f"{run}/records")


def order_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Orders per user kept by a streaming aggregate; the last update of each user is read back.

    Each micro-batch emits the users whose counts changed (update mode); the state
    store keeps the counts, so a restart from the checkpoint does not count twice.
    """
    run = S.fresh_dir(spark, "order-running-count")
    stream = landed_records(spark, stream_path(root, ORDER_TOPIC), stream=True)
    counts = O.running_count(accepted_orders(distinct_records(stream), dedupe=False))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{run}/updates/batch_id={batch_id}")

    wait(start_foreach_batch(counts, land, f"{run}/checkpoint", output_mode="update"))
    updates = spark.read.parquet(f"{run}/updates")
    last = F.max_by(F.col("order_count"), F.col("batch_id"))
    return updates.groupBy("user_id").agg(last.alias("order_count"))


def order_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Watermark report of the order stream after all input, kept by a streaming aggregate."""
    run = S.fresh_dir(spark, "order-watermark")
    stream = landed_records(spark, stream_path(root, ORDER_TOPIC), stream=True)
    summary = O.watermark_summary(accepted_orders(distinct_records(stream), dedupe=False),
                                  WATERMARK_LAG_S)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/summary")

    wait(start_foreach_batch(summary, land, f"{run}/checkpoint", output_mode="complete"))
    return spark.read.parquet(f"{run}/summary")


# ---------------------------------------------------------------- hourly landing

def create_landing_table(spark: SparkSession, table: str, path: str) -> None:
    """Create the partitioned Parquet table if absent; an existing table is kept."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LANDED_SCHEMA}) USING parquet "
              f"PARTITIONED BY (dt, hr) LOCATION '{path}'")


def landing_rows(records: DataFrame) -> DataFrame:
    """Accepted rows, each record once, with their hour partition."""
    rows = O.with_hour_partition(accepted_orders(records))
    return rows.select("user_id", "order_amount", "dt", "hr", "log_ts", "partition", "offset")


ROWS_PER_FILE = 5_000_000
MERGED_ROWS_PER_FILE = 10_000_000
# Held by a batch while it lands files below a path, and by a backfill of the same table.
LANDING: defaultdict[str, Lock] = defaultdict(Lock)


def one_task_per_file(rows: DataFrame, sizes: list[tuple[str | None, str | None, int]],
                      rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``rows`` dealt out so that each hour is written as few files.

    ``sizes`` has the rows of each hour. An hour of up to ``rows_per_file`` rows goes to one task, a
    larger one to as many hash buckets as it needs. The rows of an hour thus never depend on how Spark
    plans the exchange.
    """
    spark = rows.sparkSession
    large = [(dt, hr, -(-n // rows_per_file)) for dt, hr, n in sizes if n > rows_per_file]
    files = len(sizes) - len(large) + sum(n for *_, n in large)
    bucket = F.lit(0)
    if large:
        # At most one row per rows_per_file rows of the batch.
        table = F.broadcast(spark.createDataFrame(large, "_dt string, _hr string, _buckets int"))
        rows = rows.join(table, F.col("dt").eqNullSafe(F.col("_dt")) & F.col("hr").eqNullSafe(F.col("_hr")), "left")
        bucket = F.pmod(F.xxhash64("partition", "offset"), F.coalesce("_buckets", F.lit(1)))
    tasks = max(1, min(files, spark.sparkContext.defaultParallelism))
    return rows.repartition(tasks, "dt", "hr", bucket)


def landed_offsets(spark: SparkSession, checkpoint: str) -> SeenOffsets:
    """The records that the landing job with this checkpoint has processed."""
    return SeenOffsets(spark, f"{checkpoint.rstrip('/')}/landed-offsets")


def landing_batch_handler(spark: SparkSession, table: str, path: str, checkpoint: str,
                          lag_seconds: int = WATERMARK_LAG_S, delay_seconds: int = COMMIT_DELAY_S,
                          after_write=None, rows_per_file: int = ROWS_PER_FILE):
    """The per-batch work of the landing job, as a ``foreachBatch`` handler.

    1. Drop records that an earlier batch has landed, whenever their copies arrive, and decode the others.
    2. Stage the batch's Parquet files by dt/hr, then move them into the table under
       batch-id names, replacing the files of an earlier attempt of this batch.
    3. Keep the batch's offsets, advance the commit watermark, commit the partitions that are due,
       and save the watermark and pending partitions for this batch id.
    """
    offsets = landed_offsets(spark, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> list:
        """Write the batch's new rows; returns the hours with their number of rows and latest time."""
        again = (F.col("dt").isin(_backfilled(spark, checkpoint, batch_id))
                 | F.concat(F.lit("dt="), "dt", F.lit("/hr="), "hr").isin(merged_hours(spark, checkpoint, batch_id)))
        rows = landing_rows(offsets.unseen(spread(batch), batch_id)).where(~F.coalesce(again, F.lit(False))).persist()
        try:
            touched = rows.groupBy("dt", "hr").agg(F.count("*").alias("n"), F.max("log_ts").alias("m")).collect()
            staged = f"{checkpoint.rstrip('/')}/staging/batch-{batch_id:012d}"
            dealt = one_task_per_file(rows, [(r["dt"], r["hr"], r["n"]) for r in touched], rows_per_file)
            (dealt.select("user_id", "order_amount", "dt", "hr")
             .write.mode("overwrite").partitionBy("dt", "hr").parquet(staged))
            move_batch_files(spark, staged, path, batch_id)
            offsets.record(batch, batch_id)
        finally:
            rows.unpersist()
        return touched

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = PC.load_state(spark, checkpoint, before_batch=batch_id)
        with LANDING[path]:
            touched = land(batch, batch_id)
        if after_write is not None:
            after_write(batch_id)
        times = [r["m"] for r in touched if r["m"] is not None]
        if times:
            top = max(times)
            if state.max_event_time is None or top > state.max_event_time:
                state.max_event_time = top
        state.pending = sorted(set(state.pending) | {(r["dt"], r["hr"]) for r in touched},
                               key=lambda p: (p[0] or "", p[1] or ""))
        PC.commit_due(spark, table, path, state, lag_seconds, delay_seconds)
        PC.save_state(spark, checkpoint, batch_id, state)

    return handle


def start_hourly_landing(spark: SparkSession, source: DataFrame, table: str, path: str,
                         checkpoint: str, trigger: str | None = "10 seconds",
                         after_write=None):
    """Start the landing stream: topic records in, hourly partitioned Parquet out.

    ``trigger`` defaults to a batch every 10 s; ``None`` processes what is available
    and stops.
    """
    create_landing_table(spark, table, path)
    with LANDING[path]:
        finish_merges(spark, path, checkpoint)
    handler = landing_batch_handler(spark, table, path, checkpoint, after_write=after_write)
    return start_foreach_batch(source, handler, checkpoint, trigger=trigger)


def flush_pending_partitions(spark: SparkSession, table: str, path: str, checkpoint: str) -> list:
    """Commit every pending time partition, at the end of a bounded run."""
    state = PC.load_state(spark, checkpoint)
    done = PC.commit_due(spark, table, path, state, WATERMARK_LAG_S, COMMIT_DELAY_S, flush=True)
    ids = [int(n.split(".")[0]) for n in FileSystem(spark, PC.state_dir(checkpoint))
           .list_names(PC.state_dir(checkpoint)) if n.endswith(".json")]
    PC.save_state(spark, checkpoint, max(ids) if ids else 0, state)
    return done


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """All landed rows, committed or not, with dt and hr as strings."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def run_landing(spark: SparkSession, root: str, label: str) -> tuple[str, str, str]:
    run = S.fresh_dir(spark, label)
    table = f"landed_orders_{run.rsplit('-', 1)[-1]}"
    source = landed_records(spark, stream_path(root, ORDER_TOPIC), stream=True)
    wait(start_hourly_landing(spark, source, table, f"{run}/table", f"{run}/checkpoint",
                              trigger=None))
    return table, f"{run}/table", f"{run}/checkpoint"


def hourly_order_landing(spark: SparkSession, root: str) -> DataFrame:
    _, path, _ = run_landing(spark, root, "hourly-order-landing")
    return read_landed(spark, path)


def committed_partitions(spark: SparkSession, table: str, path: str) -> list[tuple[str, str]]:
    fs = FileSystem(spark, path)
    return [(dt, hr) for dt, hr in sorted(PC.registered_partitions(spark, table))
            if fs.exists(f"{PC.partition_folder(path, dt, hr)}/_SUCCESS")]


def partition_commits(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Partitions present in the landed table with row counts and commit status."""
    counts = read_landed(spark, path).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("row_count"))
    marks = spark.createDataFrame(committed_partitions(spark, table, path), "_dt string, _hr string").withColumn("_c", F.lit(True))
    return (counts.join(F.broadcast(marks), (F.col("dt") == F.col("_dt")) & (F.col("hr") == F.col("_hr")),
                        "left")
            .select("dt", "hr", "row_count", F.coalesce(F.col("_c"), F.lit(False)).alias("committed")))


def order_partition_commits(spark: SparkSession, root: str) -> DataFrame:
    table, path, _ = run_landing(spark, root, "order-partition-commits")
    return partition_commits(spark, table, path)


def _backfilled(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """Days whose backfill already holds the rows of ``batch_id``, which then only a repeated batch can be."""
    folder = f"{checkpoint.rstrip('/')}/backfills"
    fs = FileSystem(spark, folder)
    return [day for day in fs.list_names(folder) if int(fs.read_text(f"{folder}/{day}")) >= batch_id]


def may_fall_on(day: str) -> Column:
    """False only for records whose payload can't have an event time on ``day``.

    The day stands in the payload as it is, unless some of its characters are escaped.
    """
    text = F.col("value").cast("string")
    return text.contains(day) | text.contains("\\")


def backfill_day(spark: SparkSession, table: str, path: str, checkpoint: str, records: DataFrame, day: str) -> None:
    """Rebuild one day's partitions of the landed table from topic records, in batch.

    Only that day's partitions are replaced; its hours are registered again and get their success markers.
    The landing job may be behind the topic and may run meanwhile in the same application: its next batch
    waits, and only records that it has landed are rebuilt, so that it still lands the others, once.
    """
    with LANDING[path]:
        offsets = landed_offsets(spark, checkpoint)
        last = offsets.latest()
        rows = landing_rows(offsets.seen(spread(records.where(may_fall_on(day))), last + 1)).where(F.col("dt") == day).persist()
        try:
            sizes = [(r["dt"], r["hr"], r["count"]) for r in rows.groupBy("dt", "hr").count().collect()]
            view = f"_backfill_{abs(hash((table, day))) % 10**8}"
            one_task_per_file(rows, sizes).select("user_id", "order_amount", "hr").createOrReplaceTempView(view)
            FileSystem(spark, checkpoint).write_text(f"{checkpoint.rstrip('/')}/backfills/{day}", str(last))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt='{day}', hr) "
                      f"SELECT user_id, order_amount, hr FROM {view}")
            spark.catalog.dropTempView(view)
        finally:
            rows.unpersist()
        PC.commit_partitions(spark, table, path, [(day, hr) for _, hr, _ in sizes])


def order_partition_backfill(spark: SparkSession, root: str, day: str = "2026-03-03") -> DataFrame:
    table, path, checkpoint = run_landing(spark, root, "order-partition-backfill")
    records = landed_records(spark, table_path(root, ORDER_TOPIC))
    backfill_day(spark, table, path, checkpoint, records, day)
    backfill_day(spark, table, path, checkpoint, records, day)
    return read_landed(spark, path)


def compact_landed(spark: SparkSession, table: str, path: str, checkpoint: str,
                   rows_per_file: int = MERGED_ROWS_PER_FILE) -> list[tuple[str, str]]:
    """Merge the files of every committed hour into as few as ``rows_per_file`` allows.

    The landing job may run meanwhile in the same application: its next batch waits. A second run
    finds nothing to do. Returns the hours that were rewritten.
    """
    with LANDING[path]:
        finish_merges(spark, path, checkpoint)
        done = merge_files(spark, path, checkpoint, LANDED_SCHEMA, committed_partitions(spark, table, path),
                           landed_offsets(spark, checkpoint).latest(), rows_per_file)
    spark.catalog.refreshTable(table)
    return done


def order_partition_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rows, amount and data files of every committed hour after compaction."""
    table, path, checkpoint = run_landing(spark, root, "order-partition-compaction")
    compact_landed(spark, table, path, checkpoint)
    committed = spark.createDataFrame(committed_partitions(spark, table, path), "dt string, hr string")
    return (read_landed(spark, path).select("*", F.col("_metadata.file_path").alias("file"))
            .groupBy("dt", "hr", "file").agg(F.count("*").alias("n"), F.sum("order_amount").alias("amount"))
            .groupBy("dt", "hr").agg(F.sum("n").alias("row_count"), F.sum("amount").alias("amount_sum"), F.count("*").alias("files"))
            .join(committed, ["dt", "hr"], "left_semi"))
