"""User and behavior line jobs: parsing with quarantine, orphan report, the unbounded
left join of the two line streams, and the latest behavior per user kept in a keyed
upsert topic.

Lines arrive as ``(seq, line)`` with a rising arrival number ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as S
from ..functions import delimited as D
from ..operators import lines as L
from ..sinks import topic as K
from ..sinks.files import FileSystem
from ..streaming.latest_values import latest_record_stream, tagged_values
from ..streaming.named_query import current_result, start_sql_over_stream
from ..streaming.runner import start_foreach_batch, wait
from ..tables import NUMBERED_LINE, TOPIC_RECORD, stream_path, table_path

USER_BEHAVIOR = "user_id bigint, user_name string, item_id bigint, behavior string"
PROFILE_KEY = "user_id bigint"
TOPIC_PARTITIONS = 8


def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(NUMBERED_LINE).parquet(table_path(root, name))


# ---------------------------------------------------------------- batch queries

def user_line_parse(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_user_lines(_lines(spark, root, "user_lines"))


def behavior_line_parse(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_behavior_lines(_lines(spark, root, "behavior_lines"))


def delimited_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return D.line_rejects(_lines(spark, root, "user_lines"), _lines(spark, root, "behavior_lines"))


def behavior_orphans(spark: SparkSession, root: str) -> DataFrame:
    return L.behavior_orphans(user_line_parse(spark, root), behavior_line_parse(spark, root))


def profile_topic_scan(spark: SparkSession, root: str) -> DataFrame:
    records = spark.read.schema(TOPIC_RECORD).parquet(table_path(root, "profile_topic"))
    return K.upsert_topic_table(records, PROFILE_KEY, USER_BEHAVIOR, "user_id")


# ---------------------------------------------------------------- line streams

def tagged_line_streams(spark: SparkSession, user_path: str, behavior_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Both line streams as one stream of ``(kind, seq, line)``."""
    def read(path):
        r = spark.readStream.schema(NUMBERED_LINE)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return r.parquet(path)
    users = read(user_path).withColumn("kind", F.lit("user"))
    behaviors = read(behavior_path).withColumn("kind", F.lit("behavior"))
    return users.unionByName(behaviors)


def _split(batch: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    lines = batch.select("kind", "seq", "line")
    users = D.parse_user_lines(lines.where(F.col("kind") == "user").drop("kind"), mode)
    behaviors = D.parse_behavior_lines(lines.where(F.col("kind") == "behavior").drop("kind"), mode)
    return users, behaviors


PAIR = ("user_seq bigint, user_id bigint, user_name string, behavior_seq bigint, "
        "item_id bigint, behavior string, sign int")


JOIN_BUCKETS = 64


class BucketedRows:
    """Rows of earlier batches, stored by a hash of ``user_id``, so that a batch reads only its users' buckets.

    The number of buckets is fixed when the first batch is written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int):
        self.spark, self.path, self.schema = spark, path, schema
        self.fs = FileSystem(spark, path)
        kept = f"{path}/_buckets"
        if not self.fs.exists(kept):
            self.fs.write_text(kept, str(buckets))
        self.buckets = int(self.fs.read_text(kept))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def earlier(self, users: DataFrame, batch_id: int) -> DataFrame:
        """Rows of batches before ``batch_id`` in the buckets that ``users`` fall into."""
        wanted = {f"bucket={r[0]}" for r in users.select(self.bucket()).distinct().collect()}
        paths = [f"{self.path}/{name}" for name in self.fs.list_names(self.path) if name in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(f"{self.schema}, bucket int, batch int").option("basePath", self.path).parquet(*paths)
                .where(F.col("batch") < batch_id).drop("bucket", "batch"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; a repeated batch replaces its own."""
        (rows.withColumn("bucket", self.bucket()).withColumn("batch", F.lit(batch_id)).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(self.path))


def left_join_batch_handler(spark: SparkSession, state: str, out: str, mode: str = "drop", buckets: int = JOIN_BUCKETS):
    """Per-batch work of the unbounded left join, emitting signed change rows.

    Valid lines are kept in buckets of users. New users are joined with
    all behaviors so far and new behaviors with all earlier users; only the buckets of the batch's
    users are read. A user line with no behavior yet gives a NULL-padded row (+1), withdrawn (-1) in the batch where
    the user's first behavior arrives. Each batch's changes and state replace those
    of an earlier attempt of the batch.
    """
    state = state.rstrip("/")
    kept_users = BucketedRows(spark, f"{state}/users", "seq bigint, user_id bigint, user_name string", buckets)
    kept_behaviors = BucketedRows(spark, f"{state}/behaviors", "seq bigint, user_id bigint, item_id bigint, behavior string", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        users, behaviors = _split(batch, mode)
        users = users.persist()
        behaviors = behaviors.persist()
        both = users.select("user_id").union(behaviors.select("user_id"))
        old_u = kept_users.earlier(behaviors, batch_id)
        old_b = kept_behaviors.earlier(both, batch_id)
        all_b = old_b.unionByName(behaviors)
        # New user lines against every behavior so far: matched pairs and padded rows.
        new_users = L.user_behavior_left_join(users, all_b)
        # Earlier user lines against the new behaviors: matched pairs only.
        later = (L.user_behavior_left_join(old_u, behaviors)
                 .where(F.col("behavior_seq").isNotNull()))
        had = old_b.select("user_id").distinct()
        first_time = (behaviors.select("user_id").distinct().join(had, "user_id", "left_anti"))
        withdrawn = (old_u.join(first_time, "user_id", "left_semi")
                     .select(F.col("seq").alias("user_seq"), "user_id", "user_name",
                             F.lit(None).cast("bigint").alias("behavior_seq"),
                             F.lit(None).cast("bigint").alias("item_id"),
                             F.lit(None).cast("string").alias("behavior")))
        changes = (new_users.withColumn("sign", F.lit(1))
                   .unionByName(later.withColumn("sign", F.lit(1)))
                   .unionByName(withdrawn.withColumn("sign", F.lit(-1))))
        changes.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")
        kept_users.write(users, batch_id)
        kept_behaviors.write(behaviors, batch_id)
        users.unpersist()
        behaviors.unpersist()

    return handle


def net_join_rows(spark: SparkSession, out: str) -> DataFrame:
    """The join result as of the last batch: change rows netted per pair."""
    cols = ["user_seq", "user_id", "user_name", "behavior_seq", "item_id", "behavior"]
    changes = spark.read.schema(f"{PAIR}, batch int").parquet(out)
    net = changes.groupBy(*cols).agg(F.sum("sign").alias("n")).where(F.col("n") > 0)
    return net.select(*cols, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_i")).drop("_i")


def user_behavior_left_join(spark: SparkSession, root: str) -> DataFrame:
    run = S.fresh_dir(spark, "user-behavior-left-join")
    source = tagged_line_streams(spark, stream_path(root, "user_lines"),
                                 stream_path(root, "behavior_lines"))
    handler = left_join_batch_handler(spark, f"{run}/state", f"{run}/changes")
    wait(start_foreach_batch(source, handler, f"{run}/checkpoint", trigger=None))
    return net_join_rows(spark, f"{run}/changes")


# ---------------------------------------------------------------- SQL over the behavior stream

ITEM_VIEW_BUY_COUNTS = """
SELECT itemId AS item_id, COUNT(*) AS events,
       COUNT_IF(LOWER(TRIM(behavior)) = 'view') AS views,
       COUNT_IF(LOWER(TRIM(behavior)) = 'buy') AS buys
FROM behavior_table GROUP BY itemId
"""


def behavior_table_stream(lines: DataFrame) -> DataFrame:
    """Valid behavior lines under the column names that queries use: userId, itemId, behavior."""
    return D.parse_behavior_lines(lines).select(F.col("user_id").alias("userId"),
                                                F.col("item_id").alias("itemId"), "behavior")


def item_view_buy_counts(spark: SparkSession, root: str, sql: str = ITEM_VIEW_BUY_COUNTS) -> DataFrame:
    """Views and purchases per item, kept current by a SQL query over the stream ``behavior_table``."""
    run = S.fresh_dir(spark, "item-view-buy-counts")
    lines = spark.readStream.schema(NUMBERED_LINE).parquet(stream_path(root, "behavior_lines"))
    wait(start_sql_over_stream(behavior_table_stream(lines), "behavior_table", sql, f"{run}/counts",
                               f"{run}/checkpoint"))
    return current_result(spark, f"{run}/counts", ["item_id"])


# ---------------------------------------------------------------- latest behavior topic

def read_keyed_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    return K.upsert_topic_table(K.read_record_files(spark, topic_path), PROFILE_KEY, USER_BEHAVIOR, "user_id")


def start_latest_behavior_topic(spark: SparkSession, source: DataFrame, topic_path: str,
                                checkpoint: str, topic: str = "user_behavior",
                                partitions: int = TOPIC_PARTITIONS, mode: str = "drop",
                                kafka: dict | None = None, trigger: str | None = None,
                                compact_every: int = 100):
    """The latest-behavior job: tagged line streams in, keyed upsert topic out.

    Per-user state lives in the stream's state store; each batch writes one record
    per changed user, keyed by JSON ``{user_id}`` and routed to one partition per key.
    Record files get a snapshot after every ``compact_every`` batches, so that reads don't scan all of them.
    """
    parsed_users = D.parse_user_lines(
        source.where(F.col("kind") == "user").select("seq", "line"), mode)
    parsed_behaviors = D.parse_behavior_lines(
        source.where(F.col("kind") == "behavior").select("seq", "line"), mode)
    records = latest_record_stream(tagged_values(parsed_users, parsed_behaviors))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = K.upsert_records(batch.select("user_id", "user_name", "item_id", "behavior"),
                               ["user_id"])
        if kafka:
            K.write_kafka(out, kafka["bootstrap_servers"], topic)
        else:
            K.write_record_files(K.numbered_records(out, topic, partitions, batch_id),
                                 topic_path, batch_id)
            if (batch_id + 1) % compact_every == 0:
                K.compact_record_files(spark, topic_path, PROFILE_KEY)

    return start_foreach_batch(records, write, checkpoint, trigger=trigger, output_mode="update")


def latest_behavior_topic(spark: SparkSession, root: str) -> DataFrame:
    run = S.fresh_dir(spark, "latest-behavior-topic")
    source = tagged_line_streams(spark, stream_path(root, "user_lines"),
                                 stream_path(root, "behavior_lines"))
    wait(start_latest_behavior_topic(spark, source, f"{run}/topic", f"{run}/checkpoint"))
    return read_keyed_topic(spark, f"{run}/topic")
