"""Exact duplicates by stateful streaming over text digests.

Digests of the documents land in a folder, and a stream keeps one state row per digest on
the executors' disks, without expiry: how many documents have it, and the identifier and file of
the one to keep. Documents whose digest is hit more than once are compared by their full text.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..streaming.runner import start_foreach_batch, wait
from .shared import saved

BLANKS = " \t\n\x0b\x0c\r"
# Keyed state in RocksDB, without reserving some MB of disk for each partition in advance.
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def bare_text(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_keepers(digests: DataFrame, out: str, checkpoint: str, partitions: int | None = None):
    """Start the stream that keeps, per digest, the group's size and the document to keep.

    ``digests`` is a stream of ``digest, doc_id, n_chars, place``. Each batch writes the state rows it
    changed to ``<out>/batch=<id>``; a repeated batch replaces its own rows. Restarted with the same
    ``checkpoint``, it goes on with documents that landed since.
    """
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.isnull("doc_id").alias("unnamed"), "doc_id", "place"))
    state = (digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
             .select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.place").alias("keep_place")))

    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    spark = digests.sparkSession
    with _state_on_disk(spark):
        return start_foreach_batch(state, write, checkpoint, "available_now", "update",
                                   partitions=partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))


def latest_keepers(spark: SparkSession, out: str) -> DataFrame:
    """``digest, group_size, keep_id, keep_place`` after the last batch."""
    columns = ["group_size", "keep_id", "keep_place"]
    return (spark.read.parquet(out).groupBy("digest")
            .agg(F.max_by(F.struct(*columns), "batch").alias("last")).select("digest", "last.*"))


def exact_duplicates(docs: DataFrame, digest=lambda text: F.unhex(F.sha2(text, 256))) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest, keep_place`` of every row of ``docs``.

    Texts are equal when they are the same without ASCII white space; null counts as empty. Of
    equal texts the longest original stays, then the smallest ``doc_id``. ``doc_id`` identifies a
    document: repeated rows all count in ``group_size`` and are kept or dropped together. An
    empty table gives an empty result; other columns are ignored.

    Should different texts share a digest, they are told apart by their full text.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "exact-dedup")
    digests = docs.select(digest(bare_text(F.col("text"))).alias("digest"), "doc_id",
                          F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), F.input_file_name().alias("place"))
    digests.write.parquet(f"{root}/digests")
    landed = spark.readStream.schema(digests.schema).parquet(f"{root}/digests")
    wait(start_keepers(landed, f"{root}/keepers", f"{root}/checkpoint"))
    digests = spark.read.schema(digests.schema).parquet(f"{root}/digests")
    if digests.isEmpty():
        return digests.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), "digest", F.col("place").alias("keep_place"))
    keepers = saved(latest_keepers(spark, f"{root}/keepers"), "keepers")
    clashes = _clashes(docs, digests, keepers, digest)
    found = digests.join(keepers, "digest")
    if not clashes.isEmpty():
        apart = (docs.select("doc_id", bare_text(F.col("text")).alias("bare"), F.length("text").alias("n_chars"),
                             F.input_file_name().alias("place"))
                 .withColumn("digest", digest(F.col("bare"))).join(clashes, "digest", "left_semi"))
        classes = apart.groupBy("digest", "bare").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct((-F.coalesce("n_chars", F.lit(0))).alias("order"), F.isnull("doc_id").alias("unnamed"),
                           "doc_id", "place")).alias("best"))
        apart = (apart.join(classes, ["digest", "bare"])
                 .select("digest", "doc_id", "n_chars", "place", "group_size",
                         F.col("best.doc_id").alias("keep_id"), F.col("best.place").alias("keep_place")))
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "digest", "keep_place")


def _clashes(docs: DataFrame, digests: DataFrame, keepers: DataFrame, digest) -> DataFrame:
    """Digests that stand for more than one text, found by comparing the full texts of all hits.

    The smallest and the largest text of a group are equal only if all are; both are
    combined within each task first, so a large group of copies sends few rows.
    """
    # The hits grow with the corpus, so they are merged with the texts whatever their number.
    hits = (digests.join(keepers.where("group_size > 1").select("digest"), "digest", "left_semi")
            .select("doc_id").distinct().hint("merge"))
    texts = docs.select("doc_id", "text").join(hits, "doc_id", "left_semi").select(bare_text(F.col("text")).alias("bare"))
    groups = (texts.select(digest(F.col("bare")).alias("digest"), "bare").groupBy("digest")
              .agg(F.min("bare").alias("low"), F.max("bare").alias("high")))
    return saved(groups.where("low != high").select("digest"), "digest-clashes")
