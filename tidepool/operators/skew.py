"""Equi-joins that stay balanced when one key holds a large share of a side.

Keys whose row count on the wide side exceeds a threshold are split into salt
buckets: the wide side's rows of a hot key are spread over the buckets by a hash
of a row column, and the narrow side's rows of that key are copied into every
bucket. Other keys use a single bucket. The threshold is raised with the size of
the wide side so that at most ``MAX_HOT_KEYS`` keys can exceed it; the hot-key
table therefore has a proven size bound and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 20_000


def salted_inner_join(narrow: DataFrame, wide: DataFrame, key: str, spread_by: str,
                      hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner join of ``narrow`` and ``wide`` on ``key`` with hot keys split into buckets.

    ``spread_by`` is a column of ``wide`` that varies within a key (a sequence number).
    Both inputs keep their columns; the key appears once. NULL keys never match.
    """
    # No more than total / threshold keys can exceed the threshold.
    threshold = max(hot_rows, -(-wide.count() // MAX_HOT_KEYS))
    hot = (wide.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > threshold)
           .select(F.col(key).alias("_hk"),
                   F.ceil(F.col("_n") / threshold).cast("int").alias("_buckets")))
    hot = F.broadcast(hot)
    w = (wide.join(hot, F.col(key) == F.col("_hk"), "left")
         .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
             F.pmod(F.xxhash64(F.col(spread_by)), F.col("_buckets")).cast("int")))
         .drop("_hk", "_buckets"))
    n = (narrow.join(hot, F.col(key) == F.col("_hk"), "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0),
                                                   F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
         .drop("_hk", "_buckets"))
    return n.join(w, [key, "_salt"], "inner").drop("_salt")
