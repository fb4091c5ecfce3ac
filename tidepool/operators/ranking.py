"""Row numbering within groups, for few large groups as well as many small ones.

``top_n`` keeps the first rows of every group with ``row_number`` and a filter;
Spark turns that into a per-partition group limit before the shuffle, so only N
rows per group and partition are exchanged.

``number_within_groups`` numbers every row. A window partitioned by the group
would sort a large group in one task, so instead the rows are range-partitioned
on (group, order), sorted within each partition, counted per partition and group,
and numbered from a running count carried across partitions. The carried counts
form a table of one row per partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Largest per-partition count table that is broadcast to the numbering join.
BROADCAST_ROWS = 200_000


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rn: str = "rn") -> DataFrame:
    """Rows ranked 1..n within each group, with ``rn`` as BIGINT."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rn, F.row_number().over(w))
            .where(F.col(rn) <= n)
            .withColumn(rn, F.col(rn).cast("bigint")))


def number_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                         rn: str = "rn", num_partitions: int | None = None) -> DataFrame:
    """Every row numbered 1..k within its group by ``order``; the order must be total."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_last() for g in group_cols] + order
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # Counted and joined below: materialized so the positions are computed once.
    ranged = materialize(ranged)
    counts = (ranged.groupBy("_pid", *group_cols)
              .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    counts = counts.select(*[F.col(c).alias(f"_k_{c}") for c in ["_pid", *group_cols]],
                           "_first", "_before")
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    cond = F.col("_pid") == F.col("_k__pid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_k_{g}"))
    numbered = ranged.join(counts, cond, "inner")
    return (numbered
            .withColumn(rn, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_local", "_first", "_before", *[f"_k_{c}" for c in ["_pid", *group_cols]]))
