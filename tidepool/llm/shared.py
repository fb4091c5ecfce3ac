"""Helpers of the corpus jobs: tables kept in the shared work folder, and text batches in tasks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and return the stored table.

    Cuts the lineage: what reads the result never recomputes ``df``, also after an
    executor is lost.    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, to free disks before a large step.

    It deletes them once no DataFrame refers to them and the driver has collected its garbage, which
    otherwise may take long. The last events of a job hold its plan for a moment.
    """
    time.sleep(1)
    spark.sparkContext._jvm.System.gc()


def first_of_groups(rows: DataFrame, groups: list[str], order: list[Column], n: int, parts: int = 64) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank`` from 1.

    Rows first compete within ``parts`` parts of their group, so that no task sorts a large group.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).alias("_part")
    within = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    best = rows.select("*", part).withColumn("rank", within(*groups, "_part")).where(F.col("rank") <= n).drop("_part")
    return best.withColumn("rank", within(*groups)).where(F.col("rank") <= n)


def picked(rows: DataFrame, group: str, n: int, groups: int = 200) -> DataFrame:
    """``n`` rows of each of the ``groups`` most frequent values of ``group``, chosen by a hash of ``doc_id``.

    Only about twice as many rows as are picked leave the tasks that read them.
    """
    share = (rows.where(F.col(group).isNotNull()).groupBy(group).agg((2.0 * n / F.count("*")).alias("_share"))
             .orderBy("_share", group).limit(groups))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30))
    near = rows.join(F.broadcast(share), group).where(place < F.col("_share") * (1 << 30)).select(*rows.columns)
    return first_of_groups(near, [group], [place, *map(F.col, rows.columns)], n).select(*rows.columns)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``limit`` bytes in ``column`` each.

    A single longer value is a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordPool:
    """Array rows computed once per distinct word and kept for the following batches.

    ``compute`` maps a list of new words to their rows and row counts: each word owns a
    run of rows of one shared array. The pool is emptied before it would hold more than
    ``limit`` words, which bounds a worker's memory.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 200_000):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.rows: np.ndarray | None = None
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """Numbers of ``words`` in ``starts`` and ``lengths``, valid until the next call."""
        new = set(words).difference(self.index)
        if new and len(self.index) + len(new) > self.limit:
            self.clear()
            new = set(words)
        if new:
            added = sorted(new)
            rows, lengths = self.compute(added)
            first = 0 if self.rows is None else len(self.rows)
            self.index.update(zip(added, range(len(self.index), len(self.index) + len(added))))
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
            self.starts = np.concatenate([self.starts, first + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
