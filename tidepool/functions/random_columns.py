"""Random numeric columns drawn per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _draw(seed: int | None, salt: int, record_id: Column | None) -> Column:
    if record_id is None:
        return F.rand(seed if seed is None else seed + salt)
    # A value in [0, 1) derived from a hash, so that a replayed record draws the same.
    h = F.xxhash64(record_id, F.lit(salt if seed is None else seed * 7919 + salt))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def random_columns(df: DataFrame, seed: int | None = None,
                   record_id: Column | None = None) -> DataFrame:
    """One row ``a1 int, b2 double, c3 string`` per input row, three independent draws in [0, 100).

    With ``record_id`` the draws are a hash of the record, so a replay gives equal values.
    """
    return df.select(
        F.floor(_draw(seed, 1, record_id) * 100).cast("int").alias("a1"),
        (_draw(seed, 2, record_id) * 100).alias("b2"),
        (_draw(seed, 3, record_id) * 100).cast("string").alias("c3"))
