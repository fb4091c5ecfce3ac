"""Event-time partition values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_text(ts: Column) -> Column:
    """The day of a TIMESTAMP_NTZ as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def hour_text(ts: Column) -> Column:
    """The hour of a TIMESTAMP_NTZ as two digits, ``00`` to ``23``."""
    return F.date_format(ts, "HH")


def partition_time(dt: Column, hr: Column) -> Column:
    """Start of the hour named by partition values ``dt`` and ``hr``, as TIMESTAMP_NTZ."""
    return F.concat(dt, F.lit(" "), hr, F.lit(":00:00")).try_cast("timestamp_ntz")
