"""Change feed of a keyed table: snapshot reads followed by inserts, updates and deletes.

Each event carries a feed position ``pos`` that orders the events, an operation
(``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete), before and after
row images, the database and table it belongs to, and its commit time ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import utc_wall_clock


def table_events(feed: DataFrame, database: str, table: str) -> DataFrame:
    """Events of one table, each position once.

    Events of other tables are dropped even where their keys overlap. A redelivered
    copy shares the position; a stream keeps all positions as state, so that late events stay.
    """
    events = feed.where((F.col("db") == database) & (F.col("tbl") == table))
    if events.isStreaming:
        return events.dropDuplicates(["pos"])
    # A redelivered event is an exact copy, so a hash-aggregated distinct drops it.
    return events.distinct()


def event_key(key_field: str = "id") -> Column:
    """Key of an event: from the after image, or from the before image for deletes."""
    return F.when(F.col("op") == "d", F.col(f"before.{key_field}")).otherwise(
        F.col(f"after.{key_field}"))


def cdc_events(feed: DataFrame, database: str, table: str) -> DataFrame:
    """Typed change events of one table: pos, op, before, after, ts (UTC wall clock)."""
    return (table_events(feed, database, table)
            .select("pos", "op", "before", "after",
                    utc_wall_clock(F.col("ts")).alias("ts")))
