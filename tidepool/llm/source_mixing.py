"""Mixing of document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import saved

MAX_BROADCAST_SOURCES = 10_000


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def cumulative(mean: Column) -> Column:
    """Cumulative Poisson chances of 0, 1, 2, ... up to where the rest is negligible."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("chances"))

    def add(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(mean) - F.log(k)
        total = F.element_at(so_far["chances"], -1) + F.exp(log)
        return F.struct(log.alias("log"), F.concat(so_far["chances"], F.array(total)).alias("chances"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add)["chances"]
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, power: float, size: float) -> DataFrame:
    """``source, mean_copies``: how often a document of each source occurs on average.

    The expected bytes of the sources are in proportion to ``weights`` (a source without a
    weight gets none), or by default to their present bytes to the power ``power``.
    """
    sizes = (docs.groupBy("source")
             .agg(F.greatest(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))), F.lit(1)).alias("bytes")))
    if weights is None:
        weight = F.pow("bytes", F.lit(power))
    else:
        pairs = [F.struct(F.lit(k).alias("k"), F.lit(float(v)).alias("v")) for k, v in weights.items()]
        table = F.map_from_entries(F.array(*pairs)) if pairs else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(table, F.col("source")), F.lit(0.0))
    sizes = saved(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    scale = size * (total.bytes or 0) / (total.weight or 1)
    return sizes.select("source", (F.col("weight") * F.lit(float(scale)) / F.col("bytes")).alias("mean_copies"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7,
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated 0, 1 or more times, in random order, and a column ``copy``.

    The number of copies of a document follows a Poisson distribution whose mean is its
    source's target repetition rate; it and the order depend only on ``seed``, ``doc_id``
    and the text, so a repeated run gives the same result. ``size`` scales the expected
    bytes of the result. Null is a source of its own (it can have no entry in
    ``weights``); repeated rows get equal numbers of copies; an empty table gives an empty result. All
    columns are kept; one already named ``copy`` is replaced.
    """
    rates = saved(repetition_rates(docs, weights, power, size)
                  .select(F.col("source").alias("_source"), cumulative(F.col("mean_copies")).alias("_chances")), "rates")
    few = rates.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES
    # Carried as one column, so that no name of theirs clashes with the names used here.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"))
    # With more sources than that, adaptive execution splits the rows of large sources.
    joined = rows.join(F.broadcast(rates) if few else rates, F.col("_row.source").eqNullSafe(F.col("_source")))
    drawn = F.col("_drawn")
    copies = F.size(F.filter("_chances", lambda chance: chance <= drawn))
    mixed = (joined.withColumn("_drawn", uniform(seed, F.col("_row.doc_id"), F.col("_row.text")))
             .select("_row", copies.alias("_copies")).where("_copies > 0")
             .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")))
    place = F.xxhash64(F.lit(seed + 1), "_row.doc_id", "_copy")
    kept = [F.col(f"_row.`{name}`") for name in docs.columns if name.lower() != "copy"]
    return (mixed.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions(F.xxhash64("_place")).select(*kept, F.col("_copy").alias("copy")))
