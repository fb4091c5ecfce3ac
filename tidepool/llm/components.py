"""Connected components of a large graph by label spreading between DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable. In every round each node takes the
    smallest label among itself and its neighbours, and then the label of that label,
    so that chains shorten by half or more. Labels are written to the shared folder after each
    round; only the number of changed labels reaches the driver. A node with very many
    links costs one row per task in the exchange, because minima are combined first.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    both = saved(both.where("a != b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .select(F.col("a").alias("node"), "component"))
        # The label of a label: the node that carries it hands its own label on.
        lowest = near.union(labels).groupBy("node").agg(F.min("component").alias("lowest"))
        root = labels.select(F.col("node").alias("lowest"), F.col("component").alias("beyond"))
        spread = (lowest.join(root, "lowest", "left")
                  .select("node", F.least("lowest", F.coalesce("beyond", "lowest")).alias("component")))
        spread = saved(spread, "labels")
        before = labels.select(F.col("node"), F.col("component").alias("old"))
        changed = spread.join(before, "node").where("component != old").limit(1).count()
        labels = spread
        if not changed:
            return labels
