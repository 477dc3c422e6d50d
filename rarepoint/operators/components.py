"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarepoint.workdir import checkpoint


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the lowest node that links lead to, for every linked node but the roots themselves.

    ``links`` has two columns of numbers. Every step first ties each node's higher neighbors to the lowest
    one, then each node's lower neighbors, so long chains shrink by a factor at each step, and ends when all
    nodes point at their root. Links are only ever joined by node; no component comes together in one task.
    """
    one, other = links.columns
    edges = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
    edges = checkpoint(edges.where("node != root").distinct())
    before = None
    while (state := edges.agg(F.count("node"), F.sum(F.xxhash64("node", "root") % 2**31)).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("lowest"))
        higher = both.join(lowest, "node").where("root > node")
        edges = higher.select(F.col("root").alias("node"), F.least("node", "lowest").alias("root")).distinct()
        lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        lower = edges.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), "lowest")
        edges = checkpoint(lower.unionByName(lowest).distinct().withColumnRenamed("lowest", "root"))
    return edges
