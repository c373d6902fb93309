"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import freeze


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to its component's smallest node.

    `links` has two long columns, a and b; direction and repeats don't matter.
    Each round hangs every node's neighbours on the smallest one, first those
    above the node, then those below it. Chains shrink by half, so the number
    of rounds grows with the logarithm of the longest chain. Only minima are
    aggregated; a node with very many links is never gathered in one place.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = freeze(links.select(high.alias("a"), low.alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = freeze(small.where("a <> b").distinct(), "links")
