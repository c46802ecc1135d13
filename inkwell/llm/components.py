"""Connected components of a link table, in rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on
    its smallest neighbour. ``edges`` runs from the larger node to the smaller."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
    large = both.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
    large = large.distinct()
    lowest = large.groupBy("high").agg(F.min("low").alias("m"))
    small = large.join(lowest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return small.union(lowest.select("high", F.col("m").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``(a, b)`` but the roots, the
    smallest nodes of their components. NULL ends and self-links are ignored.

    The rounds end when the edges no longer change; their number grows with the
    logarithm of the longest path. Each round is stored, so a lost executor costs
    one round at most.
    """
    spark = links.sparkSession
    edges = stored(spark, links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("a is not null and b is not null and a <> b").distinct(), "links")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        if seen == mark or not seen[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = seen
        edges = stored(spark, _stars(edges), "stars")
