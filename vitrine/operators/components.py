"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds two ``long`` columns ``a`` and ``b``; direction, repeats,
    self-links and links with a null end do not matter. Returns ``node`` and
    ``component``, one row per node that has a link to another node.

    Alternates two rewiring steps until nothing changes: each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do.
    Both are grouped minima joined back, so a node with very many links is
    combined before the shuffle and split by adaptive execution.
    """
    current = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        mark = seen
        both = current.union(current.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(smallest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = staged(moved.union(smallest).distinct(), "links")
