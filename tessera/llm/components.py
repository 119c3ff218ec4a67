"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its
    smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours move to the
    smallest neighbour, then its smaller neighbours do.  Every step is a minimum per node
    (combined before the shuffle) and a join, and its result is stored, so neither a large
    component nor a lost executor costs more than one step.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(least.where("low < a").select("a", "low")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = written(small.union(least).distinct(), "links")
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = after
