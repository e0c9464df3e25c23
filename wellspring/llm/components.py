"""Connected components of a graph whose links lie in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import remove_stage, stage


def connected_components(links: DataFrame) -> tuple[DataFrame, str]:
    """``node`` and ``root`` (the smallest node that it is linked to) for links ``a``, ``b``, and the folder that holds them.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until all nodes of a component hang on its root.  A
    round works on sums over neighbours and joins back, so no node's neighbours
    meet in one place, and is written out, so a lost executor costs one part.
    """
    spark = links.sparkSession
    edges, folder = stage(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        following, new = stage(spark, smaller.where("a <> b").distinct(), "links")
        remove_stage(spark, folder)
        edges, folder = following, new
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")), folder
        state = now
