"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import common


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` to the smallest of them and ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``links`` (a, b); root is the smallest node.

    Alternates two steps until nothing changes: tie larger neighbours to the
    smallest neighbour, then smaller ones.  Each pass at least halves long
    chains, so passes grow with the logarithm of a component's length.  The
    links stay in Spark; only a count and a checksum reach the driver.
    """
    links = common.stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        links = common.stored(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return stars.union(links.select("b", "b")).distinct()
        before = now
