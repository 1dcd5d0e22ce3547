"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadata.llm.exchange import stored


def lowest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest of ``a`` and all its ``b``; counts combine before the shuffle."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of links ``a``, ``b``.

    Alternates two rewrites of the links until they stay the same: each node hands its larger
    neighbours to the smallest node that it knows, then its smaller ones. The number of links
    never grows, and the number of rounds grows with the logarithm of the longest path.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        count = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == before or not count[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = count
        both = edges.union(edges.select("b", "a"))
        large = lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = lowest(large)
        edges = stored(small.select("a", F.col("low").alias("b")).union(
            small.where("b != low").select("b", "low")).distinct(), "links")
