"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every linked node to the smallest node that it can reach.

    ``links`` has long columns ``a`` and ``b``. Rounds of large stars (each node's greater
    neighbours move to its smallest one) and small stars (its smaller neighbours do) turn
    every component into a star around its smallest node. Minima are combined before the
    shuffle, and the number of links never grows, so a node with very many neighbours is no
    harder than others. Links from a node to itself and links with nulls are left out.
    Returns ``node, component``.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b and a is not null and b is not null").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lower = large.where("a <> b").distinct()
        root = lower.groupBy("a").agg(F.min("b").alias("m"))
        small = lower.join(root, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))
