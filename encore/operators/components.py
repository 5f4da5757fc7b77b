"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, directly or not.

    ``links`` has two columns of one type that can be ordered, such as numbers or
    text; direction and repeats don't matter, and links of a node with itself are ignored. The method is that of
    alternating stars: every node's larger neighbours are hung on its smallest
    neighbour, then its smaller ones, until nothing changes. The table never
    has more rows than links, and a node with very many links is only ever
    joined and aggregated, never gathered in one task.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        edges = materialize(
            small.where("root != least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least.select("node", F.col("least").alias("root")))
            .distinct()
        )
        now = tuple(edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("node", "root"), F.lit(1 << 31)))).first())
        if now == before:
            return edges
        before = now
