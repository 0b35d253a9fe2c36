"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import Scratch


def connected_components(tables: Scratch, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), named by its smallest node.

    Each turn hangs the larger neighbours of a node, then the smaller ones, on
    the smallest node in reach, until all edges are stars.  The number of turns
    grows with the logarithm of the longest path.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = large.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        edges = tables.table(small.filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return tables.table(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots))
