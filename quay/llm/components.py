"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Every step joins all neighbours of a node to their smallest, first the larger
    ones and then the smaller, which flattens the components to stars in a number
    of steps that grows with the logarithm of their size.  Each step is written,
    and only the edges are ever held, one row each.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, step, before = scratch.keep(edges, f"{name}-0"), 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least.select("a", F.col("m").alias("b"))).distinct()
        edges = scratch.keep(edges, f"{name}-{step + 1}")
        scratch.drop(f"{name}-{step}")
        step += 1
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return nodes.union(edges.select("b", "b").distinct())
        before = now
