"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node but the smallest ones.

    ``links`` has the integer columns ``u`` and ``v``. Each round points the
    neighbours of every node at the smallest of them, which shortens paths
    by more than half; rounds end when every node points at a root. Rounds
    are written to the shared folder, so lost executors cost one round.
    """
    down = lambda edges: edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    edges = stored(down(links), "links")
    while True:
        unsettled = edges.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").select("u").unionByName(
            edges.select(F.col("v").alias("u")).join(edges.select("u"), "u", "left_semi"))
        if unsettled.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = stored(down(both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))), "links")
        nearest = edges.groupBy("u").agg(F.min("v").alias("low"))
        moved = edges.join(nearest, "u")
        edges = stored(down(moved.select("v", "low").union(moved.select("u", "low")).toDF("u", "v")), "links")
