"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import stabilize


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Each round first links every larger neighbour of a node to its smallest
    neighbour, then every smaller one, which shortens chains by about half.
    Links are counted by node before they move, each round ends in a
    written table, and the rounds end when no link changes.
    """

    def to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link the larger (or the smaller) neighbours of each node ``u`` to the smallest of them and ``u``."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = pairs.where("v > u") if larger else pairs
        out = moved.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.where("a <> b").distinct()

    now = stabilize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).union(now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = to_smallest(both, True)
        now = stabilize(to_smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v")), False))
        digest = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
