"""Connected components by alternating star operations on an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of the edges (a, b); the component is its smallest id.

    Larger neighbours, then smaller ones, are linked to the smallest neighbour of each node until
    every node points at its component. Each step is written to the shared folder.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    now = stored(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "components")
    mark = _mark(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        now = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "components")
        if (new := _mark(now)) == mark:
            break
        mark = new
    ends = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
