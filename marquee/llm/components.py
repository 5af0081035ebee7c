"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any way.

    ``links`` has columns ``a`` and ``b`` of one ordered type; nodes without a
    link are absent from the result.  Alternates two steps until nothing changes:
    each node hands its larger neighbours to its smallest one, then its smaller
    ones.  A star of any size shrinks to one row per node, and the number of
    rounds grows with the logarithm of the longest way.
    """

    def reduced(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        """Links every neighbour of a node (the larger ones, or the smaller and itself) to the smallest."""
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = both.where("b > a") if larger else both
        joined = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return reduced(joined.union(least.select("a", F.col("least").alias("b"))))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    pairs = saved(reduced(links))
    seen = state(pairs)
    while seen[0]:
        pairs = saved(stars(stars(pairs, True), False))
        now = state(pairs)
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
