"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import staged


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node next to it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(least, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("low").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) returns ``node``, ``component``: the smallest node reachable.

    Only nodes with a link to another node have a row. Links may repeat, point
    either way or to the node itself. Each round hangs nodes closer to the
    smallest node around them and ends once every node hangs on it directly;
    the number of rounds grows with the logarithm of a component's size.
    """
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = staged(_hang_smaller(_hang_larger(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        seen = state
