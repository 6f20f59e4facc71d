"""Connected components over a table of links, without bringing links or components to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.runtime import cut_lineage


def smallest_reachable(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root`` for every node in links (``a``, ``b``); ``root`` is the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each
    step keeps the components and shortens their paths, so the number of
    rounds grows with the logarithm of the longest path.  The minimum per
    node is an aggregate with a map-side step, so a node with very many
    links does not collect them in one task.
    """
    spark = links.sparkSession
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = cut_lineage(down, spark)

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    seen = mark(down)
    for _ in range(max_rounds):
        if not seen[0]:
            break
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        down = cut_lineage(small, spark)
        now = mark(down)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
