"""Stones to offer to a buyer whose bid was rejected: the available ones closest in weight.

Comparing every bid with every stone of its shape would grow with the square of the data.  Instead stones fold into
cells, one for each tenant, shape and weight, and the cells are numbered by weight.  The closest stones to any weight
lie in the next few cells on either side, which an equality join on the cell number finds.  A cell keeps only the
stones that could be chosen, so neither a common shape nor a common weight makes a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVAILABLE = ("MKAV", "BRAV", "LB_PRI", "MKIS", "MKWH", "MKEI")
PRIVATE = "60"


def stones_on_offer(stock: DataFrame) -> DataFrame:
    """``co_idn``, ``sh``, ``cts`` and ``stock_idn`` of live single stones that may be offered to anyone."""
    shared = F.coalesce(F.col("attr")["special"] != PRIVATE, F.lit(True))
    return stock.where((F.col("stt") == 1) & (F.col("stock_type") == "NR") & F.col("status").isin(*AVAILABLE)
                       & F.col("weight_on_hand").isNotNull() & (F.col("attr")["sh"]).isNotNull() & shared).select(
        "co_idn", F.col("attr")["sh"].alias("sh"), F.col("weight_on_hand").alias("cts"), "stock_idn")


def closest_stones(wanted: DataFrame, offers: DataFrame, count: int = 3) -> DataFrame:
    """For each of ``wanted`` (``co_idn``, ``sh``, ``cts``): ``near``, the ``count`` + 1 closest of ``offers``, as
    (``diff``, ``stock_idn``, ``cts``).

    One more than asked, because a wanted stone may itself be on offer.  Ties go to the lower id.
    """
    cell, some = ["co_idn", "sh", "cts"], count + 1
    ids = F.collect_set(F.when(F.col("_place") <= some, F.col("stock_idn")))
    lowest = Window.partitionBy(*cell).orderBy("stock_idn")  # Spark keeps the first few of each cell before the shuffle
    cells = offers.withColumn("_place", F.row_number().over(lowest)).where(F.col("_place") <= some).groupBy(*cell).agg(ids.alias("ids"))
    wanted = wanted.select(*cell).distinct()
    # a group holds the distinct weights of one shape, which the resolution of the scales bounds
    up = Window.partitionBy("co_idn", "sh").orderBy("cts")
    numbered = (cells.unionByName(wanted, allowMissingColumns=True).groupBy(*cell).agg(F.first("ids", True).alias("ids"))
                .withColumn("at", F.count("ids").over(up)))
    places = F.sequence(F.col("at") - count, F.col("at") + some)
    asked = wanted.join(numbered.drop("ids"), cell).withColumnRenamed("cts", "want").withColumn("at", F.explode(places))
    found = asked.join(numbered.where("ids IS NOT NULL"), ["co_idn", "sh", "at"])
    near = F.transform("ids", lambda i: F.struct(F.abs(F.col("cts") - F.col("want")).alias("diff"), i.alias("stock_idn"), F.col("cts").alias("cts")))
    return (found.select("co_idn", "sh", F.col("want").alias("_want"), near.alias("_near")).groupBy("co_idn", "sh", "_want")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, some).alias("near"))
            .withColumnRenamed("_want", "cts"))


def rejected_bid_alternatives(bid_lines: DataFrame, stock: DataFrame, count: int = 3) -> DataFrame:
    """Per rejected or ignored bid: ``alloc_d_idn``, ``place`` from 1, ``stock_idn`` and ``cts_diff`` of the closest
    available stones.

    Stones of the same tenant and shape as the wanted one, which must be a single stone with a shape and a weight.
    The wanted stone itself is not offered.  Fewer candidates give fewer rows.
    """
    refused = bid_lines.where("alloc = 'rej' OR ignore_yn = 'yes'").select("alloc_d_idn", "stock_idn")
    stones = stock.where("stock_type = 'NR' AND weight_on_hand IS NOT NULL").select(
        "stock_idn", "co_idn", F.col("attr")["sh"].alias("sh"), F.col("weight_on_hand").alias("cts")).where("sh IS NOT NULL")
    wanted = refused.join(stones, "stock_idn")
    near = closest_stones(wanted, stones_on_offer(stock), count)
    others = F.slice(F.filter("near", lambda s: s["stock_idn"] != F.col("own")), 1, count)
    return (wanted.withColumnRenamed("stock_idn", "own").join(near, ["co_idn", "sh", "cts"])
            .select("alloc_d_idn", "cts", F.posexplode(others).alias("at", "s"))
            .select("alloc_d_idn", (F.col("at") + 1).alias("place"), F.col("s.stock_idn").alias("stock_idn"),
                    (F.col("s.cts") - F.col("cts")).cast("decimal(13,3)").alias("cts_diff")))
