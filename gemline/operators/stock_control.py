"""Stock control: stones whose status and sales disagree, and how long stones stay in a status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.operators.common import last_within, rank_within, time_slices
from gemline.operators.sales import SALE_PROCESSES, qualifying_headers

OFFERED_STATUSES = ("MKAV", "BRAV", "LB_PRI")
SOLD_STATUSES = ("MKSD", "BRC_MKSD")
WHITE_SPACE = " \t\n\r\f\v"


def stock_sales_issues(stock: DataFrame, headers: DataFrame, lines: DataFrame, process: DataFrame) -> DataFrame:
    """One row per single stone and issue: offered though sold (``listed``), marked as sold without a sale
    (``unsold``) or sold more than once (``resold``).

    A sale is a header of the stone's tenant with a confirmed line of the stone.  Lines are first reduced to one
    row per stone and header, so a repeated line counts once and a much-traded stone stays small.
    """
    h = qualifying_headers(headers, process, process_names=SALE_PROCESSES)
    sold = lines.where("status = 'CF'").select("transaction_sales_idn", "stock_idn").distinct()
    sales = (sold.join(h, "transaction_sales_idn").groupBy("stock_idn", "co_idn")
             .agg(F.count(F.lit(1)).alias("sales"), F.max("trns_ts").alias("last_sale")))
    stones = stock.where("stock_type = 'NR' AND stt = 1").select("stock_idn", "co_idn", "status")
    known = stones.join(sales, ["stock_idn", "co_idn"], "left").fillna({"sales": 0})
    n = F.col("sales")
    issues = F.array(F.when((n > 0) & F.col("status").isin(*OFFERED_STATUSES), F.lit("listed")),
                     F.when((n == 0) & F.col("status").isin(*SOLD_STATUSES), F.lit("unsold")),
                     F.when(n > 1, F.lit("resold")))
    return known.select("stock_idn", F.explode(F.array_compact(issues)).alias("issue"), "co_idn", "status", "sales",
                        "last_sale")


def status_dwell_times(changes: DataFrame) -> DataFrame:
    """Per tenant and status: closed and open stays, their total and median length in whole seconds.

    Changes count once each and in time order; changes to the status a stone already has prolong its stay.  The
    median is the smallest length that at least half of the closed stays do not exceed.  It comes from exact
    ranks, so no task holds all lengths of a status.  The changes are cut into slices once, for all passes over them,
    and the stays are counted per length before anything is summed or ranked.
    """
    stone, order, group = ["co_idn", "pkt_code"], ["ts", "change_id"], ["co_idn", "status"]
    c = (changes.dropDuplicates(["change_id"])
         .select("change_id", "co_idn", F.trim("pkt_code", F.lit(WHITE_SPACE)).alias("pkt_code"), "status", "ts"))
    c = time_slices(c, [*stone, *order])
    changed = last_within(c, stone, order, F.col("status"), "before", sliced=True)
    entered = changed.where(~F.col("before").eqNullSafe(F.col("status")))
    stays = last_within(entered, stone, order, F.struct("status", "ts"), "left", sliced=True)
    closed = stays.where(F.col("left").isNotNull()).select(
        "co_idn", F.col("left.status").alias("status"),
        F.timestamp_diff("SECOND", F.col("left.ts"), F.col("ts")).alias("seconds"))
    is_open = (c.groupBy(*stone).agg(F.max_by("status", F.struct(*order)).alias("status"))
               .groupBy(*group).agg(F.count(F.lit(1)).alias("still_open")))
    lengths = rank_within(closed, group, ["seconds"], distinct=True)
    totals = lengths.groupBy(*group).agg(F.sum("rows").alias("closed"), F.sum(F.col("rows") * F.col("seconds")).alias("total_seconds"))
    medians = (lengths.join(totals, group).where(2 * (F.col("rank") - 1) < F.col("closed"))
               .groupBy(*group, "closed", "total_seconds").agg(F.max("seconds").alias("median_seconds")))
    return (medians.join(is_open, group, "full")
            .fillna(0, ["closed", "still_open", "total_seconds"])
            .select(*group, "closed", "still_open", "total_seconds", "median_seconds"))
