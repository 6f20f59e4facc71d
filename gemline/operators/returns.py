"""Returns of stones from every memo they lie on.

A return goes through three tables: the invoice line, the memo line, then the stone.  What happens to
each stone is decided once, from the tables as they are before the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.operators.common import set_where

OPEN = ("IS", "CF")
RETURNED, NO_MEMO, NO_INVOICE = "returned", "no_memo", "no_invoice"


def decide_returns(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per request, stone and memo with open invoice lines: ``transaction_sales_idn``, ``stock_idn``,
    ``alc_memo``, ``inv_id``, ``outcome``.

    ``requests`` has ``transaction_sales_idn``, ``nme_idn`` (the customer) and ``stock_idn``; those without a customer
    are left out.  ``inv_id`` is the newest open invoice of the stone on that memo.  A memo that has no line of the
    stone gives ``no_memo``.  A stone without open lines gives one row ``no_invoice``.  Lines are folded per customer,
    stone and memo first, so repeated lines change nothing.
    """
    memos = lines.where("alc_memo IS NOT NULL").groupBy("stock_idn", "alc_memo").agg(
        F.bool_or(F.col("memo_stt").isNotNull()).alias("on_memo"))
    invoices = (lines.where(F.col("stt").isin(*OPEN) & F.col("alc_memo").isNotNull())
                .groupBy(F.col("mcust_idn").alias("nme_idn"), "stock_idn", "alc_memo").agg(F.max("inv_id").alias("inv_id")))
    asked = requests.where("nme_idn IS NOT NULL").select("transaction_sales_idn", "nme_idn", "stock_idn").distinct()
    found = asked.join(invoices.join(memos, ["stock_idn", "alc_memo"]), ["nme_idn", "stock_idn"], "left")
    outcome = F.when(F.col("alc_memo").isNull(), NO_INVOICE).when(F.col("on_memo"), RETURNED).otherwise(NO_MEMO)
    return found.select("transaction_sales_idn", "stock_idn", "alc_memo", "inv_id", outcome.alias("outcome"))


def return_invoice_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Invoice lines with those of returned stones marked, also where the memo line is missing."""
    return set_where(lines, decisions.where(F.col("outcome").isin(RETURNED, NO_MEMO)), ["inv_id", "stock_idn"], "stt", "RT")


def return_memo_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Memo lines of returned stones marked; a memo line that was never made stays missing."""
    made = set_where(lines.withColumn("_new", F.col("memo_stt")), decisions.where(F.col("outcome") == RETURNED),
                   ["alc_memo", "stock_idn"], "_new", "RT")
    return made.withColumn("memo_stt", F.when(F.col("memo_stt").isNotNull(), F.col("_new"))).drop("_new")


def release_stones(stock: DataFrame, decisions: DataFrame, status: str = "MKAV") -> DataFrame:
    """Returned stones become available again."""
    return set_where(stock, decisions.where(F.col("outcome") == RETURNED), ["stock_idn"], "status", status)
