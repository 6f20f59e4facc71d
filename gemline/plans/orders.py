"""Order approval jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gemline.operators import orders as ops
from gemline.runtime import new_run_dir
from gemline.sources.snapshots import append_new
from gemline.sources.tables import Tables


def approval_memos(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the memos that approvals create to the memo table at ``path`` and return the table.

    Memos that the table already holds are not written again, so an approval can be repeated.
    """
    t = Tables(spark, root)
    memos = ops.approval_memos(t.transaction_sales, t.transaction_d_sales, t.buyer_terms, t.stock_m)
    return append_new(memos, path or new_run_dir(spark, "approval_memos"), ["transaction_sales_idn", "stock_idn"])


def approve_packets(requests: DataFrame, stock: DataFrame, offers: DataFrame, terms: DataFrame, last_inv_id: DataFrame, as_of,
                    path: str) -> DataFrame:
    """Approve ``requests`` and write what they create under ``path``: ``invoices``, ``invoice_lines`` and ``memos``.

    There is one memo row for each stone invoiced to a request.  Rows that a table already holds are not written
    again, so a stopped run can be repeated. Returns one outcome per request.
    """
    made = ops.approve_packets(requests, stock, offers, terms, last_inv_id, as_of)
    invoices = append_new(made["headers"], os.path.join(path, "invoices"), ["req_id"])
    lines = append_new(made["lines"].join(invoices.select("inv_id"), "inv_id", "left_semi"), os.path.join(path, "invoice_lines"),
                       ["inv_id", "stock_idn"])
    memos = lines.join(invoices.select("inv_id", "req_id", "terms_idn"), "inv_id").select(
        "req_id", "stock_idn", "inv_id", "terms_idn", "qty", "crtwt", "status")
    append_new(memos, os.path.join(path, "memos"), ["req_id", "stock_idn"])
    return made["outcome"]


APPROVAL_MEMOS_SQL = """
WITH r AS (
  SELECT DISTINCT h.transaction_sales_idn, d.stock_idn, t.nme_idn, s.stock_type
  FROM transaction_sales h JOIN transaction_d_sales d USING (transaction_sales_idn)
  JOIN buyer_terms t USING (buyer_terms_idn) JOIN stock_m s USING (stock_idn)
  WHERE d.status IN ('CF', 'IS') AND s.stt = 1 AND s.status IN ('MKAV', 'BRAV', 'LB_PRI', 'MKIS', 'MKWH', 'MKEI')
)
SELECT transaction_sales_idn, stock_idn, nme_idn FROM r
QUALIFY stock_type <> 'NR' OR transaction_sales_idn = min(transaction_sales_idn) OVER (PARTITION BY stock_idn)"""
