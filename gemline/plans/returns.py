"""Return jobs: tables written one after another, so that a stopped run can be repeated."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators import orders
from gemline.operators import returns as ops
from gemline.sources.snapshots import has_version, publish, read_snapshot

Step = tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]
MEMO_STEPS: Sequence[Step] = (("web_inv_dtl", ops.return_invoice_lines), ("web_inv_dtl", ops.return_memo_lines),
                              ("stock_m", ops.release_stones))
PACKET_STEPS: Sequence[Step] = (("invoice_lines", orders.return_lines), ("memo_lines", orders.return_memos),
                                ("stock_m", orders.release_stock))


def run_steps(spark: SparkSession, decisions: DataFrame, tables: dict[str, DataFrame], steps: Sequence[Step], path: str) -> DataFrame:
    """Apply ``decisions`` to ``tables``, one step after another; returns the decisions.

    The decisions are written first.  Each step then publishes the next version of its table under ``path``, from what
    the step before left there.  A run that was stopped and is repeated with the same ``path`` finds its decisions and
    applies them again, which changes nothing where they were already applied.  So it ends with the same tables.
    """
    decided = os.path.join(path, "decisions")
    if not has_version(spark, decided):
        publish(decisions, decided)
    decisions = read_snapshot(spark, decided)
    for table, step in steps:
        target = os.path.join(path, table)
        current = read_snapshot(spark, target) if has_version(spark, target) else tables[table]
        publish(step(current, decisions), target)
    return decisions


def return_from_memos(spark: SparkSession, requests: DataFrame, lines: DataFrame, stock: DataFrame, path: str) -> DataFrame:
    """Return the requested stones from every memo: invoice line first, then memo line, then the stone; one outcome
    per memo.
    """
    return run_steps(spark, ops.decide_returns(requests, lines), {"web_inv_dtl": lines, "stock_m": stock}, MEMO_STEPS, path)


def return_packets(spark: SparkSession, requests: DataFrame, stock: DataFrame, lines: DataFrame, headers: DataFrame, memos: DataFrame,
                   path: str) -> DataFrame:
    """Return the requested packets from their latest memo; one outcome per packet."""
    done = run_steps(spark, orders.packets_to_return(requests, stock, lines, headers, memos),
                     {"invoice_lines": lines, "memo_lines": memos, "stock_m": stock}, PACKET_STEPS, path)
    return done.drop("memo_id").withColumn("stock_available", F.col("memo_marked"))
