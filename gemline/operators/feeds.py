"""Marketplace inventory feeds: stock layouts, status changes, withdrawals and batches.

Status changes (``stock_changes``) arrive with late and repeated rows; every
rule here is order-free: the latest change of a stone is the greatest
``(ts, change_id)``, and repeats of a change collapse into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.functions.bags import bag_value
from gemline.operators.common import latest_per_key, sequence_within

LISTED_STATUSES = ("MKAV", "BRAV", "LB_PRI")
NA_VALUES = ("null", "NA", "na")
FEED_COLUMNS = ("stock_idn", "vnm", "crtwt", "status")


def _window(ts: Column, as_of=None, minutes=None) -> Column:
    """``ts`` in ``(as_of - minutes, as_of]``; a missing bound is open."""
    cond = F.lit(True)
    if as_of is not None:
        end = F.lit(as_of).cast("timestamp_ntz")
        cond = cond & (ts <= end)
        if minutes is not None:
            cond = cond & (ts > end - F.make_dt_interval(mins=F.lit(int(minutes))))
    return cond


def trimmed_changes(changes: DataFrame, co=None) -> DataFrame:
    """Changes of one tenant (or all) with ``pkt_code`` trimmed."""
    c = changes if co is None else changes.filter(F.col("co_idn") == F.lit(co))
    return c.withColumn("pkt_code", F.trim("pkt_code"))


def stock_status_current(changes: DataFrame, as_of=None) -> DataFrame:
    """Latest known status of every stone at ``as_of`` (greatest ts, then change_id)."""
    c = trimmed_changes(changes).filter(_window(F.col("ts"), as_of))
    return latest_per_key(c, ["pkt_code"], ["ts", "change_id"], ["co_idn", "status", "ts", "change_id"])


def feed_deletes(changes: DataFrame, stock: DataFrame, co, as_of=None, minutes=None,
                 listed: Iterable[str] = LISTED_STATUSES) -> DataFrame:
    """Stones that left a listed status in the look-back and are still unlisted at ``as_of``.

    One aggregation per stone over its changes up to ``as_of`` gives both
    the latest status and whether a leaving change fell in the window.
    """
    listed = list(listed)
    c = trimmed_changes(changes, co).filter(_window(F.col("ts"), as_of))
    left = (_window(F.col("ts"), as_of, minutes) & F.col("old_status").isin(*listed)
            & ~F.col("status").isin(*listed))
    per_stone = c.groupBy("pkt_code").agg(
        F.max_by("status", F.struct("ts", "change_id")).alias("status"),
        F.bool_or(F.coalesce(left, F.lit(False))).alias("left_listing"))
    gone = per_stone.filter(F.col("left_listing") & ~F.col("status").isin(*listed)).select("pkt_code", "status")
    return gone.join(stock.select("stock_idn", "pkt_code"), "pkt_code").select("stock_idn", "status")


def status_batches(changes: DataFrame, co, as_of=None, minutes=None, batch_size: int = 500) -> DataFrame:
    """Recently changed stones, one comma-joined list of at most ``batch_size`` codes per status and batch.

    Codes are numbered within their status without a one-task window
    (``sequence_within``), so a status holding most stones still spreads
    over many tasks; each batch then gathers at most ``batch_size`` codes.
    """
    c = trimmed_changes(changes, co).filter(_window(F.col("ts"), as_of, minutes))
    latest = latest_per_key(c, ["pkt_code"], ["ts", "change_id"], ["status"])
    numbered = sequence_within(latest, ["status"], ["pkt_code"])
    batched = numbered.withColumn("batch", (F.floor((F.col("seq") - 1) / F.lit(batch_size)) + 1).cast("int"))
    return batched.groupBy("status", "batch").agg(
        F.array_join(F.sort_array(F.collect_list("pkt_code")), ",").alias("codes"),
        F.count(F.lit(1)).cast("int").alias("n"))


def stock_feed(stock: DataFrame) -> DataFrame:
    """The basic stock feed: id as text, stock number, carats and status, all strings."""
    return stock.select(F.col("stock_idn").cast("string").alias("stock_idn"),
                        bag_value("attr", "vnm").alias("vnm"),
                        bag_value("attr", "crtwt").alias("crtwt"),
                        F.col("status").cast("string").alias("status"))


def feed_column_profile(feed: DataFrame, headings: Sequence[str] | None = None) -> DataFrame:
    """Display width per column: 3 + the longest of heading and cells; null, 'null', 'NA', 'na' count 0.

    One aggregation over the feed computes every column's longest cell.
    """
    cols = list(feed.columns)
    heads = list(headings) if headings is not None else cols
    aggs = [F.max(F.when(F.col(c).isNull() | F.col(c).isin(*NA_VALUES), F.lit(0))
                  .otherwise(F.length(F.col(c)))).alias(f"_w{i}") for i, c in enumerate(cols)]
    longest = feed.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(h).alias("heading"), F.lit(i + 1).alias("position"),
                 (F.greatest(F.lit(len(h)), F.coalesce(F.col(f"_w{i}"), F.lit(0))) + 3).alias("width"))
        for i, h in enumerate(heads)]))
    return longest.select(rows.alias("r")).select(
        "r.heading", F.col("r.position").cast("int").alias("position"), F.col("r.width").cast("int").alias("width"))


def delete_outbox(ids: DataFrame, accounts: DataFrame, batch_size: int | None = None,
                  key: str = "stock_idn") -> DataFrame:
    """Withdrawal messages: one per stone and account of its tenant, or one comma list per account and batch.

    ``ids(co_idn, key)`` are the stones to withdraw and ``accounts(co_idn,
    account)`` the marketplace logins per tenant, a handful each.  With ``batch_size`` each
    account gets consecutive batches of at most that many ids, numbered
    without a one-task window.
    """
    acc = accounts.select("co_idn", "account")
    pairs = ids.select("co_idn", F.col(key).cast("string").alias("item")).join(acc, "co_idn").drop("co_idn")
    if batch_size is None:
        return pairs.select("account", "item")
    numbered = sequence_within(pairs, ["account"], ["item"])
    batched = numbered.withColumn("batch", (F.floor((F.col("seq") - 1) / F.lit(batch_size)) + 1).cast("int"))
    return batched.groupBy("account", "batch").agg(
        F.array_join(F.sort_array(F.collect_list("item")), ",").alias("items"),
        F.count(F.lit(1)).cast("int").alias("n"))
