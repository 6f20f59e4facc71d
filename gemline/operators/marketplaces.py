"""All subscribed marketplace feeds in one pass over the stock.

A feed (a row of ``file_options``) names the stones it offers by status and shape, and its columns as a list of
headings and attribute names.  Feeds are configuration and few; the stock is large.  So the stock is scanned once,
and each stone meets the feeds of its tenant in a join whose small side Spark sends to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subscribed(file_options: DataFrame, method: str = "refresh") -> DataFrame:
    """Active feeds whose marketplace supports ``method`` and allows their tenant; a null or empty list allows nothing."""
    return file_options.where((F.col("stt") == 1) & F.array_contains("methods", method)
                              & F.array_contains("co_allow", F.col("co_idn")))


def _wanted(allowed: str, value: Column) -> Column:
    """No list or an empty one takes every value; one with entries never takes a null."""
    return F.coalesce(F.size(allowed) <= 0, F.lit(True)) | F.array_contains(allowed, value)


def offered_stones(feeds: DataFrame, stock: DataFrame, columns: Sequence[str] = ("weight_on_hand",)) -> DataFrame:
    """``file_idn``, ``stock_idn``, ``columns`` of the stone and ``cells``: one row per feed and stone it offers.

    ``cells`` holds one text per entry of the feed's ``key_mapping``, in its order: the attribute it names,
    or '' where the attribute, its name or the entry is missing.
    """
    feed = feeds.select("file_idn", "co_idn", "search_status", "search_sh", "key_mapping")
    stones = stock.where("stt = 1").select("co_idn", "stock_idn", "status", "attr", *columns)
    pairs = stones.join(feed, "co_idn").where(
        _wanted("search_status", F.col("status")) & _wanted("search_sh", F.col("attr")["sh"]))
    cells = F.transform(F.coalesce("key_mapping", F.array().cast(feeds.schema["key_mapping"].dataType)),
                        lambda entry: F.coalesce(F.col("attr")[entry["attr"]], F.lit("")))
    return pairs.select("file_idn", "stock_idn", *columns, cells.alias("cells"))


def _csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))), ",")


def write_feed_files(feeds: DataFrame, offered: DataFrame, path: str) -> None:
    """One CSV file per feed under ``path/file_idn=<feed>``: the headings, then the stones by id, every cell quoted.

    A feed without stones gets a file with its headings.  Spark sorts on disk where needed, so a feed may exceed memory.
    """
    headings = F.transform(F.coalesce("key_mapping", F.array().cast(feeds.schema["key_mapping"].dataType)),
                           lambda entry: F.coalesce(entry["heading"], F.lit("")))
    lines = feeds.select("file_idn", F.lit(None).cast("long").alias("stock_idn"), _csv_line(headings).alias("value")).union(
        offered.select("file_idn", "stock_idn", _csv_line(F.col("cells"))))
    (lines.repartition("file_idn").sortWithinPartitions("file_idn", F.col("stock_idn").asc_nulls_first())
     .select("file_idn", "value").write.partitionBy("file_idn").text(path))


def catch_up(offered: DataFrame, shown: DataFrame, keys: Sequence[str] = ("file_idn", "stock_idn"),
             compare: Sequence[str] = ("cts",)) -> DataFrame:
    """What a marketplace needs to be told, given what it shows now: ``keys``, ``action`` and ``compare``.

    ``add`` a stone that is offered but not shown, ``withdraw`` one that is shown but no longer offered, ``correct``
    one whose ``compare`` columns differ (null equals only null).  It compares tables, not times of change, so a
    missed run loses nothing.
    """
    new = offered.select(*keys, F.struct(*compare).alias("new"))
    old = shown.select(*keys, F.struct(*compare).alias("old")).dropDuplicates([*keys])
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    action = (F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "withdraw").when(~same, "correct"))
    return (new.join(old, list(keys), "full").select(*keys, action.alias("action"), "new.*").where("action IS NOT NULL"))
