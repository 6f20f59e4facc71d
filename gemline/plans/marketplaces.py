"""The feed job for all marketplaces at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemline.operators import marketplaces as ops
from gemline.runtime import new_run_dir
from gemline.sources.tables import read_table


def subscribed_feeds(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every subscribed feed of every tenant: one row per feed and stone, with the cells of the feed's own layout.

    Writes one CSV file per feed under ``path`` (a fresh folder in the checkpoint folder if not given).
    """
    feeds = ops.subscribed(read_table(spark, root, "file_options"))
    offered = ops.offered_stones(feeds, read_table(spark, root, "stock_m"), ())
    ops.write_feed_files(feeds, offered, path or new_run_dir(spark, "subscribed_feeds"))
    return offered


SUBSCRIBED_FEEDS_SQL = """
SELECT f.file_idn, s.stock_idn,
       coalesce(list_transform(f.key_mapping, lambda e: coalesce(s.attr[e.attr], '')), []) AS cells
FROM file_options f JOIN stock_m s ON s.co_idn = f.co_idn
WHERE f.stt = 1 AND s.stt = 1 AND list_contains(f.methods, 'refresh') AND list_contains(f.co_allow, f.co_idn)
  AND (coalesce(len(f.search_status), 0) = 0 OR list_contains(f.search_status, s.status))
  AND (coalesce(len(f.search_sh), 0) = 0 OR list_contains(f.search_sh, s.attr['sh']))"""
