"""Media jobs over stock attributes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators import media as ops
from gemline.sources.snapshots import publish, read_snapshot
from gemline.sources.tables import Tables
from gemline.sql import render

DEFAULT_TENANT = 1


def media_retention_candidates(spark: SparkSession, root: str, co=DEFAULT_TENANT, as_of=None, from_days: int = 0,
                               to_days: int = 0, keys=ops.MEDIA_KEYS) -> DataFrame:
    """Sold single stones, sold within a day range, that still hold media to purge."""
    return ops.media_retention_candidates(Tables(spark, root).stock_m, co, as_of, from_days, to_days, keys)


MEDIA_RETENTION_CANDIDATES_SQL = """
WITH s AS (
  SELECT stock_idn, attr['vnm'] AS vnm, attr,
         CASE WHEN length(attr['sal_dte']) = 8 THEN CAST(try_strptime(attr['sal_dte'], '%Y%m%d') AS DATE) END AS sal
  FROM stock_m
  WHERE co_idn = $co AND stt = 1 AND stock_type = 'NR' AND status IN ('MKSD', 'BRC_MKSD')
),
k AS (
  SELECT stock_idn, vnm, list_filter([$kinds], lambda x: x IS NOT NULL) AS kinds
  FROM s WHERE sal IS NOT NULL AND $range
)
SELECT stock_idn, vnm, kinds FROM k WHERE len(kinds) > 0"""


def media_retention_candidates_sql(co=DEFAULT_TENANT, as_of=None, from_days: int = 0, to_days: int = 0,
                                   keys=ops.MEDIA_KEYS) -> str:
    kinds = ", ".join(f"CASE WHEN attr['{k}'] IS NOT NULL AND attr['{k}'] NOT IN ('', 'N') THEN '{k}' END"
                      for k in keys)
    rng = "TRUE" if as_of is None else (
        f"sal BETWEEN CAST(TIMESTAMP '{as_of}' AS DATE) - {int(to_days)} "
        f"AND CAST(TIMESTAMP '{as_of}' AS DATE) - {int(from_days)}")
    return render(MEDIA_RETENTION_CANDIDATES_SQL, co=int(co), kinds=kinds, range=rng)


def media_audit(stock: DataFrame, statuses: DataFrame, templates: DataFrame, objects: DataFrame, co, groups,
                date_key: str = "recpt_dt", as_of=None, days: int = 0, user: str = "MEDIA",
                keys=ops.MEDIA_KEYS) -> tuple[DataFrame, DataFrame]:
    """The media check: candidates missing media are rechecked for every kind against the object listing.

    Returns the next version of ``stock`` (each candidate's media keys set to
    the found path or 'N') and the count of objects found per stone.
    """
    from gemline.operators.attributes import attr_patch

    candidates = ops.media_missing(stock, statuses, co, groups, date_key, as_of, days, keys)
    found = ops.media_reconcile(ops.media_urls(candidates, templates, keys), objects)
    stamp = as_of if as_of is not None else dt.datetime.now()
    return attr_patch(stock, found.select("stock_idn", "patch"), stamp, user), found.select("stock_idn",
                                                                                            "assets_found")


def _one_row_per_stone(stock: DataFrame) -> bool:
    return stock.groupBy("stock_idn").count().where("count > 1 OR stock_idn IS NULL").isEmpty()


def _reset(kinds: Column) -> Column:
    """The patch that sets the media keys in ``kinds`` to 'N'."""
    return F.map_from_arrays(kinds, F.transform(kinds, lambda _: F.lit("N")))


def media_purge(stock: DataFrame, templates: DataFrame, objects: DataFrame, co, as_of=None, from_days: int = 0,
                to_days: int = 0, user: str = "MEDIA", keys=ops.MEDIA_KEYS) -> tuple[DataFrame, DataFrame]:
    """The media purge: object keys to delete for sold stones, and the stock with their media keys set to 'N'.

    Only the kinds a stone still holds are purged and reset.  With one row per stone, each row tells what to purge and
    the stock is not shuffled.  Where a ``stock_idn`` repeats, all its rows are purged and reset, which takes a join.
    """
    from gemline.operators.attributes import attr_patch

    stones = ops.media_retention_candidates(stock, co, as_of, from_days, to_days, keys, also=["co_idn", "attr"])
    if _one_row_per_stone(stock):
        patches = _reset(ops.purged_kinds(co, as_of, from_days, to_days, keys))
    else:
        kinds = stones.select("stock_idn", "kinds")
        stones = stock.select("stock_idn", "co_idn", "attr").join(kinds, "stock_idn")
        patches = kinds.select("stock_idn", _reset(F.col("kinds")).alias("patch"))
    manifest = ops.media_purge_manifest(ops.media_urls(stones, templates, F.col("kinds")), objects)
    stamp = as_of if as_of is not None else dt.datetime.now()
    return manifest, attr_patch(stock, patches, stamp, user)


def run_media_purge(stock: DataFrame, templates: DataFrame, objects: DataFrame, co, path: str, **params) -> DataFrame:
    """Write the purge manifest under ``path``, then publish the stock with the purged media reset; returns the manifest.

    The stock still names the media until the manifest is complete, so a stopped run can be repeated.
    """
    manifest, reset = media_purge(stock, templates, objects, co, **params)
    publish(manifest, os.path.join(path, "manifest"))
    publish(reset, os.path.join(path, "stock_m"))
    return read_snapshot(stock.sparkSession, os.path.join(path, "manifest"))
