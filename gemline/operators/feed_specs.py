"""Marketplace feed definitions: which feeds run, their layouts, and the rows they carry.

A feed definition (``file_options``) is configuration: a few rows per
tenant.  Its column mapping is an ordered list of ``(heading, expression)``
pairs in Spark SQL over the stock columns, and its search filter a Spark SQL
predicate, so a partner layout is a projection Catalyst prunes and pushes
down like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FORMAT = "csv"
LISTED = "status IN ('MKAV', 'BRAV', 'LB_PRI')"


def feed_config(file_options: DataFrame, co, feed: int | str) -> DataFrame:
    """The active definition of one feed of tenant ``co``, by id or by name.

    Columns: ``file_idn, co_idn, portal, file_nme, file_format`` (default
    'csv'), ``search, mapping, mail_format``; account secrets are left out.
    """
    by = (F.col("file_idn") == F.lit(feed)) if isinstance(feed, int) else (F.col("file_nme") == F.lit(feed))
    return file_options.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1) & by).select(
        "file_idn", "co_idn", "portal", "file_nme",
        F.coalesce(F.nullif(F.col("file_format"), F.lit("")), F.lit(DEFAULT_FORMAT)).alias("file_format"),
        "search", "mapping", "mail_format")


def feed_rows(stock: DataFrame, co, mapping: Sequence[tuple[str, str]], search: str | None = None) -> DataFrame:
    """Live stones of ``co`` matching ``search``, in the layout ``mapping``; every cell is text, null as ''."""
    rows = stock.filter((F.col("co_idn") == F.lit(co)) & (F.col("stt") == 1))
    if search:
        rows = rows.filter(F.expr(search))
    return rows.select(*[F.coalesce(F.expr(e).cast("string"), F.lit("")).alias(h) for h, e in mapping])


def feed_delta(stock: DataFrame, co, mapping: Sequence[tuple[str, str]], search: str | None, as_of,
               minutes: int = 15) -> DataFrame:
    """``feed_rows`` of the stones modified in ``(as_of - minutes, as_of]``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = stock.filter((F.col("modified_ts") <= end)
                          & (F.col("modified_ts") > end - F.make_dt_interval(mins=F.lit(int(minutes)))))
    return feed_rows(recent, co, mapping, search)


def feed_subscriptions(portals: DataFrame, file_options: DataFrame, process: str) -> DataFrame:
    """Active feeds of portals that support ``process``, for each allowed tenant that owns the feed.

    ``update`` stands for ``delete`` then ``status``.  Both inputs are
    configuration; the join is on the portal name.
    """
    methods = ["delete", "status"] if process == "update" else [process]
    p = portals.filter(F.col("stt") == 1).select("portal", F.explode("methods").alias("method")) \
        .filter(F.col("method").isin(*methods))
    f = file_options.filter(F.col("stt") == 1).select("file_idn", "co_idn", "portal", "file_nme",
                                                       F.explode("co_allow").alias("allowed"))
    routed = p.join(f, "portal").filter(F.col("allowed") == F.col("co_idn"))
    return routed.select("method", "portal", "co_idn", "file_idn", "file_nme").distinct()


def feed_with_partner_stock(own: DataFrame, partner: DataFrame, clients: DataFrame, co) -> DataFrame:
    """``own`` with ``partner``'s rows appended by position, when tenant ``co`` is a group account.

    The gate (``account_ds`` like 'GD%') is a semi join on the one client
    row, so the plan needs no value from the driver.  Duplicates stay.
    """
    gate = clients.filter((F.col("co_idn") == F.lit(co)) & F.col("account_ds").startswith("GD")).select(
        F.lit(1).alias("_gate")).limit(1)
    appended = partner.toDF(*own.columns).withColumn("_gate", F.lit(1)).join(gate, "_gate", "left_semi").drop("_gate")
    return own.unionByName(appended)


def array_rows_to_table(rows: DataFrame, header: Sequence[str], values: str = "values") -> DataFrame:
    """Name positional values by ``header``; a null or missing cell becomes ''."""
    return rows.select(*[F.coalesce(F.get(F.col(values), i), F.lit("")).alias(h) for i, h in enumerate(header)])


def json_recordset(df: DataFrame, column: str, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of the JSON array of objects in ``column`` typed by the DDL ``schema``; bad text gives no rows."""
    parsed = F.from_json(F.col(column), f"array<struct<{schema}>>")
    return df.select(*keep, F.explode(parsed).alias("_r")).select(*keep, "_r.*")
