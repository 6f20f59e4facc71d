"""Marketplace feed jobs: current status, withdrawals, status batches and feed files.

Without parameters a job covers tenant 1 and every change in the table;
``as_of`` and ``minutes`` give the look-back window ``(as_of - minutes, as_of]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gemline.operators import feeds as ops
from gemline.runtime import new_run_dir
from gemline.sources import feed_files
from gemline.sources.tables import Tables
from gemline.sql import render

DEFAULT_TENANT = 1
FEED_NAME = "Stock_~datetime~.csv"
FEED_STAMP = dt.datetime(2024, 7, 1, 0, 0, 0)


def stock_status_current(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest known status of every stone from its change history."""
    return ops.stock_status_current(Tables(spark, root).stock_changes, as_of)


def feed_deletes(spark: SparkSession, root: str, co=DEFAULT_TENANT, as_of=None, minutes=None,
                 listed=ops.LISTED_STATUSES) -> DataFrame:
    """Stones to withdraw: they left a listed status in the look-back and are still unlisted."""
    t = Tables(spark, root)
    return ops.feed_deletes(t.stock_changes, t.stock_m, co, as_of, minutes, listed)


def status_batches(spark: SparkSession, root: str, co=DEFAULT_TENANT, as_of=None, minutes=None,
                   batch_size: int = 500) -> DataFrame:
    """Recently changed stones as comma-joined code lists per status, for status updates."""
    return ops.status_batches(Tables(spark, root).stock_changes, co, as_of, minutes, batch_size)


def feed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Display width of each column of the stock feed."""
    return ops.feed_column_profile(ops.stock_feed(Tables(spark, root).stock_m))


def csv_feed_quoted(spark: SparkSession, root: str, path: str | None = None, name: str = FEED_NAME,
                    as_of: dt.datetime = FEED_STAMP) -> DataFrame:
    """Write the stock feed as fully quoted CSV under a time-stamped name; return the rows read back."""
    path = path or new_run_dir(spark, "csv_feed_quoted")
    written = feed_files.write_csv_quoted(ops.stock_feed(Tables(spark, root).stock_m), path, name, as_of)
    return feed_files.read_csv_feed(spark, written, ops.FEED_COLUMNS)


def csv_feed_replace(spark: SparkSession, root: str, path: str | None = None, mode: str = "replace") -> DataFrame:
    """Write the stock feed as minimally quoted CSV (merge or replace); return the rows read back."""
    path = path or new_run_dir(spark, "csv_feed_replace")
    feed_files.write_csv_minimal(ops.stock_feed(Tables(spark, root).stock_m), path, mode)
    return feed_files.read_csv_feed(spark, path, ops.FEED_COLUMNS)


def csv_feed_stripped(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the legacy stock feed with quotes removed from cells; return the rows read back."""
    path = path or new_run_dir(spark, "csv_feed_stripped")
    feed_files.write_csv_stripped(ops.stock_feed(Tables(spark, root).stock_m), path)
    return feed_files.read_csv_feed(spark, path, ops.FEED_COLUMNS)


def json_feed_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the stock feed as header-keyed JSON records; return the records read back."""
    path = path or new_run_dir(spark, "json_feed_records")
    feed_files.write_json_records(ops.stock_feed(Tables(spark, root).stock_m), path)
    return feed_files.read_json_feed(spark, path, ops.FEED_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------------------------------------

STOCK_FEED_SQL = """
SELECT coalesce(CAST(stock_idn AS VARCHAR), '') AS stock_idn, coalesce(attr['vnm'], '') AS vnm,
       coalesce(attr['crtwt'], '') AS crtwt, coalesce(status, '') AS status
FROM stock_m"""

STOCK_FEED_STRIPPED_SQL = """
SELECT replace(replace(stock_idn, '''', ''), '"', '') AS stock_idn, replace(replace(vnm, '''', ''), '"', '') AS vnm,
       replace(replace(crtwt, '''', ''), '"', '') AS crtwt, replace(replace(status, '''', ''), '"', '') AS status
FROM (""" + STOCK_FEED_SQL + ")"

FEED_COLUMN_PROFILE_SQL = """
WITH w AS (
  SELECT max(CASE WHEN c IS NULL OR c IN ('null', 'NA', 'na') THEN 0 ELSE length(c) END) AS cell, h, pos
  FROM (SELECT CAST(stock_idn AS VARCHAR) AS c, 'stock_idn' AS h, 1 AS pos FROM stock_m
        UNION ALL SELECT attr['vnm'], 'vnm', 2 FROM stock_m
        UNION ALL SELECT attr['crtwt'], 'crtwt', 3 FROM stock_m
        UNION ALL SELECT status, 'status', 4 FROM stock_m)
  GROUP BY h, pos
)
SELECT h AS heading, CAST(pos AS INTEGER) AS position, CAST(greatest(length(h), coalesce(cell, 0)) + 3 AS INTEGER) AS width
FROM w ORDER BY pos"""

# latest change per trimmed code at or before as_of
LATEST_CHANGE_CTE = """
chg AS (
  SELECT *, trim(pkt_code) AS code FROM stock_changes
  WHERE $co_cond AND ts <= TIMESTAMP '$as_of_ts'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY ts DESC, change_id DESC) AS rn FROM chg
)"""

STOCK_STATUS_CURRENT_SQL = "WITH " + LATEST_CHANGE_CTE + """
SELECT code AS pkt_code, co_idn, status, ts, change_id FROM ranked WHERE rn = 1"""

FEED_DELETES_SQL = "WITH " + LATEST_CHANGE_CTE + """,
leaving AS (
  SELECT DISTINCT code FROM chg
  WHERE ts > TIMESTAMP '$from_ts' AND old_status IN ($listed) AND status NOT IN ($listed)
),
gone AS (
  SELECT r.code, r.status FROM ranked r JOIN leaving l USING (code)
  WHERE r.rn = 1 AND r.status NOT IN ($listed)
)
SELECT s.stock_idn, g.status FROM gone g JOIN stock_m s ON s.pkt_code = g.code"""

STATUS_BATCHES_SQL = """
WITH chg AS (
  SELECT *, trim(pkt_code) AS code FROM stock_changes
  WHERE $co_cond AND ts <= TIMESTAMP '$as_of_ts' AND ts > TIMESTAMP '$from_ts'
),
latest AS (
  SELECT code, status FROM (
    SELECT code, status, row_number() OVER (PARTITION BY code ORDER BY ts DESC, change_id DESC) AS rn FROM chg)
  WHERE rn = 1
),
numbered AS (
  SELECT code, status, row_number() OVER (PARTITION BY status ORDER BY code) AS seq FROM latest
)
SELECT status, CAST((seq - 1) // $batch_size + 1 AS INTEGER) AS batch, string_agg(code, ',' ORDER BY code) AS codes,
       CAST(count(*) AS INTEGER) AS n
FROM numbered GROUP BY ALL"""


def _params(co, as_of, minutes) -> dict[str, str]:
    end = dt.datetime.fromisoformat(str(as_of)) if as_of is not None else dt.datetime(9999, 12, 31)
    start = end - dt.timedelta(minutes=int(minutes)) if (as_of is not None and minutes is not None) \
        else dt.datetime(1, 1, 1)
    return {"co_cond": "TRUE" if co is None else f"co_idn = {int(co)}", "as_of_ts": end.isoformat(sep=" "),
            "from_ts": start.isoformat(sep=" ")}


def stock_status_current_sql(as_of=None) -> str:
    return render(STOCK_STATUS_CURRENT_SQL, **_params(None, as_of, None))


def feed_deletes_sql(co=DEFAULT_TENANT, as_of=None, minutes=None, listed=ops.LISTED_STATUSES) -> str:
    return render(FEED_DELETES_SQL, listed=", ".join(f"'{s}'" for s in listed), **_params(co, as_of, minutes))


def status_batches_sql(co=DEFAULT_TENANT, as_of=None, minutes=None, batch_size: int = 500) -> str:
    return render(STATUS_BATCHES_SQL, batch_size=int(batch_size), **_params(co, as_of, minutes))
