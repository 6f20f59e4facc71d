"""Stream jobs over a folder of tables: each runs its stream over the table as it is now and
returns the committed result.  Checkpoints and outputs go to a fresh folder under the cluster's
``spark.checkpoint.dir`` unless ``out_dir`` names one; calling again with the same ``out_dir``
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators.currency import rate_versions
from gemline.operators.feeds import LISTED_STATUSES
from gemline.runtime import new_run_dir
from gemline.sources.tables import table_path
from gemline.sql import render
from gemline.streaming import feed_changes, fx_guard, requests


def stream_fx_guard(spark: SparkSession, root: str, out_dir: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Outcome of every quote, judged in arrival order against the last accepted rate."""
    out_dir = out_dir or new_run_dir(spark, "stream_fx_guard")
    outcomes = fx_guard.run(spark, table_path(root, "fx_quotes"), out_dir, max_files)
    return outcomes.select("poll_id", "co_idn", "currency", "ts", "rate", "outcome")


def stream_fx_history(spark: SparkSession, root: str, out_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """The versioned rate history kept by the quote-guard stream: one row per accepted quote,
    valid until the next accepted quote of its tenant and currency (``stt = 1`` for the open one).

    Runs (or, with an existing ``out_dir``, resumes) the stream over the quotes first.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_fx_guard")
    return rate_versions(fx_guard.run(spark, table_path(root, "fx_quotes"), out_dir, max_files))


def stream_feed_changes(spark: SparkSession, root: str, out_dir: str | None = None,
                        lateness_minutes: int = feed_changes.DEFAULT_LATENESS_MINUTES,
                        max_files: int | None = None) -> DataFrame:
    """Latest change per stone and 15-minute period, routed to upsert, delete or status."""
    out_dir = out_dir or new_run_dir(spark, "stream_feed_changes")
    log = feed_changes.run(spark, table_path(root, "stock_changes"), out_dir, lateness_minutes, max_files)
    return feed_changes.routes(log)


def stream_feed_late_rows(spark: SparkSession, root: str, out_dir: str | None = None,
                          lateness_minutes: int = feed_changes.DEFAULT_LATENESS_MINUTES,
                          max_files: int | None = None) -> DataFrame:
    """The stock changes the feed-change stream dropped as late, each change once, with the
    watermark it missed; the next full feed repairs what they would have changed.

    Runs (or, with an existing ``out_dir``, resumes) the stream over the changes first.
    """
    out_dir = out_dir or new_run_dir(spark, "stream_feed_changes")
    log = feed_changes.run(spark, table_path(root, "stock_changes"), out_dir, lateness_minutes, max_files)
    return feed_changes.late_rows(log)


def stream_unanswered_requests(spark: SparkSession, root: str, out_dir: str | None = None,
                               timeout_minutes: int = requests.DEFAULT_TIMEOUT_MINUTES,
                               max_files: int | None = None) -> DataFrame:
    """Requests with no response within the timeout, each once."""
    out_dir = out_dir or new_run_dir(spark, "stream_unanswered_requests")
    return spark.read.parquet(requests.run(spark, table_path(root, "appl_access_log"), out_dir, timeout_minutes,
                                           max_files))


def stream_request_responses(spark: SparkSession, root: str, out_dir: str | None = None,
                             timeout_minutes: int = requests.DEFAULT_TIMEOUT_MINUTES, max_files: int | None = None) -> DataFrame:
    """Requests and responses read as two streams and matched: each request without a response in time, once.

    The latest requests come out in a later run, when the streams have passed their due time.
    """
    out_dir, log = out_dir or new_run_dir(spark, "stream_request_responses"), table_path(root, "appl_access_log")
    return spark.read.parquet(requests.match(spark, log, log, out_dir, timeout_minutes, max_files=max_files))


# Quotes walked per tenant and currency in poll_id order; last_acc and last_ts belong to the last accepted quote.
STREAM_FX_WALK_CTE = """
RECURSIVE q AS (
  SELECT *, row_number() OVER (PARTITION BY co_idn, currency ORDER BY poll_id) AS rn FROM fx_quotes
),
walk AS (
  SELECT co_idn, currency, rn, poll_id, ts, rate,
         CASE WHEN rate > 0 THEN 'accepted' ELSE 'no_current' END AS outcome,
         CASE WHEN rate > 0 THEN rate END AS last_acc, CASE WHEN rate > 0 THEN ts END AS last_ts
  FROM q WHERE rn = 1
  UNION ALL
  SELECT co_idn, currency, rn, poll_id, ts, rate, o,
         CASE WHEN o = 'accepted' THEN rate ELSE last_acc END, CASE WHEN o = 'accepted' THEN ts ELSE last_ts END
  FROM (
    SELECT q.co_idn, q.currency, q.rn, q.poll_id, q.ts, q.rate, w.last_acc, w.last_ts,
      CASE WHEN w.last_acc IS NOT NULL AND q.ts < w.last_ts THEN 'late'
           WHEN w.last_acc IS NULL THEN (CASE WHEN q.rate > 0 THEN 'accepted' ELSE 'no_current' END)
           WHEN q.rate IS NULL OR q.rate = 0 THEN 'missing'
           WHEN floor(abs(q.rate - w.last_acc) * 100) < 150 THEN 'accepted' ELSE 'rejected' END AS o
    FROM walk w JOIN q ON q.co_idn = w.co_idn AND q.currency = w.currency AND q.rn = w.rn + 1
  )
)"""

STREAM_FX_GUARD_SQL = "WITH " + STREAM_FX_WALK_CTE + """
SELECT poll_id, co_idn, currency, ts, rate, outcome FROM walk"""

# each accepted quote is valid until the next accepted quote of its group in arrival (poll_id) order
STREAM_FX_HISTORY_SQL = "WITH " + STREAM_FX_WALK_CTE + """
SELECT co_idn, currency, poll_id, rate, ts AS valid_from,
       lead(ts) OVER (PARTITION BY co_idn, currency ORDER BY poll_id) AS valid_to,
       CASE WHEN lead(ts) OVER (PARTITION BY co_idn, currency ORDER BY poll_id) IS NULL THEN 1 ELSE 0 END AS stt
FROM walk WHERE outcome = 'accepted'"""

STREAM_FEED_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM stock_changes),
m AS (SELECT *, max(ts) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c),
k AS (SELECT trim(pkt_code) AS pkt_code, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, ts, change_id,
             status, old_status
      FROM m WHERE seen IS NULL OR ts >= seen - INTERVAL $lateness MINUTE),
g AS (
  SELECT pkt_code, window_start, bool_or(coalesce(old_status IN ($listed), false)) AS left_listing,
         max_by(status, CAST(epoch_us(ts) AS HUGEINT) * 100000000000 + change_id) AS status
  FROM k GROUP BY pkt_code, window_start
)
SELECT pkt_code, window_start, status,
       CASE WHEN status IN ($listed) THEN 'upsert' WHEN left_listing THEN 'delete' ELSE 'status' END AS route
FROM g"""

# a change is late when its ts lies more than the lateness before the greatest ts of the changes before it
STREAM_FEED_LATE_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM stock_changes),
m AS (SELECT *, max(ts) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c)
SELECT change_id, co_idn, pkt_code, ts, seen - INTERVAL $lateness MINUTE AS watermark
FROM m WHERE ts < seen - INTERVAL $lateness MINUTE"""

STREAM_UNANSWERED_REQUESTS_SQL = """
SELECT access_log_idn, form_nme, request_method, request_ts, request_ts + INTERVAL $timeout MINUTE AS due
FROM appl_access_log
WHERE response_ts IS NULL OR response_ts > request_ts + INTERVAL $timeout MINUTE"""


def stream_feed_changes_sql(lateness_minutes: int = feed_changes.DEFAULT_LATENESS_MINUTES) -> str:
    return render(STREAM_FEED_CHANGES_SQL, lateness=int(lateness_minutes),
                  listed=", ".join(f"'{s}'" for s in LISTED_STATUSES))


def stream_unanswered_requests_sql(timeout_minutes: int = requests.DEFAULT_TIMEOUT_MINUTES) -> str:
    return render(STREAM_UNANSWERED_REQUESTS_SQL, timeout=int(timeout_minutes))


def stream_feed_late_rows_sql(lateness_minutes: int = feed_changes.DEFAULT_LATENESS_MINUTES) -> str:
    return render(STREAM_FEED_LATE_ROWS_SQL, lateness=int(lateness_minutes))


# a request is settled once both streams are past its due time by the lateness allowed
STREAM_REQUEST_RESPONSES_SQL = """
SELECT access_log_idn, form_nme, request_method, request_ts, request_ts + INTERVAL $timeout MINUTE AS due
FROM appl_access_log, (SELECT least(max(request_ts), max(response_ts)) - INTERVAL $lateness MINUTE AS passed FROM appl_access_log)
WHERE NOT coalesce(response_ts BETWEEN request_ts AND request_ts + INTERVAL $timeout MINUTE, false)
  AND request_ts + INTERVAL $timeout MINUTE < passed"""


def stream_request_responses_sql(timeout_minutes: int = requests.DEFAULT_TIMEOUT_MINUTES) -> str:
    return render(STREAM_REQUEST_RESPONSES_SQL, timeout=int(timeout_minutes), lateness=requests.DEFAULT_LATENESS_MINUTES)
