"""Exchange-rate jobs: the quote guard and the versioned rate history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators import currency as ops
from gemline.operators import sales
from gemline.runtime import exists, new_run_dir
from gemline.sources.snapshots import publish, read_snapshot
from gemline.sources.tables import Tables


def fx_guard(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every quote against the last accepted rate of its tenant and currency."""
    return ops.fx_guard(Tables(spark, root).fx_quotes)


def exchange_rate_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the rate history in the versioned table ``target`` up to date with the quotes; returns the history.

    Only quotes after the open rate of their tenant and currency are judged, against that rate.  The first one
    accepted closes it.  Running the job again adds nothing.
    """
    quotes = Tables(spark, root).fx_quotes
    target = target or new_run_dir(spark, "exchange_rate_update")
    if not exists(spark, target):
        publish(ops.fx_history(quotes), target)
        return read_snapshot(spark, target)
    history = read_snapshot(spark, target)
    current = history.where("stt = 1")
    after = current.select("co_idn", "currency", F.struct(F.col("valid_from").alias("ts"), "poll_id").alias("last"))
    fresh = quotes.join(after, ["co_idn", "currency"], "left").where(
        F.col("last").isNull() | (F.struct("ts", "poll_id") > F.col("last"))).drop("last")
    added = ops.fx_history(fresh, current.select("co_idn", "currency", "rate"))
    publish(ops.close_history(history, added), target)
    return read_snapshot(spark, target)


def rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert row per rejected or missing quote."""
    return fx_guard(spark, root).filter(F.col("outcome").isin("rejected", "missing"))


# Sequential walk per tenant and currency in (ts, poll_id) order; last_acc is the last accepted rate.
FX_WALK_CTE = """
RECURSIVE q AS (
  SELECT *, row_number() OVER (PARTITION BY co_idn, currency ORDER BY ts, poll_id) AS rn FROM fx_quotes
),
walk AS (
  SELECT co_idn, currency, rn, poll_id, ts, rate, CAST(NULL AS DECIMAL(10,4)) AS reference,
         CASE WHEN rate > 0 THEN 'accepted' ELSE 'no_current' END AS outcome,
         CASE WHEN rate > 0 THEN rate END AS last_acc
  FROM q WHERE rn = 1
  UNION ALL
  SELECT q.co_idn, q.currency, q.rn, q.poll_id, q.ts, q.rate,
    CASE WHEN w.last_acc IS NULL OR q.rate IS NULL OR q.rate = 0 THEN NULL ELSE w.last_acc END,
    CASE WHEN w.last_acc IS NULL THEN (CASE WHEN q.rate > 0 THEN 'accepted' ELSE 'no_current' END)
         WHEN q.rate IS NULL OR q.rate = 0 THEN 'missing'
         WHEN floor(abs(q.rate - w.last_acc) * 100) < 150 THEN 'accepted' ELSE 'rejected' END,
    CASE WHEN w.last_acc IS NULL THEN (CASE WHEN q.rate > 0 THEN q.rate END)
         WHEN q.rate IS NULL OR q.rate = 0 THEN w.last_acc
         WHEN floor(abs(q.rate - w.last_acc) * 100) < 150 THEN q.rate ELSE w.last_acc END
  FROM walk w JOIN q ON q.co_idn = w.co_idn AND q.currency = w.currency AND q.rn = w.rn + 1
)"""

FX_GUARD_SQL = "WITH " + FX_WALK_CTE + """
SELECT poll_id, co_idn, currency, ts, rate, reference, outcome FROM walk"""

EXCHANGE_RATE_UPDATE_SQL = "WITH " + FX_WALK_CTE + """
SELECT co_idn, currency, poll_id, rate, ts AS valid_from,
       lead(ts) OVER (PARTITION BY co_idn, currency ORDER BY ts, poll_id) AS valid_to,
       CASE WHEN lead(ts) OVER (PARTITION BY co_idn, currency ORDER BY ts, poll_id) IS NULL THEN 1 ELSE 0 END AS stt
FROM walk WHERE outcome = 'accepted'"""


def current_fx_rate(spark: SparkSession, root: str, co=1, currency: str = "INR") -> DataFrame:
    """The active, open-ended rate of ``currency`` for tenant ``co`` after reading every quote.

    The guard folds each tenant and currency on its own, so only that
    group's quotes are read: the filter reaches the Parquet scan and the
    sequential fold runs over one group instead of all of them.
    """
    quotes = Tables(spark, root).fx_quotes.filter((F.col("co_idn") == F.lit(co)) & (F.col("currency") == F.lit(currency)))
    return ops.current_fx_rate(ops.fx_history(quotes), co, currency)


RATE_ALERTS_SQL = "SELECT * FROM (" + FX_GUARD_SQL + ") WHERE outcome IN ('rejected', 'missing')"

CURRENT_FX_RATE_SQL = "SELECT * FROM (" + EXCHANGE_RATE_UPDATE_SQL + """)
WHERE co_idn = $co AND currency = '$currency' AND stt = 1 AND valid_to IS NULL"""


def current_fx_rate_sql(co=1, currency: str = "INR") -> str:
    from gemline.sql import render

    return render(CURRENT_FX_RATE_SQL, co=int(co), currency=currency)


def sales_in_local_currency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly single-stone sales of every tenant in each of its currencies, at the rate in force at each sale."""
    t = Tables(spark, root)
    facts = sales.stone_facts(t.transaction_sales, t.transaction_d_sales, t.stock_m, t.stock_process,
                              process_names=sales.SALE_PROCESSES, keys=("trns_ts",))
    moments = facts.where(F.col("stock_type").isin(*sales.SINGLE_STONE_TYPES)).groupBy("co_idn", "trns_ts").agg(
        F.sum("lines").alias("lines"), F.sum("valued").alias("valued"), F.sum("v_unit").alias("dollars"))
    return ops.sales_in_currencies(moments, ops.fx_history(t.fx_quotes))


# cents * thousandths of a carat * 1/10000 rate units = 1/10^9 of the currency
SALES_IN_LOCAL_CURRENCY_SQL = "WITH " + FX_WALK_CTE + """,
rates AS (
  SELECT co_idn, currency, rate, ts AS valid_from,
         lead(ts) OVER (PARTITION BY co_idn, currency ORDER BY ts, poll_id) AS valid_to
  FROM walk WHERE outcome = 'accepted'
),
sold AS (
  SELECT row_number() OVER () AS line, h.co_idn, h.trns_ts, CAST(d.weight * 1000 AS HUGEINT) AS wm,
         CAST(coalesce(d.sal_rte, d.quot) * 100 AS HUGEINT) * 10000
           // CAST(nullif(coalesce(d.sal_exh_rte, d.quot_exh_rte), 0) * 10000 AS HUGEINT) AS cents
  FROM transaction_d_sales d JOIN transaction_sales h USING (transaction_sales_idn)
  JOIN stock_process p ON p.process_idn = h.process_idn AND p.co_idn = h.co_idn
  JOIN stock_m s ON s.stock_idn = d.stock_idn AND s.co_idn = h.co_idn
  WHERE d.status IN ('CF', 'IS') AND p.nme IN ('lsale', 'sale', 'branch_sale') AND s.stock_type = 'NR'
    AND coalesce(s.attr['special'], '10') <> '60'
),
valued AS (
  SELECT sold.co_idn, CAST(date_trunc('month', trns_ts) AS DATE) AS month, c.currency,
         cents * wm * CAST(r.rate * 10000 AS HUGEINT) AS v
  FROM sold JOIN (SELECT DISTINCT co_idn, currency FROM rates) c ON c.co_idn = sold.co_idn
  LEFT JOIN rates r ON r.co_idn = sold.co_idn AND r.currency = c.currency AND r.valid_from <= trns_ts
    AND (r.valid_to IS NULL OR r.valid_to > trns_ts)
)
SELECT co_idn, month, currency, count(*), count(*) - count(v),
       CAST(CAST(coalesce(sum(v), 0) AS HUGEINT) // 10000000 AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2))
FROM valued GROUP BY ALL"""
