"""Sales report jobs over a folder of tables.

Every job is ``job(spark, root, **params)``.  Without parameters a per-tenant
job reports tenant 1 over its whole history; ``start``/``end`` (dates,
inclusive) narrow the period.  The reference SQL beside each job states the
same result for DuckDB, on scaled integers so that every cut is exact.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.functions.dates import as_date
from gemline.operators import sales as ops
from gemline.runtime import cut_lineage, new_run_dir
from gemline.sources.tables import Tables
from gemline.sql import period_params, render, tenant_condition

DEFAULT_TENANT = 1


def _args(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.transaction_sales, t.transaction_d_sales, t.stock_m, t.stock_process


def sales_lines(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Confirmed or issued sale lines of one tenant and period with header, stone and process."""
    h, ln, s, p = _args(spark, root)
    return ops.sales_lines(h, ln, s, p, co, start, end)


def sold_by_shape(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Single stones sold in a period, Round against Fancy."""
    return ops.sold_by_shape(*_args(spark, root), co, start, end)


def delivered_by_shape(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Single stones delivered in a period, Round against Fancy."""
    return ops.delivered_by_shape(*_args(spark, root), co, start, end)


def parcel_sold(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Parcels sold in a period, without currency conversion."""
    return ops.parcel_sold(*_args(spark, root), co, start, end)


def parcel_delivered(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Parcels delivered in a period, value converted to dollars."""
    return ops.parcel_delivered(*_args(spark, root), co, start, end)


def parcel_sold_rounded(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Parcels sold, value rounded to whole dollars on the sale rate only."""
    return ops.parcel_sold_rounded(*_args(spark, root), co, start, end)


def sales_by_employee(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Single stones sold per salesperson id, highest value first."""
    return ops.sales_by_employee(*_args(spark, root), co, start, end)


def sold_by_shape_daily(spark: SparkSession, root: str, co=None, start=None, end=None) -> DataFrame:
    """Single-stone sales per tenant and day over the whole history."""
    return ops.sold_by_shape_daily(*_args(spark, root), co, start, end)


def distinct_buyers(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None) -> DataFrame:
    """Number of distinct buyers of a tenant in a period; a null buyer counts once."""
    t = Tables(spark, root)
    return ops.distinct_buyers(t.transaction_sales, t.transaction_d_sales, t.buyer_terms, t.stock_process,
                               co, start, end)


def sales_summary_with_total(spark: SparkSession, root: str, co=DEFAULT_TENANT, start=None, end=None,
                             section: str = "sold") -> DataFrame:
    """One report section: shape rows, the Parcel row and the Total row."""
    h, ln, s, p = _args(spark, root)
    if section == "sold":
        facts = ops.stone_facts(h, ln, s, p, co, start, end, ops.SALE_PROCESSES + ops.PARCEL_SALE_PROCESSES)
        return ops.summary_with_total(ops.sold_by_shape_from_facts(facts), ops.parcel_sold_from_facts(facts))
    if section == "delivered":
        facts = ops.stone_facts(h, ln, s, p, co, start, end,
                                ops.DELIVERY_PROCESSES + ops.PARCEL_DELIVERY_PROCESSES)
        return ops.summary_with_total(ops.delivered_by_shape_from_facts(facts),
                                      ops.parcel_delivered_from_facts(facts))
    raise ValueError(f"unknown section {section!r}")


def report_period(as_of=None, days=None) -> tuple[dt.date | None, dt.date | None]:
    """The dates ``[as_of - days, as_of]``; no ``as_of`` means the whole history."""
    end = as_date(as_of)
    if end is None:
        return None, None
    return end - dt.timedelta(days=int(days or 0)), end


def period_label(as_of=None, days=None) -> str:
    start, end = report_period(as_of, days)
    if end is None:
        return "All dates"
    kind = "Weekly" if days == 5 else "Daily"
    return f"{kind} {start:%d-%m-%Y} to {end:%d-%m-%Y}"


def sales_summary_report(spark: SparkSession, root: str, co=None, as_of=None, days=None, path: str | None = None) -> DataFrame:
    """The periodic sales report of each tenant as rows ``(co_idn, section, label, qty, crtwt, vlu)``.

    Sections: ``sold`` and ``delivered`` (shape rows, Parcel, Total),
    ``employee`` (one row per salesperson id, 'none' for a null id) and
    ``buyers`` (the distinct-buyer count).  Every figure comes from one aggregate, so each table is read once.
    ``co`` None reports every tenant that has processes.

    Under ``path`` (a fresh folder in the checkpoint folder if not given) the run adds the rows to ``report``, by tenant
    and period, one message per tenant with the period's label to ``messages``, and the number of rows to ``log``.
    """
    h, ln, s, p = _args(spark, root)
    start, end = report_period(as_of, days)
    p = cut_lineage(p.filter(ops.tenant_filter("co_idn", co)).select("process_idn", "co_idn", "nme"), spark)  # a lookup of a few rows
    cells = cut_lineage(ops.report_cells(h, ln, s, p, co, start, end), spark)
    tenants = p.select("co_idn").distinct()
    rows = cut_lineage(ops.report_rows(cells, Tables(spark, root).buyer_terms, tenants), spark)

    path, label = path or new_run_dir(spark, "sales_summary_report"), F.lit(period_label(as_of, days)).alias("period")
    rows.select("*", label).write.mode("append").partitionBy("co_idn", "period").parquet(os.path.join(path, "report"))
    counts = rows.groupBy("co_idn").agg(F.count(F.lit(1)).alias("rows"))
    counts.select("co_idn", label).write.mode("append").parquet(os.path.join(path, "messages"))
    counts.select("co_idn", label, "rows").write.mode("append").parquet(os.path.join(path, "log"))
    return rows


# --- reference SQL (DuckDB) -------------------------------------------------------------------------------

# Lines of the period joined to header, process and stone, with money as scaled integers:
# wm = weight in 1/1000 ct, ww = corrected weight in 1/1000 ct, rc = rate in cents, sc = sale rate in cents,
# fu = exchange rate in 1/10000 units (null when zero).
SALE_LINE_UNITS_CTE = """
hdr AS (
  SELECT t.transaction_sales_idn, t.co_idn, t.emp_idn, t.buyer_terms_idn, t.trns_ts, p.nme
  FROM transaction_sales t
  JOIN stock_process p ON p.process_idn = t.process_idn AND p.co_idn = t.co_idn
  WHERE $co_cond AND t.trns_ts >= TIMESTAMP '$start_ts' AND t.trns_ts < TIMESTAMP '$end_ts'
),
lines AS (
  SELECT h.co_idn, d.transaction_sales_idn, d.stock_idn, d.qty, d.weight, d.sal_rte, d.quot,
         d.sal_exh_rte, d.quot_exh_rte, d.issval['wt_diff'] AS wt_diff, h.emp_idn, h.buyer_terms_idn,
         h.trns_ts, s.stock_type, s.attr['sh'] AS sh, h.nme
  FROM transaction_d_sales d
  JOIN hdr h ON h.transaction_sales_idn = d.transaction_sales_idn
  JOIN stock_m s ON s.stock_idn = d.stock_idn AND s.co_idn = h.co_idn
  WHERE d.status IN ('CF', 'IS') AND coalesce(s.attr['special'], '10') <> '60'
),
units AS (
  SELECT *,
    CASE WHEN try_cast(sh AS INTEGER) = 10 THEN 'Round' ELSE 'Fancy' END AS shape,
    CAST(weight * 1000 AS HUGEINT) AS wm,
    CAST((weight + coalesce(try_cast(wt_diff AS DECIMAL(12,3)), 0)) * 1000 AS HUGEINT) AS ww,
    CAST(coalesce(sal_rte, quot) * 100 AS HUGEINT) AS rc,
    CAST(sal_rte * 100 AS HUGEINT) AS sc,
    CAST(nullif(coalesce(sal_exh_rte, quot_exh_rte), 0) * 10000 AS HUGEINT) AS fu
  FROM lines
)"""

SALES_LINES_SQL = """
WITH """ + SALE_LINE_UNITS_CTE + """
SELECT transaction_sales_idn, stock_idn, qty, weight, sal_rte, quot, sal_exh_rte, quot_exh_rte, wt_diff,
       emp_idn, buyer_terms_idn, trns_ts, stock_type, sh, nme
FROM lines
"""

# value columns: unit = cents of trunc2(rate / fx) * 1/1000 ct -> 1e-5 dollars;
# exact = rate * weight / fx in 1e-12 dollars (rc * wm * 1e11 / fu).
SHAPE_ROWS_SELECT = """
SELECT $keys shape,
  CAST(sum(qty) AS BIGINT) AS qty,
  CAST(CAST(sum(wm) // 10 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS crtwt,
  CAST(CAST(sum(((rc * 10000) // fu) * wm) // 1000000 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS vlu
FROM units WHERE stock_type = 'NR' AND nme IN ($processes)
GROUP BY ALL"""

SOLD_BY_SHAPE_SQL = "WITH " + SALE_LINE_UNITS_CTE + "\n" + SHAPE_ROWS_SELECT.replace(
    "$processes", "'lsale', 'sale', 'branch_sale'").replace("$keys", "") + "\nORDER BY shape DESC"

DELIVERED_BY_SHAPE_SQL = "WITH " + SALE_LINE_UNITS_CTE + "\n" + SHAPE_ROWS_SELECT.replace(
    "$processes", "'delivery', 'branch_delivery'").replace("$keys", "") + "\nORDER BY shape DESC"

SOLD_BY_SHAPE_DAILY_SQL = "WITH " + SALE_LINE_UNITS_CTE + "\n" + SHAPE_ROWS_SELECT.replace(
    "$processes", "'lsale', 'sale', 'branch_sale'").replace(
    "$keys", "co_idn, CAST(trns_ts AS DATE) AS sale_date,") + "\nORDER BY co_idn, sale_date, shape DESC"

PARCEL_SOLD_SELECT = """
SELECT $keys
  CAST(sum(qty) AS BIGINT) AS qty,
  CAST(CAST(sum(ww) AS DECIMAL(24,0)) * 0.001 AS DECIMAL(24,3)) AS crtwt,
  CAST(CAST(sum(ww * rc) // 1000000 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS vlu
FROM units WHERE stock_type IN ('MIX', 'SMX') AND nme IN ('mix_sale', 'mix_branch_sale', 'mix_lsale')"""

PARCEL_DELIVERED_SELECT = """
SELECT $keys
  CAST(sum(qty) AS BIGINT) AS qty,
  CAST(CAST(sum(ww) AS DECIMAL(24,0)) * 0.001 AS DECIMAL(24,3)) AS crtwt,
  CAST(CAST(sum((ww * rc * 100000000000) // fu) // 10000000000000 AS DECIMAL(24,0)) * 0.01
       AS DECIMAL(24,2)) AS vlu
FROM units WHERE stock_type IN ('MIX', 'SMX') AND nme IN ('mix_delivery', 'mix_branch_delivery')"""

PARCEL_SOLD_SQL = "WITH " + SALE_LINE_UNITS_CTE + "\n" + PARCEL_SOLD_SELECT.replace("$keys", "")

PARCEL_DELIVERED_SQL = "WITH " + SALE_LINE_UNITS_CTE + "\n" + PARCEL_DELIVERED_SELECT.replace("$keys", "")

PARCEL_SOLD_ROUNDED_SQL = "WITH " + SALE_LINE_UNITS_CTE + """
SELECT CAST(sum(qty) AS BIGINT) AS qty,
  CAST(CAST(sum(ww) AS DECIMAL(24,0)) * 0.001 AS DECIMAL(24,3)) AS crtwt,
  CAST(CASE WHEN sum(ww * sc) >= 0 THEN (sum(ww * sc) + 50000) // 100000
            ELSE -((50000 - sum(ww * sc)) // 100000) END AS DECIMAL(24,0)) AS vlu
FROM units WHERE stock_type IN ('MIX', 'SMX') AND nme IN ('mix_sale', 'mix_branch_sale', 'mix_lsale')
"""

EMPLOYEE_ROWS_SELECT = """
SELECT $keys emp_idn,
  CAST(sum(qty) AS BIGINT) AS qty,
  CAST(CAST(sum(wm) // 10 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS crtwt,
  CAST(CAST(sum((rc * wm * 100000000000) // fu) // 10000000000000 AS DECIMAL(24,0)) * 0.01
       AS DECIMAL(24,2)) AS vlu
FROM units WHERE stock_type = 'NR' AND nme IN ('lsale', 'sale', 'branch_sale')
GROUP BY ALL"""

SALES_BY_EMPLOYEE_SQL = "WITH " + SALE_LINE_UNITS_CTE + "\n" + EMPLOYEE_ROWS_SELECT.replace(
    "$keys", "") + "\nORDER BY vlu DESC NULLS FIRST"

BUYERS_CTE = """
buyer_terms_used AS (
  SELECT DISTINCT t.co_idn, t.buyer_terms_idn
  FROM transaction_sales t
  JOIN stock_process p ON p.process_idn = t.process_idn AND p.co_idn = t.co_idn
  WHERE $co_cond AND t.trns_ts >= TIMESTAMP '$start_ts' AND t.trns_ts < TIMESTAMP '$end_ts'
    AND p.nme IN ('lsale', 'sale', 'branch_sale', 'delivery', 'branch_delivery', 'mix_sale')
    AND EXISTS (SELECT 1 FROM transaction_d_sales d
                WHERE d.transaction_sales_idn = t.transaction_sales_idn AND d.status IN ('CF', 'IS'))
),
buyers AS (
  SELECT DISTINCT u.co_idn, b.nme_idn FROM buyer_terms_used u JOIN buyer_terms b USING (buyer_terms_idn)
)"""

DISTINCT_BUYERS_SQL = "WITH " + BUYERS_CTE + "\nSELECT CAST(count(*) AS BIGINT) AS buyers FROM buyers"

SUMMARY_WITH_TOTAL_SQL = "WITH " + SALE_LINE_UNITS_CTE + """,
shapes AS (""" + SHAPE_ROWS_SELECT.replace("$keys", "").replace("$processes", "'lsale', 'sale', 'branch_sale'") + """),
parcel AS (""" + PARCEL_SOLD_SELECT.replace("$keys", "") + """),
body AS (
  SELECT shape AS label, qty, CAST(crtwt AS DECIMAL(24,3)) AS crtwt, vlu, 0 AS ord FROM shapes
  UNION ALL
  SELECT 'Parcel', qty, crtwt, vlu, 1 FROM parcel WHERE qty IS NOT NULL
)
SELECT label, qty, crtwt, vlu FROM (
  SELECT label, qty, crtwt, vlu, ord FROM body
  UNION ALL
  SELECT 'Total', CAST(sum(qty) AS BIGINT), CAST(CAST(floor(sum(crtwt) * 100) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,3)),
         CAST(CAST(floor(sum(vlu) * 100) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)), 2 FROM body
) ORDER BY ord, label DESC
"""

SALES_SUMMARY_REPORT_SQL = "WITH " + SALE_LINE_UNITS_CTE + "," + BUYERS_CTE + """,
tenants AS (SELECT DISTINCT co_idn FROM stock_process WHERE $co_cond_p),
sold_shapes AS (""" + SHAPE_ROWS_SELECT.replace("$keys", "co_idn,").replace(
    "$processes", "'lsale', 'sale', 'branch_sale'") + """),
delivered_shapes AS (""" + SHAPE_ROWS_SELECT.replace("$keys", "co_idn,").replace(
    "$processes", "'delivery', 'branch_delivery'") + """),
sold_parcel AS (""" + PARCEL_SOLD_SELECT.replace("$keys", "co_idn,") + """ GROUP BY co_idn),
delivered_parcel AS (""" + PARCEL_DELIVERED_SELECT.replace("$keys", "co_idn,") + """ GROUP BY co_idn),
body AS (
  SELECT co_idn, 'sold' AS section, shape AS label, qty, CAST(crtwt AS DECIMAL(24,3)) AS crtwt, vlu
  FROM sold_shapes
  UNION ALL SELECT co_idn, 'sold', 'Parcel', qty, crtwt, vlu FROM sold_parcel WHERE qty IS NOT NULL
  UNION ALL SELECT co_idn, 'delivered', shape, qty, CAST(crtwt AS DECIMAL(24,3)), vlu FROM delivered_shapes
  UNION ALL SELECT co_idn, 'delivered', 'Parcel', qty, crtwt, vlu FROM delivered_parcel WHERE qty IS NOT NULL
),
totals AS (
  SELECT t.co_idn, s.section, 'Total' AS label, CAST(sum(b.qty) AS BIGINT) AS qty,
         CAST(CAST(floor(sum(b.crtwt) * 100) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,3)) AS crtwt,
         CAST(CAST(floor(sum(b.vlu) * 100) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS vlu
  FROM tenants t CROSS JOIN (VALUES ('sold'), ('delivered')) s(section)
  LEFT JOIN body b ON b.co_idn = t.co_idn AND b.section = s.section
  GROUP BY t.co_idn, s.section
),
employees AS (""" + EMPLOYEE_ROWS_SELECT.replace("$keys", "co_idn,") + """)
SELECT co_idn, section, label, qty, crtwt, vlu FROM body
UNION ALL SELECT co_idn, section, label, qty, crtwt, vlu FROM totals
UNION ALL SELECT co_idn, 'employee', coalesce(CAST(emp_idn AS VARCHAR), 'none'), qty,
                 CAST(crtwt AS DECIMAL(24,3)), vlu FROM employees
UNION ALL SELECT t.co_idn, 'buyers', 'Buyers', CAST(count(b.co_idn) AS BIGINT), CAST(NULL AS DECIMAL(24,3)),
                 CAST(NULL AS DECIMAL(24,2))
          FROM tenants t LEFT JOIN buyers b ON b.co_idn = t.co_idn GROUP BY t.co_idn
"""


def sales_sql(template: str, co=DEFAULT_TENANT, start=None, end=None) -> str:
    """Render one of the reference SQL texts above for a tenant and period."""
    return render(template, co_cond=tenant_condition("t.co_idn", co), **period_params(start, end))


def sales_summary_report_sql(co=None, as_of=None, days=None) -> str:
    start, end = report_period(as_of, days)
    return render(SALES_SUMMARY_REPORT_SQL, co_cond=tenant_condition("t.co_idn", co),
                  co_cond_p=tenant_condition("co_idn", co), **period_params(start, end))
