"""Stock attribute jobs: tenant rows, bag projection and bag patching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gemline.operators import attributes, stock_control
from gemline.operators.common import active_rows
from gemline.runtime import new_run_dir
from gemline.sources.snapshots import publish, read_snapshot
from gemline.sources.tables import Tables
from gemline.sql import render

DEFAULT_TENANT = 1
PROJECTED_KEYS = ("vnm", "sh", "crtwt", "certno", "img")


def active_tenant_rows(spark: SparkSession, root: str, co=DEFAULT_TENANT, **filters) -> DataFrame:
    """Ids of the tenant's live stock rows, narrowed by optional equality or IN filters."""
    return active_rows(Tables(spark, root).stock_m, co, **filters).select("stock_idn")


def attr_project(spark: SparkSession, root: str, keys: Sequence[str] = PROJECTED_KEYS,
                 default: str | None = None) -> DataFrame:
    """One column per listed bag key of every stock row, with the caller's default."""
    return attributes.attr_project(Tables(spark, root).stock_m, keys, default)


def next_stock_version(stock: DataFrame, target: str | None = None) -> DataFrame:
    """Write patched ``stock`` as the next version of the versioned table ``target`` and read it back."""
    target = target or new_run_dir(stock.sparkSession, "stock")
    publish(stock, target)
    return read_snapshot(stock.sparkSession, target)


ACTIVE_TENANT_ROWS_SQL = "SELECT stock_idn FROM stock_m WHERE co_idn = $co AND stt = 1 $extra"


def active_tenant_rows_sql(co=DEFAULT_TENANT, **filters) -> str:
    extra = []
    for name, value in filters.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set, frozenset)):
            extra.append(f"AND {name} IN ({', '.join(repr(v) for v in value)})")
        else:
            extra.append(f"AND {name} = {value!r}")
    return render(ACTIVE_TENANT_ROWS_SQL, co=int(co), extra=" ".join(extra))


# carats of parcels: numeric text cut toward zero to 2 decimals, printed with 2 decimals
PARCEL_CARATS_SQL = """CASE WHEN stock_type IN ('MIX', 'SMX') THEN coalesce(CAST(CAST(
  CASE WHEN try_cast(attr['crtwt'] AS DECIMAL(38,18)) >= 0 THEN floor(try_cast(attr['crtwt'] AS DECIMAL(38,18)) * 100)
       ELSE ceil(try_cast(attr['crtwt'] AS DECIMAL(38,18)) * 100) END AS DECIMAL(38,0)) * 0.01 AS VARCHAR), $default)
  ELSE coalesce(attr['crtwt'], $default) END"""


def attr_project_sql(keys: Sequence[str] = PROJECTED_KEYS, default: str | None = None) -> str:
    d = "CAST(NULL AS VARCHAR)" if default is None else "'" + default.replace("'", "''") + "'"
    cols = []
    for k in keys:
        if k == "crtwt":
            cols.append(render(PARCEL_CARATS_SQL, default=d) + " AS crtwt")
        else:
            cols.append(f"coalesce(attr['{k}'], {d}) AS {k}")
    return f"SELECT stock_idn, {', '.join(cols)} FROM stock_m"


def stock_sales_check(spark: SparkSession, root: str) -> DataFrame:
    """Single stones still offered though sold, marked as sold without a sale, or sold more than once."""
    t = Tables(spark, root)
    return stock_control.stock_sales_issues(t.stock_m, t.transaction_sales, t.transaction_d_sales, t.stock_process)


STOCK_SALES_CHECK_SQL = """
WITH sale AS (
  SELECT d.stock_idn, h.co_idn, count(DISTINCT h.transaction_sales_idn) AS sales, max(h.trns_ts) AS last_sale
  FROM transaction_d_sales d JOIN transaction_sales h USING (transaction_sales_idn)
  JOIN stock_process p ON p.process_idn = h.process_idn AND p.co_idn = h.co_idn
  WHERE d.status = 'CF' AND p.nme IN ('lsale', 'sale', 'branch_sale') GROUP BY ALL
),
stone AS (
  SELECT s.stock_idn, s.co_idn, s.status, coalesce(sales, 0) AS sales, last_sale
  FROM stock_m s LEFT JOIN sale USING (stock_idn, co_idn) WHERE s.stock_type = 'NR' AND s.stt = 1
)
SELECT stock_idn, 'listed', co_idn, status, sales, last_sale FROM stone
WHERE sales > 0 AND status IN ('MKAV', 'BRAV', 'LB_PRI')
UNION ALL SELECT stock_idn, 'unsold', co_idn, status, sales, last_sale FROM stone
WHERE sales = 0 AND status IN ('MKSD', 'BRC_MKSD')
UNION ALL SELECT stock_idn, 'resold', co_idn, status, sales, last_sale FROM stone WHERE sales > 1"""


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """How long stones stay in each status, per tenant, from the whole change history."""
    return stock_control.status_dwell_times(Tables(spark, root).stock_changes)


STATUS_DWELL_TIMES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (change_id) change_id, co_idn, trim(pkt_code, chr(32) || chr(9) || chr(10) || chr(13)) AS code, status, ts
  FROM stock_changes
),
m AS (SELECT *, lag(status) OVER w AS before FROM c WINDOW w AS (PARTITION BY co_idn, code ORDER BY ts, change_id)),
e AS (
  SELECT co_idn, status, ts, lead(ts) OVER (PARTITION BY co_idn, code ORDER BY ts, change_id) AS until
  FROM m WHERE before IS NULL OR before <> status
),
l AS (SELECT co_idn, status, until IS NULL AS still, (epoch_us(until) - epoch_us(ts)) // 1000000 AS seconds FROM e)
SELECT co_idn, status, count(*) FILTER (NOT still), count(*) FILTER (still), CAST(coalesce(sum(seconds), 0) AS BIGINT),
       quantile_disc(seconds, 0.5)
FROM l GROUP BY co_idn, status"""
