"""The periodic sales mail."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.functions.dates import as_date
from gemline.operators import reports as ops
from gemline.operators.sales import PARCEL_SALE_PROCESSES, SALE_PROCESSES, distinct_buyers
from gemline.plans.sales import report_period, sales_summary_report
from gemline.runtime import new_run_dir
from gemline.sources.tables import Tables


def sales_report_mail(spark: SparkSession, root: str, as_of=None, days: int = 5, path: str | None = None) -> DataFrame:
    """The sales report of the ``days`` before ``as_of`` as one mail per tenant and recipient.

    Without ``as_of`` the period ends on the day of the latest transaction.  The messages go to ``messages`` under
    ``path`` and the run log to ``log``: for each tenant, how many messages were made.  Returns the messages.
    """
    t = Tables(spark, root)
    latest = as_of or t.transaction_sales.agg(F.max("trns_ts")).first()[0] or dt.date.today()
    start, end = report_period(as_date(latest), days)
    tables = ops.sales_mail_tables(sales_summary_report(spark, root, as_of=end, days=days), t.employee)
    buyers = distinct_buyers(t.transaction_sales, t.transaction_d_sales, t.buyer_terms, t.stock_process, None, start, end,
                             keys=("co_idn",), process_names=SALE_PROCESSES + PARCEL_SALE_PROCESSES)
    path = path or new_run_dir(spark, "sales_report_mail")
    ops.sales_mails(t.mail_format, tables, buyers, start, end).write.parquet(os.path.join(path, "messages"))
    messages = spark.read.parquet(os.path.join(path, "messages"))
    made = messages.groupBy("co_idn").agg(F.count(F.lit(1)).alias("messages"))
    (t.stock_process.select("co_idn").union(t.mail_format.select("co_idn")).distinct().join(made, "co_idn", "left")
     .select("co_idn", F.lit(end).alias("as_of"), F.col("messages").isNotNull().alias("made"),
             F.coalesce("messages", F.lit(0)).alias("messages")).write.parquet(os.path.join(path, "log")))
    return messages
