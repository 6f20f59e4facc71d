"""Web request audits: open requests on audited pages, with the user and the buyer behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCAL_SHIFT_MINUTES = 5 * 60 + 30


def page_key(col: str) -> F.Column:
    """Pages are compared trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def unanswered_requests(access: DataFrame, logins: DataFrame, users: DataFrame, pages: DataFrame, as_of,
                        minutes: int = 15, names: DataFrame | None = None) -> DataFrame:
    """Requests at or after ``as_of - minutes`` without a response, on active pages flagged for audit.

    Gives the user, the buyer, both log ids, page, method and the local time
    (request time plus 5:30).  ``pages`` is a small list of forms; logins
    and users grow with the site and join on their ids.
    """
    start = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(int(minutes)))
    open_req = access.filter((F.col("request_ts") >= start) & F.col("response_ts").isNull()
                             & (F.col("request_ts") <= F.lit(as_of).cast("timestamp_ntz")))
    audited = pages.filter((F.col("stt") == 1) & (F.col("audit_flg") == "T")).select(page_key("form_nme").alias("_page"))
    j = open_req.withColumn("_page", page_key("form_nme")).join(audited, "_page", "left_semi") \
        .join(logins.select("log_idn", "usr_idn", "nme_idn"), "log_idn") \
        .join(users.select("usr_idn", "usr_nm"), "usr_idn")
    if names is not None:
        j = j.join(names.select("nme_idn", F.col("nme").alias("buyer")), "nme_idn", "left")
    else:
        j = j.withColumn("buyer", F.lit(None).cast("string"))
    local = F.col("request_ts") + F.make_dt_interval(mins=F.lit(LOCAL_SHIFT_MINUTES))
    return j.select("access_log_idn", "log_idn", "usr_idn", "usr_nm", "nme_idn", "buyer",
                    F.trim("form_nme").alias("form_nme"), F.upper("request_method").alias("request_method"),
                    "request_ts", F.date_format(local, "dd-MM-yyyy HH:mm:ss").alias("local_time"))
