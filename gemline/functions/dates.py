"""Date parsing and period bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: dt.datetime | dt.date | str | None) -> dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def day_bounds(ts: Column | str, start, end) -> Column:
    """``to_date(ts) between start and end`` written as a timestamp range.

    A range on the raw column reaches the Parquet reader as pushed filters;
    a bound given as None is open.
    """
    c = _col(ts)
    cond = F.lit(True)
    s, e = as_date(start), as_date(end)
    if s is not None:
        cond = cond & (c >= F.lit(dt.datetime.combine(s, dt.time())).cast("timestamp_ntz"))
    if e is not None:
        cond = cond & (c < F.lit(dt.datetime.combine(e + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    return cond


def parse_yyyymmdd(text: Column | str) -> Column:
    """Date from 8-character ``yyyymmdd`` text; anything else gives null."""
    t = _col(text)
    return F.when(F.length(t) == 8, F.try_to_date(t, "yyyyMMdd"))
