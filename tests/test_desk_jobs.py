"""Stock control, buyer activity, memos, revalued sales and the guard over many slices of time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gemline.operators import currency, reports, stock_control
from gemline.operators.common import last_within
from gemline.plans import currency as currency_jobs, stock

from .conftest import rows_of, same_bag, sql_rows


@pytest.fixture
def many_slices(spark):
    """Keeps small test tables in as many partitions as large ones would have."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _one_by_one(rates):
    """The guard's rule applied to one quote after another."""
    last, out = None, []
    for r in rates:
        if last is None:
            out.append("accepted" if r and r > 0 else "no_current")
        elif not r:
            out.append("missing")
        else:
            out.append("accepted" if int(abs(r - last) * 100) < 150 else "rejected")
        last = r if out[-1] == "accepted" else last
    return out


@pytest.mark.parametrize("seed", range(3))
def test_one_currency_is_judged_alike_in_many_slices(spark, many_slices, seed):
    draw = random.Random(seed)
    rates = [None, Decimal(0)] + [draw.choice([None, Decimal(0), *[Decimal(draw.randrange(700000, 760000)) / 10000] * 8])
                                  for _ in range(400)]
    start = dt.datetime(2024, 1, 1)
    quotes = spark.createDataFrame([(i, 1, "INR", start + dt.timedelta(hours=i // 3), r) for i, r in enumerate(rates)],
                                   "poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate decimal(10,4)")
    assert currency.time_slices(quotes, ["ts", "poll_id"]).select("_part").distinct().count() > 3
    got = [r.outcome for r in currency.fx_guard(quotes).orderBy("poll_id").collect()]
    assert got == _one_by_one(rates)
    history = currency.fx_history(quotes).orderBy("poll_id").collect()
    assert [r.valid_to for r in history] == [r.valid_from for r in history[1:]] + [None]


def test_last_value_is_carried_over_slices(spark, many_slices):
    rows = [(g, i, i if i % 7 == 0 else None) for g in "ab" for i in range(100)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    for itself in (False, True):
        for r in last_within(df, ["g"], ["i"], F.col("v"), "last", itself).collect():
            known = [v for g, i, v in rows if g == r.g and v is not None and (i < r.i or itself and i == r.i)]
            assert r["last"] == (known[-1] if known else None)


def test_stays_join_repeated_changes_and_stay_open_at_the_end(spark):
    at = [dt.datetime(2024, 1, 1, 0, 0, s) for s in (0, 10, 30, 31)]
    changes = spark.createDataFrame(
        [(1, 1, " A ", "new", at[0]), (1, 1, " A ", "new", at[0]), (2, 1, "A", "new", at[1]), (3, 1, "A", "sold", at[2]),
         (4, 1, "B", "new", at[2]), (5, 1, "B", "sold", at[3])],
        "change_id long, co_idn int, pkt_code string, status string, ts timestamp_ntz")
    assert sorted(rows_of(stock_control.status_dwell_times(changes))) == [(1, "new", 2, 0, 31, 1), (1, "sold", 0, 2, 0, None)]


def test_stays_of_a_busy_stone_are_right_in_many_slices(spark, many_slices, scratch):
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [{"change_id": i, "co_idn": 1, "pkt_code": "busy" if i % 3 else f"S{draw.randrange(40)}", "old_status": None,
             "status": draw.choice(["new", "held", "sold"]), "ts": start + dt.timedelta(seconds=draw.randrange(5000))} for i in range(900)]
    pq.write_table(pa.Table.from_pylist(rows + rows[::9]), f"{scratch}/stock_changes.parquet")
    assert same_bag(rows_of(stock.status_dwell_times(spark, scratch)), sql_rows(scratch, stock.STATUS_DWELL_TIMES_SQL))


def test_stays_with_missing_values(spark):
    at = [dt.datetime(2024, 1, 1, 0, 0, s) for s in range(0, 60, 10)]
    schema = "change_id long, co_idn int, pkt_code string, status string, ts timestamp_ntz"
    changes = spark.createDataFrame(
        [(1, 1, "A", "new", at[0]), (2, 1, "A", None, at[1]), (2, 1, "A", None, at[1]), (3, 1, "A", "new", at[2]),
         (4, 1, "A", "sold", at[4]), (5, 1, None, "new", at[0]), (6, 1, None, "sold", at[3]), (7, None, "B", "new", at[1]),
         (8, None, "B", "sold", at[2]), (9, 1, "C", "new", None), (10, 1, "C", "sold", at[5])], schema)
    assert same_bag(rows_of(stock_control.status_dwell_times(changes)),
                    [(1, "new", 3, 0, 40, 30), (1, "sold", 0, 3, 0, None), (None, "sold", 0, 1, 0, None)])
    assert rows_of(stock_control.status_dwell_times(spark.createDataFrame([], schema))) == []


def test_last_values_are_carried_on_without_shuffling_the_rows_again(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with slices too large to send to every task
    try:
        df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("i"), F.col("id").alias("v"))
        plan = last_within(df, ["g"], ["i"], F.col("v"), "last")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rate_history_grows_only_by_new_quotes(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    rates = ["70.00", "75.00", "70.50", "71.00", "74.00"]
    quotes = spark.createDataFrame([(i, 1, "INR", start + dt.timedelta(days=i), Decimal(r)) for i, r in enumerate(rates)],
                                   "poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate decimal(10,4)")
    for folder, n in (("early", 3), ("late", 5)):
        quotes.where(F.col("poll_id") < n).write.parquet(f"{scratch}/{folder}/fx_quotes.parquet")
    first = currency_jobs.exchange_rate_update(spark, scratch + "/early", scratch + "/history")
    assert sorted((r.poll_id, r.stt) for r in first.collect()) == [(0, 0), (2, 1)]
    for _ in range(2):
        later = currency_jobs.exchange_rate_update(spark, scratch + "/late", scratch + "/history")
        assert sorted(rows_of(later), key=lambda r: r[2]) == sorted(
            rows_of(currency_jobs.exchange_rate_update(spark, scratch + "/late")), key=lambda r: r[2])


def test_sales_mail_fills_the_newest_template(spark):
    # addresses, names and templates are made up for the test
    formats = spark.createDataFrame(
        [(1, 1, "saleSummary", "old", "old", (["a@x.test"], [], []), 1),
         (2, 1, "saleSummary", "~mailsubj ~dte", "~soldDetails|~deliveredDetails|~salePersonDetails|~custSoldCnt ~custSoldCnt",
          ([" A@x.test", "b@x.test", None, ""], ["a@X.test"], None), 1),
         (3, 1, "saleSummary", "off", "off", (["a@x.test"], [], []), 0)],
        "mail_format_idn long, co_idn int, nme string, subject string, body string, "
        "recipientlist struct<to:array<string>,cc:array<string>,bcc:array<string>>, stt int")
    rows = spark.createDataFrame(
        [(1, "sold", "Total", 3, Decimal("2.500"), Decimal("4.00")), (1, "sold", "Parcel", 2, Decimal("1.250"), None),
         (1, "sold", "Round", 1, Decimal("1.250"), Decimal("4.00")), (1, "delivered", "Total", None, None, None),
         (1, "employee", "7", 1, Decimal("1.250"), Decimal("4.00")), (1, "employee", "none", 1, None, None)],
        "co_idn int, section string, label string, qty long, crtwt decimal(24,3), vlu decimal(24,2)")
    people = spark.createDataFrame([(7, "~custSoldCnt")], "emp_idn long, nme string")
    buyers = spark.createDataFrame([(1, 9)], "co_idn int, buyers long")
    mails = reports.sales_mails(formats, reports.sales_mail_tables(rows, people), buyers, dt.date(2024, 1, 1), dt.date(2024, 1, 6))
    got = {r.recipient: (r.subject, r.body) for r in mails.collect()}
    head = "<th>Qty</th><th>Crtwt</th><th>Value</th></tr>"
    sold = (f"<table><tr><th>Shape</th>{head}<tr><td>Round</td><td>1</td><td>1.25</td><td>4.00</td></tr>"
            "<tr><td>Parcel</td><td>2</td><td>1.250</td><td>0.00</td></tr><tr><td>Total</td><td>3</td><td>2.50</td><td>4.00</td></tr></table>")
    staff = (f"<table><tr><th>Employee</th>{head}<tr><td></td><td>1</td><td>0.00</td><td>0.00</td></tr>"
             "<tr><td>~custSoldCnt</td><td>1</td><td>1.25</td><td>4.00</td></tr></table>")
    want = ("Weekly 01-01-2024 To 06-01-2024", f"{sold}||{staff}|9 ~custSoldCnt")
    assert got == {"a@x.test": want, "b@x.test": want}
