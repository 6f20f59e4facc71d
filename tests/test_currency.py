"""The exchange-rate guard and history against their reference SQL and the worked sequence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gemline.operators import currency as ops
from gemline.plans import currency
from tests.conftest import data_root, rows_of, same_bag, sql_rows

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_guard_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(currency.fx_guard(spark, root)), sql_rows(root, currency.FX_GUARD_SQL))


@pytest.mark.parametrize("scale", SCALES)
def test_history_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(currency.exchange_rate_update(spark, root)),
                    sql_rows(root, currency.EXCHANGE_RATE_UPDATE_SQL))


def _quotes(spark, rates, currency_code="INR"):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, 1, currency_code, t0 + dt.timedelta(hours=i), None if r is None else Decimal(r))
         for i, r in enumerate(rates)],
        "poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate decimal(10,4)")


def test_rejected_quote_never_becomes_reference(spark):
    q = _quotes(spark, ["0", "70.00", "71.49", "72.99", "73.10", "72.98", None, "71.4999"])
    got = [r.outcome for r in ops.fx_guard(q).orderBy("poll_id").collect()]
    assert got == ["no_current", "accepted", "accepted", "rejected", "rejected", "accepted", "missing", "accepted"]


def test_difference_is_floored_before_the_limit(spark):
    q = _quotes(spark, ["70.0000", "71.4999", "69.9999"])
    got = [(r.outcome, r.reference) for r in ops.fx_guard(q).orderBy("poll_id").collect()]
    # 1.4999 floors to 1.49 (accepted); then |69.9999 - 71.4999| = 1.50 is rejected
    assert got == [("accepted", None), ("accepted", Decimal("70.0000")), ("rejected", Decimal("71.4999"))]


def test_history_versions_and_seeded_update(spark):
    q = _quotes(spark, ["70.00", "70.00", "80.00", "70.50"])
    hist = ops.fx_history(q).orderBy("poll_id").collect()
    assert [(r.poll_id, r.stt) for r in hist] == [(0, 0), (1, 0), (3, 1)]
    assert hist[0].valid_to == hist[1].valid_from and hist[2].valid_to is None
    seeded = ops.close_history(ops.fx_history(q), ops.fx_history(_quotes(spark, ["75.00", "71.00"]).withColumn(
        "poll_id", ops.F.col("poll_id") + 10).withColumn("ts", ops.F.col("ts") + ops.F.expr("INTERVAL 1 DAY")),
        spark.createDataFrame([(1, "INR", Decimal("70.5000"))], "co_idn int, currency string, rate decimal(10,4)")))
    rows = seeded.orderBy("valid_from").collect()
    # 75.00 is too far from the open 70.50; 71.00 is accepted and closes the old open row
    assert [(r.poll_id, r.stt) for r in rows] == [(0, 0), (1, 0), (3, 0), (11, 1)]


def test_current_rate_and_invoice_currencies(spark):
    q = _quotes(spark, ["83.10", "83.20"])
    cur = ops.current_fx_rate(ops.fx_history(q), 1, "INR").collect()
    assert [r.rate for r in cur] == [Decimal("83.2000")]
    items = spark.createDataFrame(
        [(dt.date(2024, 1, 5), "A1", 1, "RS", Decimal("1000.00"), Decimal("83.3333")),
         (dt.date(2024, 1, 6), "A2", 2, None, Decimal("10.00"), Decimal("83.3333")),
         (dt.date(2024, 2, 6), "A3", 3, "US", Decimal("10.00"), Decimal("83.3333"))],
        "inv_date date, inv_no string, mstk_idn bigint, currency_prefix string, rate decimal(14,2), "
        "bank_rate decimal(10,4)")
    got = {r.inv_no: (r.fe, r.rs) for r in ops.invoice_dual_currency(items, "2024-01-01", "2024-01-31").collect()}
    assert got == {"A1": (Decimal("12.00"), Decimal("1000.00")), "A2": (Decimal("10.00"), Decimal("833.33"))}
