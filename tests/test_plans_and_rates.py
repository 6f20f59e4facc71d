"""Packet lookups, size bands, pricing, invoice rates, rate pages, request audits and report mails."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gemline.operators import currency, manufacturing as mfg, pricing, reports
from gemline.operators.requests import unanswered_requests


def test_parent_packet_and_error_on_several(spark):
    p = spark.createDataFrame([(1, 10, "A", "A"), (2, 10, "B", "A"), (3, 10, "C", "Z"), (4, 11, "A", "A")],
                              "pckt_id bigint, lot_id bigint, pckt_nmbr string, asrt_pckt_nmbr string")
    got = {r.pckt_id: r.parent_pckt_id for r in mfg.parent_packet(p).collect()}
    assert got == {1: 1, 2: 1, 3: None, 4: 4}
    dup = p.union(spark.createDataFrame([(5, 10, "A", "Q")], p.schema))
    with pytest.raises(Exception):
        mfg.parent_packet(dup).collect()


def test_flow_manager_open_rules_lowest_name(spark):
    packets = spark.createDataFrame([(1, 1, 1, "cut"), (2, 2, 1, "cut")], "pckt_id bigint, factory int, unit int, "
                                                                          "flow_type string")
    rules = spark.createDataFrame([(1, 1, "cut", "zed", "GM_FLW_MGR", None), (1, 1, "cut", "amy", "GM_FLW_MGR", None),
                                   (1, 1, "cut", "aaa", "GM_FLW_MGR", "2020-01-01"), (2, 1, "cut", "bob", "OTHER", None)],
                                  "factory int, unit int, flow_type string, prfn_nm string, rule_type string, "
                                  "end_dt string")
    assert {r.pckt_id: r.prfn_nm for r in mfg.flow_manager_lookup(packets, rules).collect()} == {1: "amy", 2: None}


def test_size_bands_closed_ranges_and_zero(spark):
    plans = spark.createDataFrame([(1, 1, Decimal("0.300"), dt.datetime(2024, 7, 1, 9)),
                                   (2, 1, Decimal("0.299"), dt.datetime(2024, 7, 1, 9)),
                                   (3, 1, Decimal("9.000"), dt.datetime(2024, 7, 1, 9)),
                                   (4, 1, Decimal("0.300"), dt.datetime(2024, 6, 30, 9))],
                                  "pckt_id bigint, co_idn int, crtwt decimal(12,3), created_ts timestamp_ntz")
    bands = spark.createDataFrame([(1, "sz", Decimal("0.000"), Decimal("0.299"), 1),
                                   (1, "sz", Decimal("0.300"), Decimal("0.499"), 2),
                                   (1, "gsz", Decimal("0.000"), Decimal("0.999"), 10)],
                                  "co_idn int, kind string, lo decimal(12,3), hi decimal(12,3), code int")
    got = {r.pckt_id: (r.sz, r.gsz) for r in mfg.size_bands(plans, bands, 1, "2024-07-01").collect()}
    assert got == {1: (2, 10), 2: (1, 10), 3: (0, 0)}


def test_price_requests_and_patch(spark):
    plans = spark.createDataFrame([
        (7, 1, 1, Decimal("1.200"), dt.datetime(2024, 7, 1), {"sh": "1", "col": "2", "clr": "1", "pol": "3", "dp": "61"}),
        (8, 1, 1, Decimal("5.000"), dt.datetime(2024, 7, 1), {"sh": "9", "col": "2", "clr": "1"}),
        (9, 1, 1, Decimal("1.000"), dt.datetime(2024, 7, 1), None)],
        "attr_id bigint, co_idn int, stt int, crtwt decimal(12,3), created_ts timestamp_ntz, attr map<string,string>")
    labels = spark.createDataFrame([(1, "sh", 1, "ROUND"), (1, "col", 2, "E"), (1, "pol", 3, "GD")],
                                   "co_idn int, attr string, code int, label string")
    req = {r.attr_id: r.request for r in pricing.plan_price_requests(plans, labels, 1, "2024-07-01").collect()}
    assert '"shape":"ROUND"' in req[7] and '"pol_sym":"GD"' in req[7] and '"para":{"dp":"61"' in req[7]
    responses = spark.createDataFrame([(7, '{"ppc": "5000.00"}'), (8, '{"ppc": "100"}'), (9, '{"error": "x"}')],
                                      "attr_id bigint, body string")
    rates = spark.createDataFrame([("1", "2", "1", Decimal("1.000"), Decimal("1.999"), Decimal("6000.00"))],
                                  "shape string, color string, clarity string, lo decimal(12,3), hi decimal(12,3), "
                                  "rap_rte decimal(14,2)")
    got = {r.attr_id: r.attr for r in pricing.apply_plan_prices(plans, responses, rates, "2024-07-01").collect()}
    assert got[7]["cr_ppc"] == "5000.00" and got[7]["rap_rte"] == "6000.00" and got[7]["cr_dis"] == "-16.66"
    assert got[8]["cr_ppc"] == "100.00" and got[8]["rap_rte"] is None and got[8]["cr_dis"] is None
    assert got[9] is None


def test_invoice_rates_earliest_item_wins(spark):
    items = spark.createDataFrame([
        (dt.date(2024, 1, 9), "B2", 1, "RS", Decimal("1000.00"), Decimal("80.0000")),
        (dt.date(2024, 1, 5), "B9", 1, None, Decimal("10.00"), Decimal("80.0000")),
        (dt.date(2024, 1, 5), "B3", 1, "US", Decimal("12.00"), Decimal("80.0000"))],
        "inv_date date, inv_no string, mstk_idn bigint, currency_prefix string, rate decimal(14,2), "
        "bank_rate decimal(10,4)")
    stock = spark.createDataFrame([(1, "1", {"vnm": "S1"}, None, None), (2, "2", None, None, None)],
                                  "stock_idn bigint, pkt_code string, attr map<string,string>, "
                                  "modified_ts timestamp_ntz, modified_by string")
    out = {r.stock_idn: r for r in currency.apply_invoice_rates(
        stock, currency.invoice_dual_currency(items), "2024-07-01 00:00:00").collect()}
    assert out[1].attr == {"vnm": "S1", "acc_inv_date": "20240105", "acc_inv_no": "B3", "acc_per_rs": "960.00",
                           "acc_per_fe": "12.00"} and out[1].modified_by == "SYNC"
    assert out[2].attr is None and out[2].modified_by is None


def test_rates_from_pages_fall_back(spark):
    pages = spark.createDataFrame([
        (1, 1, "INR", 1, "<b>83.456</b>"), (1, 1, "INR", 2, "<b>90</b>"),
        (2, 1, "INR", 1, "<b>N/A</b>"), (2, 1, "INR", 2, "x<b>84.1</b><b>1</b>"),
        (3, 1, "INR", 1, "<b>0</b>"), (4, 1, "INR", 1, "no marker")],
        "poll_id bigint, co_idn int, currency string, priority int, page string")
    got = {r.poll_id: (r.rate, r.page_used) for r in currency.rates_from_pages(pages, "<b>", "</b>").collect()}
    assert got == {1: (Decimal("83.45"), 1), 2: (Decimal("84.10"), 2), 3: (None, None), 4: (None, None)}


def test_unanswered_requests_on_audited_pages(spark):
    t = dt.datetime(2024, 7, 1, 12, 0)
    access = spark.createDataFrame([
        (1, 100, " LabIssue", "post", t - dt.timedelta(minutes=5), None),
        (2, 100, "labissue", "GET", t - dt.timedelta(minutes=30), None),
        (3, 100, "labissue", "GET", t - dt.timedelta(minutes=5), t),
        (4, 100, "stockList", "GET", t - dt.timedelta(minutes=5), None),
        (5, 101, "labissue", "GET", t - dt.timedelta(minutes=1), None)],
        "access_log_idn bigint, log_idn bigint, form_nme string, request_method string, request_ts timestamp_ntz, "
        "response_ts timestamp_ntz")
    logins = spark.createDataFrame([(100, 1, 7), (101, 2, 8)], "log_idn bigint, usr_idn bigint, nme_idn bigint")
    users = spark.createDataFrame([(1, "ann"), (2, "bo")], "usr_idn bigint, usr_nm string")
    pages = spark.createDataFrame([("labissue", 1, "T"), ("stocklist", 1, "F")], "form_nme string, stt int, "
                                                                                  "audit_flg string")
    names = spark.createDataFrame([(7, "Buyer Seven")], "nme_idn bigint, nme string")
    got = {r.access_log_idn: (r.usr_nm, r.buyer, r.form_nme, r.request_method, r.local_time)
           for r in unanswered_requests(access, logins, users, pages, t, 15, names).collect()}
    assert got == {1: ("ann", "Buyer Seven", "LabIssue", "POST", "01-07-2024 17:25:00"),
                   5: ("bo", None, "labissue", "GET", "01-07-2024 17:29:00")}


def test_report_outbox_one_message_per_recipient(spark):
    rows = spark.createDataFrame([(1, "sold", "Total", 3, Decimal("2.000"), Decimal("1.00")),
                                  (1, "sold", "Round", 3, Decimal("2.000"), Decimal("1.00")),
                                  (1, "buyers", "Buyers", 2, None, None)],
                                 "co_idn int, section string, label string, qty bigint, crtwt decimal(12,3), "
                                 "vlu decimal(14,2)")
    templates = spark.createDataFrame([(1, "Report ~period", "A~soldB~deliveredC~buyers", ["x@a", "y@a"])],
                                      "co_idn int, subject string, body string, recipients array<string>")
    out = reports.report_outbox(rows, templates, "Daily 01-07-2024 to 01-07-2024").collect()
    assert sorted(r.recipient for r in out) == ["x@a", "y@a"]
    body = out[0].body
    assert body.startswith("A<table>") and "BC<table>" in body and body.index("Round") < body.index("Total")
    assert out[0].subject == "Report Daily 01-07-2024 to 01-07-2024"
