"""Order approval on a tiny hand-built stock and request set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gemline.operators import orders as ops


def _stock(spark):
    return spark.createDataFrame([
        (1, 1, 1, "MKAV", "NR", {"vnm": "S1", "tfl3": "T1"}), (2, 1, 1, "MKSD", "NR", {"vnm": "S2", "tfl3": "T2"}),
        (3, 1, 1, "MKIS", "MIX", {"vnm": "P3"}), (4, 2, 1, "MKAV", "NR", {"vnm": "S4"}),
        (5, 1, 0, "MKAV", "NR", {"vnm": "S5"}), (6, 1, 1, "MKAV", "NR", None),
    ], "stock_idn bigint, co_idn int, stt int, status string, stock_type string, attr map<string,string>")


def _requests(spark):
    return spark.createDataFrame([
        (10, 1, 7, "IS", ["S1", "T1", "S2", "S4", "P3", "P3"]), (11, 1, 8, "CF", ["T1"]),
        (12, 1, None, "CF", ["S1"]), (13, 1, 7, "CF", ["nothing"]),
    ], "req_id bigint, co_idn int, nme_idn bigint, req_status string, pkt_ids array<string>")


def test_available_by_number_or_alias_and_invalid_keep_repeats(spark):
    got = sorted(tuple(r) for r in ops.available_packets(_stock(spark), _requests(spark)).collect())
    assert got == [(10, 1, 1), (10, 1, 3), (11, 1, 1), (12, 1, 1)]
    bad = sorted((r.req_id, r.pkt_id) for r in ops.invalid_packets(_stock(spark), _requests(spark)).collect())
    # sold S2 and the other tenant's S4 are invalid; repeats of P3 are not, since P3 is available
    assert bad == [(10, "S2"), (10, "S4"), (13, "nothing")]


def test_terms_quotes_and_invoice_numbers(spark):
    terms = spark.createDataFrame([(100, 7, "N"), (101, 7, "Y"), (102, 7, "Y"), (200, 8, "N")],
                                  "buyer_terms_idn bigint, nme_idn bigint, dflt_yn string")
    dflt = {r.req_id: (r.terms_idn, r.reason) for r in ops.default_terms(_requests(spark), terms).collect()}
    assert dflt == {10: (101, None), 11: (None, ops.NO_TERMS), 12: (None, ops.NO_TERMS), 13: (101, None)}
    offers = spark.createDataFrame([
        (1, "NR", 1, None, Decimal("1.500"), None, None, Decimal("1000.00"), Decimal("1250.00")),
        (3, "MIX", 10, 4, Decimal("20.000"), Decimal("5.000"), Decimal("80.00"), Decimal("90.00"), Decimal("1.00")),
    ], "stock_idn bigint, stock_type string, qty int, qty_iss int, crtwt decimal(12,3), crtwt_iss decimal(12,3), "
       "upr decimal(14,2), cmp decimal(14,2), rap_rte decimal(14,2)")
    quotes = ops.quote_lines(ops.available_packets(_stock(spark), _requests(spark)), offers)
    got = {(r.req_id, r.stock_idn): (r.qty, r.crtwt, r.rate, r.dis) for r in quotes.collect()}
    assert got[(10, 1)] == (1, Decimal("1.500"), Decimal("1000.00"), Decimal("-20.00"))
    assert got[(10, 3)] == (6, Decimal("15.000"), Decimal("80.00"), None)
    last = spark.createDataFrame([(500,), (499,)], "inv_id bigint")
    heads, lines = ops.create_invoices(_requests(spark), quotes, ops.default_terms(_requests(spark), terms), last,
                                       dt.datetime(2024, 7, 1))
    assert sorted((r.req_id, r.inv_id, r.terms_idn) for r in heads.collect()) == [
        (10, 501, 101), (11, 502, None), (12, 503, None)]
    assert sorted((r.inv_id, r.stock_idn) for r in lines.collect()) == [(501, 1), (501, 3), (502, 1), (503, 1)]


def test_returns_cascade_needs_each_step(spark):
    stock = _stock(spark)
    reqs = spark.createDataFrame([(20, 1, 7, "RT", ["S1", "S2", "S9"])],
                                 "req_id bigint, co_idn int, nme_idn bigint, req_status string, pkt_ids array<string>")
    lines = spark.createDataFrame([(900, 1, "IS", 55), (901, 1, "CF", 55), (902, 2, "IS", 56), (903, 1, "IS", None)],
                                  "inv_id bigint, stock_idn bigint, status string, memo_id bigint")
    headers = spark.createDataFrame([(900, 7), (901, 7), (902, 7), (903, 7)], "inv_id bigint, nme_idn bigint")
    memos = spark.createDataFrame([(55, 1, "IS")], "memo_id bigint, stock_idn bigint, status string")
    out = ops.return_packets(reqs, stock, lines, headers, memos)
    got = {r.pkt_id: (r.inv_id, r.invoice_marked, r.memo_marked, r.stock_available) for r in out["outcome"].collect()}
    # S2's memo line is missing: its invoice line is marked but the stone stays sold
    assert got == {"S1": (901, True, True, True), "S2": (902, True, False, False), "S9": (None, False, False, False)}
    assert {(r.inv_id, r.status) for r in out["lines"].collect()} == {(900, "IS"), (901, "RT"), (902, "RT"),
                                                                      (903, "IS")}
    assert {r.stock_idn: r.status for r in out["stock"].collect()}[2] == "MKSD"
    assert [r.status for r in out["memos"].collect()] == ["RT"]


def test_packet_on_two_memos_has_one_outcome(spark):
    """The memo of the newest invoice decides; the other memo and invoice stay as they are."""
    reqs = spark.createDataFrame([(20, 1, 7, "RT", ["S1"])],
                                 "req_id bigint, co_idn int, nme_idn bigint, req_status string, pkt_ids array<string>")
    lines = spark.createDataFrame([(900, 1, "IS", 55), (901, 1, "IS", 57)],
                                  "inv_id bigint, stock_idn bigint, status string, memo_id bigint")
    headers = spark.createDataFrame([(900, 7), (901, 7)], "inv_id bigint, nme_idn bigint")
    memos = spark.createDataFrame([(55, 1, "IS")], "memo_id bigint, stock_idn bigint, status string")
    out = ops.return_packets(reqs, _stock(spark), lines, headers, memos)
    assert [(r.inv_id, r.memo_marked, r.stock_available) for r in out["outcome"].collect()] == [(901, False, False)]
    assert {(r.inv_id, r.status) for r in out["lines"].collect()} == {(900, "IS"), (901, "RT")}
    assert [r.status for r in out["memos"].collect()] == ["IS"]
