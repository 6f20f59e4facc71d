"""Values of the plan snapshot, first checks, withdrawals, status batches, feed files and media jobs on small rows
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from gemline.operators import feeds, manufacturing
from gemline.plans import media as media_jobs
from gemline.plans import orders as approvals
from gemline.sources import feed_files

DAY = dt.datetime(2024, 5, 10, 12)
PACKETS = ("pckt_id long, ref_nmbr string, lot_id long, pckt_nmbr long, asrt_pckt_nmbr long, actv_flg string, stage string, cstm_nmbr string, "
           "factory string, unit string, flow_type string")
PLANS = ("pckt_id long, pln_id long, pln_sqnc_nmbr int, attr_id long, rgh_cnt int, rgh_wt decimal(12,3), prcs_cd string, fnct_cd string, "
         "next_prcs_cd string, next_fnct_cd string, block string")
FINALS = "pckt_id long, pln_id long, trns_srno int, pln_typ string"


def _packets(spark):
    return spark.createDataFrame([(1, "R1", 7, 10, 10, "Y", None, "C1", "f", "u", "t"), (2, "R2", 7, 11, 10, "Y", "MK", None, "f", "u", "x"),
                                  (3, "R3", 7, 12, 10, "N", None, None, "f", "u", "t"), (4, "R4", 8, 10, 99, "Y", "REJ", None, "f", "u", "t"),
                                  (5, "R5", 8, 11, 99, "Y", None, None, None, None, None)], PACKETS)


def _plans(spark):
    return spark.createDataFrame([(1, 100, 1, 1, 5, Decimal("2.500"), "P1", None, "N1", "F1", "B"), (1, 100, 2, 1, 5, Decimal("2.500"), None, None, "N2", None, None),
                                  (1, 101, 1, 1, 9, Decimal("9.000"), "P9", "F9", None, None, None), (2, 200, 1, 2, None, None, None, None, None, None, None)], PLANS)


def _finals(spark):
    return spark.createDataFrame([(1, 100, 2, "F"), (1, 101, 1, "F"), (2, 200, 1, "MF")], FINALS)


def test_plan_snapshot_values(spark):
    classes = spark.createDataFrame([(1, "GM", "K1"), (1, "XX", "K2")], "pckt_id long, class_type string, class_cd string")
    eav = spark.createDataFrame([(1, 100, "SH", "10"), (1, 100, "lot", "old"), (1, 101, "SH", "20"), (1, 100, "CLR", None)],
                                "pckt_id long, pln_id long, mprp string, srt string")
    rules = spark.createDataFrame([("f", "u", "t", "GM_FLW_MGR", None, "Mira")], "factory string, unit string, flow_type string, rule_type string, end_dt date, prfn_nm string")
    rows = manufacturing.plan_snapshot(_packets(spark), classes, _plans(spark), _finals(spark), eav, rules).collect()
    got = {(r.pckt_id, r.pln_sqnc_nmbr): r for r in rows}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (5, 0)] and len(rows) == 4
    first, second, bare, unplanned = (got[k] for k in sorted(got))
    assert (first.pckt_nmbr, first.parent_pckt_id, first.gm_class, first.pln_id, first.rgh_cnt, first.rgh_wt, first.prfn_nm, first.block) == (
        "R1", 1, "K1", 100, 5, Decimal("2.500"), "Mira", "B")
    assert first.attr == {"sh": "10", "lot": "7", "rough_cts": "2.500", "prcs_cd": "P1", "fnct_cd": "F1"}
    assert (second.rgh_cnt, second.rgh_wt, second.attr["prcs_cd"]) == (0, Decimal(0), "N2")  # the rough counts once
    assert (bare.parent_pckt_id, bare.gm_class, bare.pln_id, bare.rgh_cnt, bare.prfn_nm) == (1, None, 200, 0, "")
    assert (unplanned.parent_pckt_id, unplanned.pln_id, unplanned.attr) == (None, 0, {"lot": "8"})


def test_first_check_values(spark):
    issues = spark.createDataFrame([
        (1, 3, "AS", "OK", DAY, 50), (1, 2, "XX", "OK", DAY, 51), (1, 5, "MCK", "OK", DAY, 50), (1, 1, "AS", "NO", DAY, 50),
        (2, 4, "MCK", "OK", DAY - dt.timedelta(days=1), 50), (2, 3, "ZZ", None, None, 51)],
        "pckt_id long, trns_srno int, issue_type string, rtn_status string, returned_ts timestamp_ntz, emp_idn long")
    staff = spark.createDataFrame([(50, "Ana"), (51, "Ben")], "emp_idn long, emp_nm string")

    def found(from_days, to_days):
        rows = manufacturing.first_check_plans(_packets(spark), issues, _plans(spark), _finals(spark), staff, DAY, from_days, to_days).collect()
        return {(r.pckt_id, r.pln_sqnc_nmbr): (r.trns_srno, r.prev_srno, r.prev_emp_nm, r.parent_ref_nmbr, r.rgh_wt, r.stage) for r in rows}

    own = (3, 2, "Ben", "R1", Decimal("2.500"), "MKB")
    assert found(0, 0) == {(1, 1): own, (1, 2): own}
    assert found(1, 1) == {(2, 1): (4, 3, "Ben", "R1", Decimal(0), "MKB")}
    assert found(9, 2) == {}


def test_withdrawals_and_status_batches(spark):
    hour = dt.timedelta(hours=1)
    rows = [(1, 1, "10", None, "MKAV", DAY - 9 * hour), (2, 1, "10 ", "MKAV", "MKSD", DAY - hour), (3, 1, "11", "MKAV", "MKSD", DAY - hour),
            (4, 1, "11", "MKSD", "MKAV", DAY), (5, 1, "12", "MKAV", "MKSD", DAY - 9 * hour), (6, 2, "13", "MKAV", "MKSD", DAY),
            (7, 1, "99", "MKAV", "MKSD", DAY)]
    changes = spark.createDataFrame(rows, "change_id long, co_idn int, pkt_code string, old_status string, status string, ts timestamp_ntz")
    stock = spark.createDataFrame([(k, str(k)) for k in (10, 11, 12, 13)], "stock_idn long, pkt_code string")
    assert [tuple(r) for r in feeds.feed_deletes(changes, stock, 1, DAY, 120).collect()] == [(10, "MKSD")]
    batches = {(r.status, r.batch): (r.codes, r.n) for r in feeds.status_batches(changes, 1, DAY, None, batch_size=2).collect()}
    assert batches == {("MKSD", 1): ("10,12", 2), ("MKSD", 2): ("99", 1), ("MKAV", 1): ("11", 1)}

    ids = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 13)], "co_idn int, stock_idn long")
    accounts = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "co_idn int, account string")
    assert {tuple(r) for r in feeds.delete_outbox(ids, accounts).collect()} == {(a, str(k)) for a in "ab" for k in (10, 11, 12)}
    lists = {tuple(r) for r in feeds.delete_outbox(ids, accounts, batch_size=2).collect()}
    assert lists == {(a, b, items, n) for a in "ab" for b, items, n in ((1, "10,11", 2), (2, "12", 1))}


def test_feed_files_keep_every_cell(spark, scratch):
    cells = [("1", 'a "b", c', None), ("2", "line\nbreak", ""), ("3", " kept ", "'x'")]
    feed = spark.createDataFrame(cells, "id string, note string, extra string")
    want = sorted(tuple(c or "" for c in row) for row in cells)
    quoted = feed_files.write_csv_quoted(feed, scratch, "stock_~datetime~.csv", DAY)
    assert quoted.endswith("stock_10May2024_120000.csv")
    plain, lines = os.path.join(scratch, "plain"), os.path.join(scratch, "json")
    feed_files.write_csv_minimal(feed, plain)
    feed_files.write_json_records(feed, lines)
    for read in (feed_files.read_csv_feed(spark, quoted, feed.columns), feed_files.read_csv_feed(spark, plain, feed.columns),
                 feed_files.read_json_feed(spark, lines, feed.columns)):
        assert sorted(map(tuple, read.collect())) == want
    feed_files.write_csv_minimal(feed.where("id = '1'"), plain, mode="merge")
    assert feed_files.read_csv_feed(spark, plain, feed.columns).count() == 4
    feed_files.write_csv_stripped(feed, plain)
    assert {r.note for r in feed_files.read_csv_feed(spark, plain, feed.columns).collect()} == {"a b, c", "line\nbreak", " kept "}


MEDIA = "stock_idn long, co_idn int, stt int, stock_type string, status string, attr map<string,string>, modified_ts timestamp_ntz, modified_by string"


def test_purge_leaves_the_stock_in_place(spark, capsys):
    bag = {"vnm": "S1", "sal_dte": "20240501", "img": "S1/a.jpg"}
    stock = spark.createDataFrame([(i, 1, 1, "NR", "MKSD", bag, None, None) for i in (1, 2)], MEDIA)
    templates = spark.createDataFrame([(1, "img", "h", "https://h/img/", "https://h/img/vnm/a.jpg")],
                                      "co_idn int, kind string, host string, base string, template string")
    files = spark.createDataFrame([("h", "img/S1/a.jpg")], "host string, key string")
    _, after = media_jobs.media_purge(stock, templates, files, 1, as_of=DAY, to_days=30)
    after.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Join" not in plan and "Exchange" not in plan
    assert [r.attr["img"] for r in after.collect()] == ["N", "N"]


def test_purge_covers_every_row_of_a_repeated_stone(spark):
    bag = {"vnm": "S1", "sal_dte": "20240501", "img": "S1/a.jpg"}
    rows = [(1, "MKSD", bag), (1, "MKAV", {**bag, "vnm": "S2"}), (2, "MKAV", {**bag, "vnm": "S3"}), (None, "MKSD", {**bag, "vnm": "S4"})]
    stock = spark.createDataFrame([(i, 1, 1, "NR", status, attr, None, None) for i, status, attr in rows], MEDIA)
    templates = spark.createDataFrame([(1, "img", "h", "https://h/img/", "https://h/img/vnm/a.jpg")],
                                      "co_idn int, kind string, host string, base string, template string")
    files = spark.createDataFrame([("h", f"img/S{i}/a.jpg") for i in (1, 2, 3, 4)], "host string, key string")
    manifest, after = media_jobs.media_purge(stock, templates, files, 1, as_of=DAY, to_days=30)
    assert {tuple(r) for r in manifest.collect()} == {(1, "h", "img/S1/a.jpg"), (1, "h", "img/S2/a.jpg")}
    assert {r.attr["vnm"]: r.attr["img"] for r in after.collect()} == {"S1": "N", "S2": "N", "S3": "S1/a.jpg", "S4": "S1/a.jpg"}


def test_audit_records_what_is_stored(spark):
    stock = spark.createDataFrame([(1, 1, 1, "NR", "MKAV", {"vnm": "S1", "recpt_dt": "20240509", "img": ""}, None, None),
                                   (2, 1, 1, "NR", "MKAV", {"vnm": "S2", "recpt_dt": "20240509"}, None, None)], MEDIA)
    templates = spark.createDataFrame([(1, "img", "h", "https://h/img/", "https://h/img/vnm/a.jpg")],
                                      "co_idn int, kind string, host string, base string, template string")
    statuses = spark.createDataFrame([("MKAV", 1, 1, "mkt")], "status string, co_idn int, stt int, bi_group string")
    files = spark.createDataFrame([("h", "img/S1/a.jpg")], "host string, key string")
    after, found = media_jobs.media_audit(stock, statuses, templates, files, 1, ["mkt"], as_of=DAY, days=5)
    bags = {r.stock_idn: r.attr for r in after.collect()}
    assert bags[1]["img"] == "S1/a.jpg" and bags[1]["vdo"] == "N" and bags[2]["img"] == "N"
    assert {r.stock_idn: r.assets_found for r in found.collect()} == {1: 1, 2: 0}


def test_approvals_are_written_once(spark, scratch):
    requests = spark.createDataFrame([(1, 1, 70, "IS", ["S1", "S2", "X"]), (2, 1, 70, "RT", ["S1"]), (3, 1, 99, "CF", ["T1"])],
                                     "req_id long, co_idn int, nme_idn long, req_status string, pkt_ids array<string>")
    stock = spark.createDataFrame([(10, 1, 1, "NR", "MKAV", {"vnm": "S1", "tfl3": "T1"}), (11, 1, 1, "NR", "MKAV", {"vnm": "S2"})],
                                  "stock_idn long, co_idn int, stt int, stock_type string, status string, attr map<string,string>")
    money, carats = "decimal(14,2)", "decimal(12,3)"
    offers = spark.createDataFrame([(k, "NR", 1, None, Decimal(2), None, Decimal(90), None, Decimal(100)) for k in (10, 11)],
                                   f"stock_idn long, stock_type string, qty int, qty_iss int, crtwt {carats}, crtwt_iss {carats}, upr {money}, cmp {money}, rap_rte {money}")
    terms = spark.createDataFrame([(5, 70, "Y"), (6, 70, "N")], "buyer_terms_idn long, nme_idn long, dflt_yn string")
    last = spark.createDataFrame([(40,)], "inv_id long")
    for _ in range(2):
        outcome = approvals.approve_packets(requests, stock, offers, terms, last, DAY, scratch).collect()
    assert {r.req_id: r.inv_id for r in outcome} == {1: 41, 2: None, 3: None}
    tables = {name: spark.read.parquet(os.path.join(scratch, name)).collect() for name in ("invoices", "invoice_lines", "memos")}
    assert [(r.inv_id, r.req_id, r.terms_idn) for r in tables["invoices"]] == [(41, 1, 5)]
    assert {(r.inv_id, r.stock_idn, r.quot, r.dis) for r in tables["invoice_lines"]} == {(41, k, Decimal(90), Decimal(-10)) for k in (10, 11)}
    assert {(r.req_id, r.stock_idn, r.inv_id) for r in tables["memos"]} == {(1, 10, 41), (1, 11, 41)} and len(tables["memos"]) == 2
