"""Feed definitions, partner layouts, positional rows, JSON record sets and snapshot tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from gemline.operators import feed_specs as ops

MAPPING = [("Stock #", "attr['vnm']"), ("Carat", "weight_on_hand"), ("Status", "status")]


def _stock(spark):
    return spark.createDataFrame([
        (1, 1, 1, "MKAV", "1.500", {"vnm": "S1"}, dt.datetime(2024, 7, 1, 0, 0)),
        (2, 1, 1, "MKSD", "2.000", {"vnm": "S2"}, dt.datetime(2024, 6, 30, 23, 50)),
        (3, 1, 0, "MKAV", "1.000", {"vnm": "S3"}, dt.datetime(2024, 6, 30, 23, 59)),
        (4, 2, 1, "MKAV", None, None, dt.datetime(2024, 6, 1)),
        (5, 1, 1, None, "0.300", {"vnm": "S5"}, None),
    ], "stock_idn bigint, co_idn int, stt int, status string, weight_on_hand string, attr map<string,string>, "
       "modified_ts timestamp_ntz")


def test_feed_rows_and_delta(spark):
    full = ops.feed_rows(_stock(spark), 1, MAPPING, ops.LISTED)
    assert [tuple(r) for r in full.collect()] == [("S1", "1.500", "MKAV")]
    delta = ops.feed_delta(_stock(spark), 1, MAPPING, None, "2024-07-01 00:00:00", 15)
    assert sorted(tuple(r) for r in delta.collect()) == [("S1", "1.500", "MKAV"), ("S2", "2.000", "MKSD")]
    # a null bag or value gives empty text
    assert [tuple(r) for r in ops.feed_rows(_stock(spark), 2, MAPPING).collect()] == [("", "", "MKAV")]


def test_feed_config_default_format_and_subscriptions(spark):
    opts = spark.createDataFrame([
        (11, 1, "p1", "A.csv", None, "TRUE", [("H", "status")], "table", 1, [1, 2]),
        (12, 1, "p1", "B.csv", "xlsx", "TRUE", [("H", "status")], "table", 0, [1]),
        (21, 2, "p2", "A.csv", "", "TRUE", [("H", "status")], "text", 1, [1]),
    ], "file_idn bigint, co_idn int, portal string, file_nme string, file_format string, search string, "
       "mapping array<struct<heading:string,expr:string>>, mail_format string, stt int, co_allow array<int>")
    got = ops.feed_config(opts, 1, "A.csv").collect()
    assert [(r.file_idn, r.file_format) for r in got] == [(11, "csv")]
    assert ops.feed_config(opts, 1, 12).count() == 0
    portals = spark.createDataFrame([("p1", ["delete", "status"], 1), ("p2", ["full"], 1)],
                                    "portal string, methods array<string>, stt int")
    routed = sorted(tuple(r) for r in ops.feed_subscriptions(portals, opts, "update").collect())
    # tenant 2 is not allowed on its own feed; the inactive feed is skipped
    assert routed == [("delete", "p1", 1, 11, "A.csv"), ("status", "p1", 1, 11, "A.csv")]


def test_partner_stock_appended_by_position_only_for_group_accounts(spark):
    own = spark.createDataFrame([("S1", "1")], "a string, b string")
    partner = spark.createDataFrame([("T1", "9"), ("T1", "9")], "x string, y string")
    clients = spark.createDataFrame([(1, "GD-X"), (2, "TP")], "co_idn int, account_ds string")
    got = [tuple(r) for r in ops.feed_with_partner_stock(own, partner, clients, 1).collect()]
    assert sorted(got) == [("S1", "1"), ("T1", "9"), ("T1", "9")]
    assert ops.feed_with_partner_stock(own, partner, clients, 2).count() == 1


def test_array_rows_and_json_recordset(spark):
    rows = spark.createDataFrame([(["a", None],), ([],), (None,)], "values array<string>")
    got = [tuple(r) for r in ops.array_rows_to_table(rows, ["h1", "h2", "h3"]).collect()]
    assert got == [("a", "", ""), ("", "", ""), ("", "", "")]
    docs = spark.createDataFrame([(1, '[{"k": "a", "n": 1}, {"k": "b"}]'), (2, '[{"k": '), (3, "[]")],
                                 "id int, doc string")
    got = sorted(tuple(r) for r in ops.json_recordset(docs, "doc", "k string, n int", keep=["id"]).collect())
    assert got == [(1, "a", 1), (1, "b", None)]
