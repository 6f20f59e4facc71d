"""Jobs that write what they change: feeds of all marketplaces, the rejection mail run and returns from memos."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gemline.operators import marketplaces, media, returns
from tests.conftest import data_root, rows_of, same_bag

SCALES = ["sf0.001", "odd"]


FEEDS = ("file_idn long, co_idn int, stt int, methods array<string>, co_allow array<int>, search_status array<string>, "
         "search_sh array<string>, key_mapping array<struct<heading:string,attr:string>>")


def _feeds(spark):
    layout = [("Stone", "vnm"), ("Note, free", "note"), (None, None), None]
    return spark.createDataFrame([
        (1, 1, 1, ["refresh", None], [1], None, [], layout), (2, 1, 1, ["refresh"], [2, 1], ["MKAV"], ["10"], layout[:1]),
        (3, 1, 1, ["refresh"], [1], [None], None, layout[:1]), (4, 1, 1, ["delete"], [1], None, None, layout),
        (5, 1, 1, ["refresh"], [2], None, None, layout), (6, 1, 0, ["refresh"], [1], None, None, layout),
        (7, 2, 1, ["refresh"], [2], None, None, None), (8, 2, 1, None, None, None, None, layout)], FEEDS)


def _stock(spark):
    rows = [(10, 1, 1, "MKAV", {"vnm": "S10", "sh": "10", "note": 'say "hi",\nthen go'}, 1), (11, 1, 1, "MKSD", {"vnm": "S11", "sh": "10"}, 2),
            (12, 1, 1, "MKAV", None, 3), (13, 1, 0, "MKAV", {"vnm": "S13", "sh": "10"}, 4), (14, 2, 1, None, {"vnm": None}, None)]
    return spark.createDataFrame(rows, "stock_idn long, co_idn int, stt int, status string, attr map<string,string>, weight_on_hand int")


def test_every_feed_has_its_file(spark, scratch):
    feeds = marketplaces.subscribed(_feeds(spark))
    offered = marketplaces.offered_stones(feeds, _stock(spark))
    assert sorted((r.file_idn, r.stock_idn) for r in offered.collect()) == [(1, 10), (1, 11), (1, 12), (2, 10), (7, 14)]
    path = os.path.join(scratch, "files")
    marketplaces.write_feed_files(feeds, offered, path)
    found = {}
    for name in glob.glob(f"{path}/file_idn=*/part-*"):
        with open(name, newline="") as f:
            feed = int(os.path.basename(os.path.dirname(name)).split("=")[1])
            assert feed not in found  # one file each
            found[feed] = list(csv.reader(f))
    assert found[1] == [["Stone", "Note, free", "", ""], ["S10", 'say "hi",\nthen go', "", ""], ["S11", "", "", ""], ["", "", "", ""]]
    assert found[2] == [["Stone"], ["S10"]] and found[3] == [["Stone"]] and found[7] == [[], []]


def test_stock_is_scanned_once_for_all_feeds(spark):
    root = data_root("sf0.001")
    feeds = marketplaces.subscribed(spark.read.parquet(os.path.join(root, "file_options.parquet")))
    offered = marketplaces.offered_stones(feeds, spark.read.parquet(os.path.join(root, "stock_m.parquet")))
    one_by_one = []
    for feed in [r.file_idn for r in feeds.select("file_idn").collect()]:
        own = feeds.where(F.col("file_idn") == feed)
        one_by_one += rows_of(marketplaces.offered_stones(own, spark.read.parquet(os.path.join(root, "stock_m.parquet"))))
    assert same_bag(rows_of(offered), one_by_one) and len({r[0] for r in one_by_one}) > 1


def test_catch_up_brings_a_marketplace_up_to_date(spark):
    schema = "file_idn long, stock_idn long, cts decimal(12,3)"
    offered = spark.createDataFrame([(1, 1, Decimal(1)), (1, 2, Decimal(2)), (1, 3, None), (2, 1, Decimal(1)), (1, 6, None)], schema)
    shown = spark.createDataFrame([(1, 1, Decimal(1)), (1, 2, Decimal(3)), (1, 3, None), (1, 4, Decimal(1)), (1, 4, Decimal(1)),
                                   (1, 6, Decimal(1))], schema)
    got = {(r.file_idn, r.stock_idn): (r.action, r.cts) for r in marketplaces.catch_up(offered, shown).collect()}
    assert got == {(1, 2): ("correct", Decimal(2)), (1, 4): ("withdraw", None), (2, 1): ("add", Decimal(1)), (1, 6): ("correct", None)}
    assert marketplaces.catch_up(offered, offered).count() == 0


def test_storage_check_names_orphans_and_missing_media(spark):
    stock = spark.createDataFrame([(1, {"img": "a/img.jpg", "vdo": "a/img.jpg", "3d": "N"}), (2, {"img": "a/img.jpg", "vdo": ""}), (3, None),
                                   (4, {"img": "b/img.jpg", "cert_img": None})], "stock_idn long, attr map<string,string>")
    files = spark.createDataFrame([("b/img.jpg",), ("c/img.jpg",), ("c/img.jpg",), ("A/img.jpg",)], "object_key string")
    got = {tuple(r) for r in media.storage_check(stock, files).collect()}
    assert got == {("a/img.jpg", "missing", 2), ("c/img.jpg", "orphan", 0), ("A/img.jpg", "orphan", 0)}
