"""Decoding and encoding of attribute bags, and exact thousandths."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from gemline.functions.decimals import thousandths, trunc_to
from gemline.operators.attributes import decode_attributes


def test_numbers_and_codes_are_decoded(spark):
    stones = spark.createDataFrame([
        (1, 1, "NR", {"crtwt": "1.239", "sh": "10", "dp": "0"}), (2, 1, "MIX", {"crtwt": "1.239", "sh": "99", "dp": "61.123456789"}),
        (3, 1, "NR", {"sh": "0", "dp": ""}), (4, 1, "NR", None)],
        "stock_idn bigint, co_idn int, stock_type string, attr map<string,string>")
    defs = spark.createDataFrame([(1, "crtwt", "n", 2), (1, "sh", "c", None), (1, "dp", "n", 7)],
                                 "co_idn int, attr string, kind string, decimals int")
    codes = spark.createDataFrame([(1, "sh", 10, "RD", "Round", {"p1": "BR"})],
                                  "co_idn int, attr string, code int, print string, web string, out_map map<string,string>")
    keys = ["crtwt", "sh", "dp"]
    web = {r.stock_idn: tuple(r)[1:] for r in decode_attributes(stones, defs, codes, keys, channel="web").collect()}
    assert web[1] == ("1.23", "Round", "0")
    assert web[2] == ("1.230", None, "61.1234567")
    assert web[3][1:] == ("0", "")
    partner = {r.stock_idn: tuple(r)[1:] for r in decode_attributes(stones, defs, codes, keys, partner="p1").collect()}
    assert partner[1] == ("1.23", "BR", "0") and partner[2][0] == "1.239"


def test_thousandths_are_cut_after_the_exact_sum(spark):
    rows = spark.createDataFrame([(Decimal("9.99999857"), Decimal("10") / 3)], "a decimal(38,15), b decimal(38,15)")
    cents = [trunc_to(thousandths(c), 2).cast("decimal(10,2)") for c in (F.col("a"), F.col("b") * 3)]
    assert tuple(rows.select(*cents).first()) == (Decimal("0.00"), Decimal("0.01"))
