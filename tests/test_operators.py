"""Plan, attribute, lookup and media operators on small hand-built inputs with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gemline.operators import attributes, media
from gemline.operators import manufacturing as mfg
from gemline.operators.common import name_lookup, outcome_counts

PLAN_SCHEMA = ("pckt_id bigint, pln_id bigint, pln_sqnc_nmbr int, attr_id bigint, lot_no bigint, "
               "parent_pckt_id bigint, rgh_cnt int, rgh_wt decimal(12,3), stt int, mfg_pckt_id bigint")


def _plans(spark, rows):
    return spark.createDataFrame(rows, PLAN_SCHEMA)


def test_plan_rank_ties_share_a_rank_nulls_last(spark):
    rows = [(1, 10, 1, 1, 1, 1, 2, Decimal("1.5"), 1, 1), (1, 10, 1, 1, 1, 1, 2, Decimal("1.5"), 1, 1),
            (1, 10, 2, 1, 1, 1, 2, Decimal("1.5"), 1, 1), (1, None, 1, 1, 1, 1, 2, Decimal("1.5"), 1, 1),
            (2, 5, None, 1, 1, 1, 1, Decimal("0.5"), 1, 2)]
    got = sorted((r.pckt_id, r.pln_id or 0, r.pln_sqnc_nmbr or 0, r.cstm_nmbr)
                 for r in mfg.plan_rank(_plans(spark, rows)).collect())
    assert got == [(1, 0, 1, 4), (1, 10, 1, 1), (1, 10, 1, 1), (1, 10, 2, 3), (2, 5, 0, 1)]


def test_rough_weight_counted_once(spark):
    rows = [(1, 10, 1, None, 1, 1, 2, Decimal("1.500"), 1, 1), (1, 11, 1, None, 1, 1, 2, Decimal("1.500"), 1, 1),
            (3, 12, 1, 7, 1, 9, 4, Decimal("2.000"), 1, 3), (4, 13, 1, 8, 1, 4, 5, Decimal("3.000"), 1, 4)]
    out = mfg.rough_weight_once(mfg.plan_rank(_plans(spark, rows)))
    got = {(r.pckt_id, r.pln_id): (r.rgh_cnt, r.rgh_wt) for r in out.collect()}
    # packet 3 has an attribute id and another parent: its count goes, its carats stay
    assert got == {(1, 10): (2, Decimal("1.500")), (1, 11): (0, Decimal("0.000")),
                   (3, 12): (0, Decimal("2.000")), (4, 13): (5, Decimal("3.000"))}


def test_retire_duplicate_lots_keeps_ties_nulls_and_single_rows(spark):
    rows = [(1, 1, 1, 5, 100, 1, 1, Decimal("1"), 1, 1), (2, 1, 1, 7, 100, 2, 1, Decimal("1"), 1, 2),
            (3, 1, 1, 7, 100, 3, 1, Decimal("1"), 1, 3), (4, 1, 1, None, 100, 4, 1, Decimal("1"), 1, 4),
            (5, 1, 1, 1, 200, 5, 1, Decimal("1"), 1, 5), (6, 1, 1, 9, 200, 6, 1, Decimal("1"), 0, 6),
            (7, 1, 1, 2, None, 7, 1, Decimal("1"), 1, 7), (8, 1, 1, 3, None, 8, 1, Decimal("1"), 1, 8)]
    got = {r.pckt_id: r.stt for r in mfg.retire_duplicate_lots(_plans(spark, rows)).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 0, 7: 1, 8: 1}


def test_retire_stocked_plans_by_tenant_code(spark):
    rows = [(1, 1, 1, 1, 1, 1, 1, Decimal("1"), 1, 500), (2, 1, 1, 1, 1, 2, 1, Decimal("1"), 1, 501),
            (3, 1, 1, 1, 1, 3, 1, Decimal("1"), 1, 502)]
    stock = spark.createDataFrame([(1, "500"), (1, "500"), (2, "501")], "co_idn int, pkt_code string")
    got = {r.mfg_pckt_id: r.stt for r in mfg.retire_stocked_plans(_plans(spark, rows), stock, 1).collect()}
    assert got == {500: 0, 501: 1, 502: 1}


def test_attrs_to_map_lowercases_skips_nulls_keeps_greatest(spark):
    eav = spark.createDataFrame([(1, 1, "SH", "10"), (1, 1, "sh", "20"), (1, 1, "CUT", None), (1, 2, "SH", "5"),
                                 (2, 1, None, "x")], "pckt_id bigint, pln_id bigint, mprp string, srt string")
    got = {(r.pckt_id, r.pln_id): r.attr for r in attributes.attrs_to_map(eav, ["pckt_id", "pln_id"]).collect()}
    assert got == {(1, 1): {"sh": "20"}, (1, 2): {"sh": "5"}}


def test_attr_patch_example_and_idempotence(spark):
    target = spark.createDataFrame(
        [(1, {"a": "1", "b": "2"}, None, "x "), (2, None, None, "y"), (3, {"a": "9"}, None, "z")],
        "stock_idn bigint, attr map<string,string>, modified_ts timestamp_ntz, modified_by string")
    patches = spark.createDataFrame([(1, {"a": None, "c": "3"}), (2, {"a": "1"})],
                                    "stock_idn bigint, patch map<string,string>")
    once = attributes.attr_patch(target, patches, "2024-07-01 10:00:00", "SYNC")
    twice = attributes.attr_patch(once, patches, "2024-07-01 10:00:00", "SYNC")
    got = {r.stock_idn: (r.attr, r.modified_by) for r in once.collect()}
    assert got == {1: ({"a": None, "b": "2", "c": "3"}, "SYNC"), 2: (None, "SYNC"), 3: ({"a": "9"}, "z")}
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_name_lookup_and_outcome_counts(spark):
    df = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "buyer_terms_idn bigint, nme_idn bigint")
    names = spark.createDataFrame([(7, "Ann"), (7, "Ann")], "nme_idn bigint, nme string")
    got = {r.buyer_terms_idn: r.nme for r in name_lookup(df, names, "nme_idn").collect()}
    assert got == {1: "Ann", 2: None, 3: None}
    outcomes = spark.createDataFrame([("r1", True), ("r1", False), ("r1", None), ("r2", True)],
                                     "run string, ok boolean")
    got = {r.run: (r.total, r.succeeded, r.failed) for r in outcome_counts(outcomes, ["run"]).collect()}
    assert got == {"r1": (3, 1, 2), "r2": (1, 1, 0)}


def _stones(spark):
    return spark.createDataFrame([
        (1, 1, "NR", "MKSD", {"vnm": "S1", "certno": "C1", "img": "S1/S1.jpg", "vdo": "N", "sal_dte": "20240620"}),
        (10, 1, "NR", "MKSD", {"vnm": "S10", "certno": "C10", "img": "S10/S10.jpg", "sal_dte": "2024062"}),
        (2, 1, "NR", "PCHK", {"vnm": "S2", "img": "N"}),
        (3, 1, "NR", "MKAV", {"vnm": "S3", "img": "x", "vdo": "y", "cert_img": "z", "3d": "w", "trf_dte": "20240630"}),
        (4, 1, "NR", "MKAV", {"vnm": "S4", "trf_dte": "20240101"}),
    ], "stock_idn bigint, co_idn int, stock_type string, status string, attr map<string,string>") \
        .withColumn("stt", media.F.lit(1))


def _templates(spark):
    return spark.createDataFrame([(1, "img", "h", "https://h/img/", "https://h/img/vnm/vnm.jpg"),
                                  (1, "cert_img", "h", "https://h/cert/", "https://h/cert/cert_no.pdf")],
                                 "co_idn int, kind string, host string, base string, template string")


def test_media_urls_reconcile_and_purge(spark):
    urls = media.media_urls(_stones(spark), _templates(spark))
    got = {(r.stock_idn, r.kind): (r.url, r.path) for r in urls.collect()}
    assert got[(1, "img")] == ("https://h/img/S1/S1.jpg", "S1/S1.jpg")
    assert got[(1, "cert_img")] == ("https://h/cert/C1.pdf", "C1.pdf") and got[(1, "vdo")] == (None, None)
    objects = spark.createDataFrame([("h", "img/S1/S1.jpg"), ("h", "img/S1/S1_2.jpg"), ("h", "img/S10/S10.jpg")],
                                    "host string, key string")
    patch = {r.stock_idn: (r.patch, r.assets_found) for r in media.media_reconcile(urls, objects).collect()}
    assert patch[1] == ({"img": "S1/S1.jpg", "vdo": "N", "cert_img": "N", "3d": "N"}, 1)
    manifest = media.media_purge_manifest(urls.filter("stock_idn = 1 AND kind = 'img'"), objects)
    # the folder of S1 is purged whole; S10's folder is not under it
    assert sorted(r.key for r in manifest.collect()) == ["img/S1/S1.jpg", "img/S1/S1_2.jpg"]


def test_media_missing_by_transfer_union_is_distinct(spark):
    statuses = spark.createDataFrame([("MKAV", 1, 1, "mkt"), ("PCHK", 1, 1, "pri"), ("MKSD", 1, 1, "pri")],
                                     "status string, co_idn int, stt int, bi_group string")
    got = media.media_missing_by_transfer(_stones(spark), statuses, 1, dt.datetime(2024, 7, 1), 30, groups=("mkt",))
    # S4 is dated too early, S3 holds every kind, PCHK is excluded from the private group
    assert sorted(r.stock_idn for r in got.collect()) == [1, 10]
