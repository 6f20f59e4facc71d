"""Rough-packet planning, lab reports and media candidates against reference SQL and worked cases."""

from __future__ import annotations

import json

import pytest
from gemline.operators import manufacturing as mfg_ops
from gemline.plans import manufacturing, media
from tests.conftest import data_root, rows_of, same_bag, sql_rows

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_final_plan_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert same_bag(rows_of(manufacturing.latest_final_plan(spark, root)),
                    sql_rows(root, manufacturing.LATEST_FINAL_PLAN_SQL))


def test_final_plan_takes_any_type_at_the_final_serial(spark):
    rows = [(1, 1, "F", 9), (1, 2, "MF", 4), (1, 2, "X", 6), (1, 3, "X", 8), (1, 2, "X", 6),
            (2, 5, "f", 1), (3, None, "F", 2), (4, 1, "F", None)]
    df = spark.createDataFrame(rows, "pckt_id bigint, trns_srno int, pln_typ string, pln_id bigint")
    got = {r.pckt_id: (r.trns_srno, r.pln_id) for r in mfg_ops.latest_final_plan(df).collect()}
    # lower-case 'f' is not final; a null serial is ignored; all-null plans give null
    assert got == {1: (2, 6), 4: (1, None)}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("params", [{}, {"co": 2, "as_of": "2024-06-30", "from_days": 10, "to_days": 90}])
def test_media_candidates_match_reference_sql(spark, scale, params):
    root = data_root(scale)
    assert same_bag(rows_of(media.media_retention_candidates(spark, root, **params)),
                    sql_rows(root, media.media_retention_candidates_sql(**params)))
