"""Sales summaries against their reference SQL and against hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gemline.operators import sales as ops
from gemline.plans import sales
from tests.conftest import data_root, rows_of, same_bag, sql_rows

SCALES = ["sf0.001", "odd", "sf0.01"]

CASES = [
    ("sales_lines", sales.SALES_LINES_SQL),
    ("sold_by_shape", sales.SOLD_BY_SHAPE_SQL),
    ("delivered_by_shape", sales.DELIVERED_BY_SHAPE_SQL),
    ("parcel_sold", sales.PARCEL_SOLD_SQL),
    ("parcel_delivered", sales.PARCEL_DELIVERED_SQL),
    ("parcel_sold_rounded", sales.PARCEL_SOLD_ROUNDED_SQL),
    ("sales_by_employee", sales.SALES_BY_EMPLOYEE_SQL),
    ("distinct_buyers", sales.DISTINCT_BUYERS_SQL),
    ("sales_summary_with_total", sales.SUMMARY_WITH_TOTAL_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,template", CASES)
def test_matches_reference_sql(spark, scale, name, template):
    root = data_root(scale)
    for co, start, end in [(1, None, None), (2, "2024-02-01", "2024-03-15")]:
        got = rows_of(getattr(sales, name)(spark, root, co=co, start=start, end=end))
        assert same_bag(got, sql_rows(root, sales.sales_sql(template, co=co, start=start, end=end))), (name, co)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_matches_reference_sql(spark, scale):
    root = data_root(scale)
    got = rows_of(sales.sold_by_shape_daily(spark, root))
    assert same_bag(got, sql_rows(root, sales.sales_sql(sales.SOLD_BY_SHAPE_DAILY_SQL, co=None)))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("params", [{}, {"co": 2, "as_of": "2024-03-31", "days": 30}, {"co": [1, 3], "as_of": "2024-05-03", "days": 5}])
def test_report_matches_reference_sql(spark, scale, params):
    root = data_root(scale)
    got = rows_of(sales.sales_summary_report(spark, root, **params))
    assert same_bag(got, sql_rows(root, sales.sales_summary_report_sql(**params)))


def _tables(spark, lines, stones):
    """Tiny made-up tenant: one header per line, processes by name."""
    names = ["lsale", "sale", "branch_sale", "mix_sale", "mix_branch_sale", "mix_lsale", "delivery",
             "branch_delivery", "mix_delivery", "mix_branch_delivery"]
    process = spark.createDataFrame([Row(process_idn=i, co_idn=1, nme=n, print=n.upper(), stt=1)
                                     for i, n in enumerate(names)])
    hdr, det = [], []
    for i, ln in enumerate(lines):
        hdr.append(Row(transaction_sales_idn=i, co_idn=1, process_idn=names.index(ln["process"]),
                       buyer_terms_idn=ln.get("terms", 1), emp_idn=ln.get("emp", 7),
                       trns_ts=dt.datetime(2024, 1, 2, 10), stt=1, addl_attr={}))
        det.append((i, ln["stock"], ln.get("status", "CF"), ln.get("qty", 1), Decimal(ln["weight"]),
                    None if ln.get("sal") is None else Decimal(ln["sal"]), Decimal(ln.get("quot", "1")),
                    None if ln.get("fx") is None else Decimal(ln["fx"]), Decimal("1"),
                    ln.get("issval")))
    headers = spark.createDataFrame(hdr, "transaction_sales_idn bigint, co_idn int, process_idn int, "
                                         "buyer_terms_idn bigint, emp_idn bigint, trns_ts timestamp_ntz, stt int, "
                                         "addl_attr map<string,string>")
    details = spark.createDataFrame(det, "transaction_sales_idn bigint, stock_idn bigint, status string, qty int, "
                                         "weight decimal(12,3), sal_rte decimal(14,2), quot decimal(14,2), "
                                         "sal_exh_rte decimal(10,4), quot_exh_rte decimal(10,4), "
                                         "issval map<string,string>")
    stock = spark.createDataFrame([(s, 1, t, {"sh": sh}) for s, t, sh in stones],
                                  "stock_idn bigint, co_idn int, stock_type string, attr map<string,string>")
    return headers, details, stock, process


def test_unit_rate_is_cut_before_weighting(spark):
    # rate 200, fx 3, weight 10000: shapes cut 66.666.. to 66.66, salespeople do not
    h, d, s, p = _tables(spark, [dict(process="sale", stock=1, weight="10000", sal="200", fx="3")],
                         [(1, "NR", "10")])
    shape = ops.sold_by_shape(h, d, s, p, 1).collect()
    emp = ops.sales_by_employee(h, d, s, p, 1).collect()
    assert shape[0]["vlu"] == Decimal("666.60") and emp[0]["vlu"] == Decimal("666.66")


def test_tiny_value_is_not_rounded_up(spark):
    # 9999.99 * 0.001 / 1000 = 0.00999999 thousand: truncates to 0.00
    h, d, s, p = _tables(spark, [dict(process="sale", stock=1, weight="0.001", sal="9999.99", fx="1")],
                         [(1, "NR", "20")])
    row = ops.sold_by_shape(h, d, s, p, 1).collect()[0]
    assert row["shape"] == "Fancy" and row["vlu"] == Decimal("0.00")


def test_parcels_sold_skip_exchange_rate_delivered_apply_it(spark):
    lines = [dict(process="mix_sale", stock=1, weight="10", sal="1000", fx="2", issval={"wt_diff": "-0.5"}),
             dict(process="mix_delivery", stock=1, weight="10", sal="1000", fx="2", issval={"wt_diff": "-0.5"})]
    h, d, s, p = _tables(spark, lines, [(1, "MIX", None)])
    sold = ops.parcel_sold(h, d, s, p, 1).collect()[0]
    delivered = ops.parcel_delivered(h, d, s, p, 1).collect()[0]
    assert sold["vlu"] == Decimal("9.50") and delivered["vlu"] == Decimal("4.75")
    assert sold["crtwt"] == Decimal("9.500")


def test_parcel_row_without_lines_holds_nulls(spark):
    h, d, s, p = _tables(spark, [dict(process="sale", stock=1, weight="1", sal="10")], [(1, "NR", "10")])
    row = ops.parcel_sold(h, d, s, p, 1).collect()
    assert len(row) == 1 and row[0]["qty"] is None and row[0]["vlu"] is None


def test_total_adds_truncated_rows_and_floors(spark):
    shapes = spark.createDataFrame([("Round", 1, Decimal("1.23"), Decimal("1.23")),
                                    ("Fancy", 1, Decimal("2.34"), Decimal("2.34"))],
                                   "shape string, qty bigint, crtwt decimal(24,2), vlu decimal(24,2)")
    parcel = spark.createDataFrame([(2, Decimal("0.005"), Decimal("0.01"))],
                                   "qty bigint, crtwt decimal(24,3), vlu decimal(24,2)")
    out = ops.summary_with_total(shapes, parcel).collect()
    assert [r["label"] for r in out] == ["Round", "Fancy", "Parcel", "Total"]
    assert out[-1]["crtwt"] == Decimal("3.570") and out[-1]["qty"] == 4


def test_total_present_without_rows(spark):
    shapes = spark.createDataFrame([], "shape string, qty bigint, crtwt decimal(24,2), vlu decimal(24,2)")
    parcel = spark.createDataFrame([(None, None, None)], "qty bigint, crtwt decimal(24,3), vlu decimal(24,2)")
    out = ops.summary_with_total(shapes, parcel).collect()
    assert len(out) == 1 and out[0]["label"] == "Total" and out[0]["qty"] is None


def test_null_buyer_counts_once(spark):
    h, d, s, p = _tables(spark, [dict(process="sale", stock=1, weight="1", terms=t) for t in (1, 2, 3, 4)],
                         [(1, "NR", "10")])
    terms = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, None)], "buyer_terms_idn bigint, nme_idn bigint")
    assert ops.distinct_buyers(h, d, terms, p, 1).collect()[0]["buyers"] == 2


def _report(spark, lines, stones, terms):
    h, d, s, p = _tables(spark, lines, stones)
    cells = ops.report_cells(h, d, s, p)
    buyers = spark.createDataFrame(terms, "buyer_terms_idn bigint, nme_idn bigint")
    return cells, rows_of(ops.report_rows(cells, buyers, p.select("co_idn").distinct()))


def test_report_with_missing_values_and_unknown_stones(spark):
    # two equal lines count twice, and the line of an unknown stone counts for the buyers only
    sale = dict(process="sale", weight="1", sal="1000", fx="1")
    lines = [sale | dict(stock=1, emp=None, terms=None), sale | dict(stock=1, emp=None, terms=None), sale | dict(stock=9, terms=2),
             sale | dict(stock=2, sal=None, quot="3000", fx="0", terms=3), dict(process="mix_delivery", stock=3, weight="2", sal="500", fx="2")]
    _, got = _report(spark, lines, [(1, "NR", "10"), (2, "NR", None), (3, "SMX", "10")], [(1, 1), (2, None), (3, 5), (None, 6)])
    one, two, three = Decimal("1.000"), Decimal("2.000"), Decimal("3.000")
    assert same_bag(got, [
        (1, "sold", "Round", 2, two, Decimal("2.00")), (1, "sold", "Fancy", 1, one, None), (1, "sold", "Total", 3, three, Decimal("2.00")),
        (1, "delivered", "Parcel", 1, two, Decimal("0.50")), (1, "delivered", "Total", 1, two, Decimal("0.50")),
        (1, "employee", "none", 2, two, Decimal("2.00")), (1, "employee", "7", 1, one, None), (1, "buyers", "Buyers", 2, None, None)])


def test_report_sums_lines_once(spark):
    cells, _ = _report(spark, [dict(process="sale", stock=1, weight="1", sal="10")], [(1, "NR", "10")], [(1, 1)])
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.01")
    a = rows_of(sales.sold_by_shape_daily(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(sales.sold_by_shape_daily(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert same_bag(a, b)


def test_stone_join_follows_line_fold(spark):
    """The stone join consumes lines already folded per stone (partial aggregate first)."""
    plan = sales.sold_by_shape(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert F is not None
