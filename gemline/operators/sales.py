"""Sales and delivery summaries.

Lines (``transaction_d_sales``) are joined to their header
(``transaction_sales``), the header's process (``stock_process``) and the
stone (``stock_m``).  The aggregates first fold the lines per tenant, stone,
process and salesperson - a map-side combine that also collapses a stone
sold far more often than the rest - and only then join the stone, so the
stone join sees one row per stone and process instead of one per line.
The sales report also needs salesperson and buyer, by which lines hardly fold,
so there the lines join the stone first and are summed once.

Money rules, all exact decimals:

* ``rate = coalesce(sal_rte, quot)``, ``fx = coalesce(sal_exh_rte, quot_exh_rte)``;
  a zero ``fx`` counts as missing.
* ``w = weight + wt_diff`` where ``wt_diff`` comes from the ``issval`` bag and
  null, '' or unreadable text counts as 0.
* Single-stone values truncate the unit rate (``trunc2(rate / fx) * weight``);
  salesperson values do not; parcel sales apply no exchange rate at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gemline.functions.bags import bag_value
from gemline.functions.dates import day_bounds
from gemline.functions.decimals import dec, thousandths, trunc_to
from gemline.operators.common import ordered_report

SALE_PROCESSES = ("lsale", "sale", "branch_sale")
DELIVERY_PROCESSES = ("delivery", "branch_delivery")
PARCEL_SALE_PROCESSES = ("mix_sale", "mix_branch_sale", "mix_lsale")
PARCEL_DELIVERY_PROCESSES = ("mix_delivery", "mix_branch_delivery")
BUYER_PROCESSES = ("lsale", "sale", "branch_sale", "delivery", "branch_delivery", "mix_sale")
ALL_SALE_PROCESSES = SALE_PROCESSES + DELIVERY_PROCESSES + PARCEL_SALE_PROCESSES + PARCEL_DELIVERY_PROCESSES
SINGLE_STONE_TYPES = ("NR",)
PARCEL_TYPES = ("MIX", "SMX")
OPEN_LINE_STATUSES = ("CF", "IS")
PRIVATE_SPECIAL = "60"
ROUND_SHAPE_CODE = 10

MONEY = DecimalType(24, 2)
CARATS = DecimalType(24, 3)


def tenant_filter(col: str, co) -> Column:
    """``col = co`` for one tenant, ``col in co`` for several, no test for None."""
    if co is None:
        return F.lit(True)
    if isinstance(co, (list, tuple, set, frozenset)):
        return F.col(col).isin(list(co))
    return F.col(col) == F.lit(co)


def qualifying_headers(headers: DataFrame, process: DataFrame, co=None, start=None, end=None,
                       process_names: Iterable[str] | None = None) -> DataFrame:
    """Headers of the tenant and period whose process is a row of the same tenant.

    ``stock_process`` is a lookup of a few dozen rows.
    """
    h = headers.filter(tenant_filter("co_idn", co) & day_bounds("trns_ts", start, end)).select(
        "transaction_sales_idn", "co_idn", "process_idn", "emp_idn", "buyer_terms_idn", "trns_ts")
    p = process.filter(tenant_filter("co_idn", co))
    if process_names is not None:
        p = p.filter(F.col("nme").isin(list(process_names)))
    p = p.select("process_idn", F.col("co_idn").alias("p_co_idn"), "nme")
    return (h.join(p, (h.process_idn == p.process_idn) & (h.co_idn == p.p_co_idn))
            .drop(p.process_idn).drop("p_co_idn"))


def header_lines(headers: DataFrame, lines: DataFrame, process: DataFrame, co=None, start=None, end=None,
                 process_names: Iterable[str] | None = None) -> DataFrame:
    """Confirmed or issued lines of qualifying headers, one row per line (repeats kept).

    ``rate`` and ``fx`` are settled before the join, so that the four columns behind them need not move with the lines.
    """
    h = qualifying_headers(headers, process, co, start, end, process_names)
    ln = lines.filter(F.col("status").isin(*OPEN_LINE_STATUSES)).select(
        "transaction_sales_idn", "stock_idn", "qty", "weight", "sal_rte", "quot", "sal_exh_rte",
        "quot_exh_rte", bag_value("issval", "wt_diff").alias("wt_diff"), F.coalesce("sal_rte", "quot").alias("rate"),
        F.nullif(F.coalesce("sal_exh_rte", "quot_exh_rte"), F.lit(0)).alias("fx"))
    return ln.join(h, "transaction_sales_idn")


def eligible_stones(stock: DataFrame, co=None) -> DataFrame:
    """Stones of the tenant that are not private (``special`` taken as '10' when unset)."""
    special = F.coalesce(bag_value("attr", "special"), F.lit("10"))
    return stock.filter(tenant_filter("co_idn", co) & (special != PRIVATE_SPECIAL)).select(
        "stock_idn", F.col("co_idn").alias("s_co_idn"), "stock_type", bag_value("attr", "sh").alias("sh"))


def sales_lines(headers: DataFrame, lines: DataFrame, stock: DataFrame, process: DataFrame, co, start=None,
                end=None, process_names: Iterable[str] | None = None, stock_types: Iterable[str] | None = None,
                keep_tenant: bool = False) -> DataFrame:
    """Confirmed or issued sale lines of one tenant and period with header, stone and process.

    A row-level join: a stone that is sold very often makes one join key hot,
    which adaptive execution splits at run time (skew join).
    """
    hl = header_lines(headers, lines, process, co, start, end, process_names)
    s = eligible_stones(stock, co)
    if stock_types is not None:
        s = s.filter(F.col("stock_type").isin(list(stock_types)))
    out = hl.join(s, (hl.stock_idn == s.stock_idn) & (hl.co_idn == s.s_co_idn)).drop(s.stock_idn)
    cols = ["transaction_sales_idn", "stock_idn", "qty", "weight", "sal_rte", "quot", "sal_exh_rte",
            "quot_exh_rte", "wt_diff", "emp_idn", "buyer_terms_idn", "trns_ts", "stock_type", "sh", "nme"]
    return out.select(*(["co_idn"] if keep_tenant else []), *cols)


def _line_measures(df: DataFrame) -> DataFrame:
    """Per-line money terms used by the different summaries."""
    rate, fx = F.col("rate"), F.col("fx")
    w = F.col("weight") + F.coalesce(F.col("wt_diff").try_cast(DecimalType(12, 3)), F.lit(0))
    return df.select(
        "*",
        w.alias("w"),
        # single stones: unit rate cut to cents, then times weight
        (dec(trunc_to(F.try_divide(rate, fx), 2), 20, 2) * F.col("weight")).alias("v_unit"),
        # salesperson: rate * weight / fx, untruncated
        F.try_divide(dec(rate * F.col("weight"), 24, 5), fx).alias("v_exact"),
        # parcel sales: w * rate, no exchange rate
        (w * rate).alias("v_parcel"),
        # parcel deliveries: trunc3(w) * rate / fx
        F.try_divide(dec(trunc_to(w, 3) * rate, 24, 5), fx).alias("v_parcel_fx"),
        # rounded parcel sales: sale rate only
        (w * F.col("sal_rte")).alias("v_sale_rate"),
    )


def stone_facts(headers: DataFrame, lines: DataFrame, stock: DataFrame, process: DataFrame, co=None,
                start=None, end=None, process_names: Iterable[str] = ALL_SALE_PROCESSES,
                keys: Sequence[str | Column] = ()) -> DataFrame:
    """Line sums per tenant, stone, process and ``keys``, joined to the stone.

    Folding lines before the stone join is a partial aggregation inside each
    map task: a hot stone reaches the shuffle as one row per task.
    """
    facts = _folded_lines(header_lines(headers, lines, process, co, start, end, process_names), ["co_idn", "stock_idn", "nme", *keys])
    s = eligible_stones(stock, co)
    return facts.join(s, (facts.stock_idn == s.stock_idn) & (facts.co_idn == s.s_co_idn)).drop(s.stock_idn).drop("s_co_idn")


def _folded_lines(lines: DataFrame, group: Sequence[str | Column], sets: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Sums of the line measures per ``group``, or per each of the grouping ``sets`` of its columns."""
    measured = _line_measures(lines)
    return (measured.groupingSets(sets, *group) if sets else measured.groupBy(*group)).agg(
        F.sum("qty").alias("qty"),
        F.sum("weight").alias("weight"),
        F.sum("w").alias("w"),
        F.sum(trunc_to("w", 3)).alias("w3"),
        F.sum("v_unit").alias("v_unit"),
        F.count(F.lit(1)).alias("lines"),
        F.count("v_unit").alias("valued"),
        F.sum("v_exact").alias("v_exact"),
        F.sum("v_parcel").alias("v_parcel"),
        F.sum("v_parcel_fx").alias("v_parcel_fx"),
        F.sum("v_sale_rate").alias("v_sale_rate"),
    )


def shape_of(sh: Column | str) -> Column:
    """'Round' when the shape code reads as the integer 10, else 'Fancy'."""
    c = F.col(sh) if isinstance(sh, str) else sh
    return F.when(c.try_cast("int") == ROUND_SHAPE_CODE, F.lit("Round")).otherwise(F.lit("Fancy"))


def _select_facts(facts: DataFrame, processes: Iterable[str], stock_types: Iterable[str]) -> DataFrame:
    return facts.filter(F.col("nme").isin(list(processes)) & F.col("stock_type").isin(list(stock_types)))


def _shape_summary(facts: DataFrame, processes, keys: Sequence[str]) -> DataFrame:
    f = _select_facts(facts, processes, SINGLE_STONE_TYPES).withColumn("shape", shape_of("sh"))
    totals = f.groupBy(*keys, "shape").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        trunc_to(F.sum("weight"), 2).cast(MONEY).alias("crtwt"),
        trunc_to(thousandths(F.sum("v_unit")), 2).cast(MONEY).alias("vlu"))
    return ordered_report(totals, [*[(k, False) for k in keys], ("shape", True)])


def sold_by_shape_from_facts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return _shape_summary(facts, SALE_PROCESSES, keys)


def delivered_by_shape_from_facts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return _shape_summary(facts, DELIVERY_PROCESSES, keys)


def _global_or_grouped(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def parcel_sold_from_facts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    f = _select_facts(facts, PARCEL_SALE_PROCESSES, PARCEL_TYPES)
    return _global_or_grouped(
        f, keys,
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("w").cast(CARATS).alias("crtwt"),
        trunc_to(thousandths(F.sum("v_parcel")), 2).cast(MONEY).alias("vlu"))


def parcel_delivered_from_facts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    f = _select_facts(facts, PARCEL_DELIVERY_PROCESSES, PARCEL_TYPES)
    return _global_or_grouped(
        f, keys,
        F.sum("qty").cast("bigint").alias("qty"),
        trunc_to(F.sum("w3"), 3).cast(CARATS).alias("crtwt"),
        trunc_to(thousandths(F.sum("v_parcel_fx")), 2).cast(MONEY).alias("vlu"))


def parcel_sold_rounded_from_facts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    f = _select_facts(facts, PARCEL_SALE_PROCESSES, PARCEL_TYPES)
    return _global_or_grouped(
        f, keys,
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("w").cast(CARATS).alias("crtwt"),
        F.round(F.sum("v_sale_rate"), 0).cast(DecimalType(24, 0)).alias("vlu"))


def sales_by_employee_from_facts(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    f = _select_facts(facts, SALE_PROCESSES, SINGLE_STONE_TYPES)
    totals = f.groupBy(*keys, "emp_idn").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        trunc_to(F.sum("weight"), 2).cast(MONEY).alias("crtwt"),
        trunc_to(thousandths(F.sum("v_exact")), 2).cast(MONEY).alias("vlu"))
    return ordered_report(totals, [*[(k, False) for k in keys], ("vlu", True)])


def sold_by_shape(headers, lines, stock, process, co, start=None, end=None) -> DataFrame:
    """Single stones sold by shape: quantity, carats, value in thousands of dollars."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, SALE_PROCESSES)
    return sold_by_shape_from_facts(facts)


def delivered_by_shape(headers, lines, stock, process, co, start=None, end=None) -> DataFrame:
    """Single stones delivered by shape: quantity, carats, value in thousands."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, DELIVERY_PROCESSES)
    return delivered_by_shape_from_facts(facts)


def parcel_sold(headers, lines, stock, process, co, start=None, end=None) -> DataFrame:
    """Parcels sold: one row always; carats corrected by ``wt_diff``; no exchange rate."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, PARCEL_SALE_PROCESSES)
    return parcel_sold_from_facts(facts)


def parcel_delivered(headers, lines, stock, process, co, start=None, end=None) -> DataFrame:
    """Parcels delivered: one row always; corrected carats and converted value."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, PARCEL_DELIVERY_PROCESSES)
    return parcel_delivered_from_facts(facts)


def parcel_sold_rounded(headers, lines, stock, process, co, start=None, end=None) -> DataFrame:
    """Parcels sold, value rounded half away from zero to whole dollars on the sale rate only."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, PARCEL_SALE_PROCESSES)
    return parcel_sold_rounded_from_facts(facts)


def sales_by_employee(headers, lines, stock, process, co, start=None, end=None) -> DataFrame:
    """Single stones sold per salesperson id, highest value first; a null id is its own row."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, SALE_PROCESSES, keys=("emp_idn",))
    return sales_by_employee_from_facts(facts)


def sold_by_shape_daily(headers, lines, stock, process, co=None, start=None, end=None) -> DataFrame:
    """``sold_by_shape`` for every tenant and sale date at once."""
    facts = stone_facts(headers, lines, stock, process, co, start, end, SALE_PROCESSES,
                        keys=(F.to_date("trns_ts").alias("sale_date"),))
    return sold_by_shape_from_facts(facts, keys=("co_idn", "sale_date"))


def distinct_buyers(headers, lines, terms, process, co=None, start=None, end=None,
                    keys: Sequence[str] = (), process_names: Iterable[str] = BUYER_PROCESSES) -> DataFrame:
    """Distinct buyers over the sale and delivery processes; a null buyer counts once.

    Headers are reduced to distinct terms before the terms join, so a buyer
    who trades very often does not make a hot join key.
    """
    h = qualifying_headers(headers, process, co, start, end, process_names)
    open_lines = lines.filter(F.col("status").isin(*OPEN_LINE_STATUSES)).select("transaction_sales_idn")
    h = h.join(open_lines, "transaction_sales_idn", "left_semi")
    group = ["co_idn"] if keys else []
    t = h.select(*group, "buyer_terms_idn").distinct()
    b = t.join(terms.select("buyer_terms_idn", "nme_idn"), "buyer_terms_idn").select(*group, "nme_idn").distinct()
    if keys:
        return b.groupBy(*group).agg(F.count(F.lit(1)).alias("buyers"))
    return b.agg(F.count(F.lit(1)).alias("buyers"))


def summary_with_total(shapes: DataFrame, parcel: DataFrame) -> DataFrame:
    """Shape rows, a 'Parcel' row when its quantity is set, and a 'Total' row.

    The total adds the already truncated rows and cuts weight and value down to 2 decimals.
    """
    rows = shapes.select(F.col("shape").alias("label"), "qty", F.col("crtwt").cast(CARATS).alias("crtwt"),
                         F.col("vlu").cast(MONEY).alias("vlu"), F.lit(0).alias("_ord")).unionByName(
        parcel.filter(F.col("qty").isNotNull()).select(
            F.lit("Parcel").alias("label"), "qty", F.col("crtwt").cast(CARATS).alias("crtwt"),
            F.col("vlu").cast(MONEY).alias("vlu"), F.lit(1).alias("_ord")))
    total = rows.agg(F.sum("qty").cast("bigint").alias("qty"), F.floor(F.sum("crtwt"), F.lit(2)).cast(CARATS).alias("crtwt"),
                     F.floor(F.sum("vlu"), F.lit(2)).cast(MONEY).alias("vlu"))
    total = total.select(F.lit("Total").alias("label"), "qty", "crtwt", "vlu", F.lit(2).alias("_ord"))
    return rows.unionByName(total).orderBy("_ord", F.col("label").desc()).drop("_ord")


def report_cells(headers: DataFrame, lines: DataFrame, stock: DataFrame, process: DataFrame, co=None, start=None,
                 end=None) -> DataFrame:
    """Every figure of the sales report from one aggregate over the lines.

    Three grouping sets share the pass: report rows (``section``, ``label``), salespeople (``seller``) and buyers'
    terms (``terms``).  ``part`` says which of them a row belongs to.  Lines meet their stones before any sums are
    made: few lines share stone, salesperson and buyer, and a line is much narrower than its sums.
    """
    lines = header_lines(headers, lines, process, co, start, end, ALL_SALE_PROCESSES)
    stones = eligible_stones(stock, co).withColumnsRenamed({"stock_idn": "s_stock_idn"})
    # lines of private or unknown stones count for the buyers only
    facts = lines.join(stones, (F.col("stock_idn") == F.col("s_stock_idn")) & (F.col("co_idn") == F.col("s_co_idn")), "left")
    single, parcel = F.col("stock_type").isin(*SINGLE_STONE_TYPES), F.col("stock_type").isin(*PARCEL_TYPES)

    def done(names: Iterable[str]) -> Column:
        return F.col("nme").isin(list(names))

    section = (F.when(single & done(SALE_PROCESSES) | parcel & done(PARCEL_SALE_PROCESSES), "sold")
               .when(single & done(DELIVERY_PROCESSES) | parcel & done(PARCEL_DELIVERY_PROCESSES), "delivered"))
    facts = facts.withColumns({
        "section": section, "label": F.when(parcel, "Parcel").otherwise(shape_of("sh")),
        "seller": F.when(single & done(SALE_PROCESSES), F.struct(F.col("emp_idn").alias("id"))),
        "terms": F.when(done(BUYER_PROCESSES), F.struct(F.col("buyer_terms_idn").alias("id")))})
    columns = ["co_idn", "section", "label", "seller", "terms"]
    cells = _folded_lines(facts, columns, [["co_idn", "section", "label"], ["co_idn", "seller"], ["co_idn", "terms"]])
    part = (F.when(F.col("section").isNotNull(), "row").when(F.col("seller").isNotNull(), "seller")
            .when(F.col("terms").isNotNull(), "terms"))
    return cells.select(*columns, part.alias("part"), "qty", "weight", "w", "w3", "v_unit", "v_exact", "v_parcel",
                        "v_parcel_fx").where("part IS NOT NULL")


def report_rows(cells: DataFrame, terms: DataFrame, tenants: DataFrame) -> DataFrame:
    """The sales report ``(co_idn, section, label, qty, crtwt, vlu)`` of all ``tenants`` from ``report_cells``.

    Each row has the money rule of its section.  A Total adds the rows above it as they are printed.
    """
    def thousands(value: str) -> Column:
        return trunc_to(thousandths(F.col(value)), 2).cast(MONEY)

    parcel, sold = F.col("label") == "Parcel", F.col("section") == "sold"
    carats = F.when(parcel & sold, F.col("w").cast(CARATS)).when(parcel, trunc_to("w3", 3).cast(CARATS)).otherwise(
        trunc_to("weight", 2).cast(CARATS))
    value = F.when(parcel & sold, thousands("v_parcel")).when(parcel, thousands("v_parcel_fx")).otherwise(thousands("v_unit"))
    qty = F.col("qty").cast("bigint").alias("qty")
    rows = cells.where("part = 'row'").where(~parcel | F.col("qty").isNotNull()).select(
        "co_idn", "section", "label", qty, carats.alias("crtwt"), value.alias("vlu"))
    sections = tenants.select("co_idn", F.explode(F.array(F.lit("sold"), F.lit("delivered"))).alias("section"))
    total = sections.join(rows.groupBy("co_idn", "section").agg(
        F.sum("qty").cast("bigint").alias("qty"), F.floor(F.sum("crtwt"), F.lit(2)).cast(CARATS).alias("crtwt"),
        F.floor(F.sum("vlu"), F.lit(2)).cast(MONEY).alias("vlu")), ["co_idn", "section"], "left")
    sellers = cells.where("part = 'seller'").select(
        "co_idn", F.lit("employee").alias("section"), F.coalesce(F.col("seller.id").cast("string"), F.lit("none")).alias("label"),
        qty, trunc_to("weight", 2).cast(CARATS).alias("crtwt"), thousands("v_exact").alias("vlu"))
    buyers = (cells.where("part = 'terms'").select("co_idn", F.col("terms.id").alias("buyer_terms_idn"))
              .join(terms.select("buyer_terms_idn", "nme_idn"), "buyer_terms_idn").select("co_idn", "nme_idn").distinct()
              .groupBy("co_idn").agg(F.count(F.lit(1)).alias("qty")))
    buyers = tenants.join(buyers, "co_idn", "left").select(
        "co_idn", F.lit("buyers").alias("section"), F.lit("Buyers").alias("label"), F.coalesce("qty", F.lit(0)).alias("qty"),
        F.lit(None).cast(CARATS).alias("crtwt"), F.lit(None).cast(MONEY).alias("vlu"))
    total = total.select("co_idn", "section", F.lit("Total").alias("label"), "qty", "crtwt", "vlu")
    return rows.union(total).union(sellers).union(buyers)
