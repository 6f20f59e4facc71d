"""Rough-packet planning: final plan choice, plan ranking and rough weight, lots, size bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.operators.common import range_join, rank_within

FINAL_PLAN_TYPES = ("MF", "F")


def latest_final_plan(finals: DataFrame) -> DataFrame:
    """Per packet: the highest serial among final-type rows, then the highest plan at that serial.

    The plan is taken from rows of any type at that serial.  Two
    aggregations, both with map-side partial steps: per packet and serial,
    then per packet with ``max_by`` over the final serials.
    """
    per_serial = finals.filter(F.col("trns_srno").isNotNull()).groupBy("pckt_id", "trns_srno").agg(
        F.max("pln_id").alias("pln_id"),
        F.bool_or(F.col("pln_typ").isin(*FINAL_PLAN_TYPES)).alias("final"))
    chosen = per_serial.filter("final").groupBy("pckt_id").agg(
        F.max_by(F.struct("trns_srno", "pln_id"), F.col("trns_srno")).alias("c"))
    return chosen.select("pckt_id", F.col("c.trns_srno").alias("trns_srno"), F.col("c.pln_id").alias("pln_id"))


def plan_rank(plan_rows: DataFrame, packet: str = "pckt_id") -> DataFrame:
    """Rank plan rows within their packet by plan id, then sequence number; ties share a rank, nulls last.

    ``rank_within`` counts rows per key and sums the counts in range slices,
    so a packet with very many plan rows never gathers in one window task.
    """
    return rank_within(plan_rows.drop("cstm_nmbr"), [packet], ["pln_id", "pln_sqnc_nmbr"], "cstm_nmbr")


def rough_weight_once(ranked: DataFrame) -> DataFrame:
    """Keep rough count and carats on rank-1 rows only; the count is also 0 for a packet that
    has an attribute id and is not its own parent."""
    first = F.col("cstm_nmbr") == 1
    own_parent = F.coalesce(F.col("parent_pckt_id") == F.col("pckt_id"), F.lit(False))
    count_kept = first & (F.col("attr_id").isNull() | own_parent)
    types = dict(ranked.dtypes)
    return (ranked.withColumn("rgh_cnt", F.when(count_kept, F.col("rgh_cnt")).otherwise(F.lit(0)).cast(types["rgh_cnt"]))
            .withColumn("rgh_wt", F.when(first, F.col("rgh_wt")).otherwise(F.lit(0)).cast(types["rgh_wt"])))


def retire_duplicate_lots(plans: DataFrame) -> DataFrame:
    """In lots with several active rows, set ``stt = 0`` where ``attr_id`` is not the lot's active maximum.

    Ties with the maximum, null ids and null lots survive.  Lot statistics
    are an aggregate joined back, so rows without a lot never gather in one
    window partition.
    """
    active = F.col("stt") == 1
    lots = plans.filter(active & F.col("lot_no").isNotNull()).groupBy("lot_no").agg(
        F.count(F.lit(1)).alias("_n_active"), F.max("attr_id").alias("_top"))
    j = plans.join(lots, "lot_no", "left")
    retire = (active & (F.col("_n_active") > 1) & F.col("attr_id").isNotNull() & (F.col("attr_id") != F.col("_top")))
    return j.withColumn("stt", F.when(retire, F.lit(0)).otherwise(F.col("stt"))).select(*plans.columns)


def retire_stocked_plans(plans: DataFrame, stock: DataFrame, co, packet: str = "mfg_pckt_id") -> DataFrame:
    """Set ``stt = 0`` on active plan rows whose packet id, as text, is a stock ``pkt_code`` of the tenant."""
    codes = stock.filter(F.col("co_idn") == F.lit(co)).select(F.col("pkt_code").alias("_code")).distinct() \
        .withColumn("_stocked", F.lit(True))
    j = plans.join(codes, F.col(packet).cast("string") == F.col("_code"), "left")
    retire = (F.col("stt") == 1) & F.coalesce(F.col("_stocked"), F.lit(False))
    return j.withColumn("stt", F.when(retire, F.lit(0)).otherwise(F.col("stt"))).select(*plans.columns)


def parent_packet(packets: DataFrame) -> DataFrame:
    """Add ``parent_pckt_id``: the packet of the same lot whose number is this packet's assortment number.

    Null when none matches; several matches raise an error.  The lookup side
    is an aggregate per lot and number, so a lot never gathers in one task.
    """
    by_number = packets.groupBy(F.col("lot_id").alias("_lot"), F.col("pckt_nmbr").alias("_nmbr")).agg(
        F.min("pckt_id").alias("_parent"), F.count(F.lit(1)).alias("_n"))
    j = packets.join(by_number, (F.col("lot_id") == F.col("_lot")) & (F.col("asrt_pckt_nmbr") == F.col("_nmbr")),
                     "left")
    parent = F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("several parents for packet "),
                                                            F.col("pckt_id").cast("string")))) \
        .otherwise(F.col("_parent"))
    return j.withColumn("parent_pckt_id", parent.cast("bigint")).drop("_lot", "_nmbr", "_parent", "_n")


def flow_manager_lookup(packets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``prfn_nm``: the lowest manager name of the open flow-manager rules for factory, unit and flow type."""
    keys = ["factory", "unit", "flow_type"]
    open_rules = rules.filter((F.col("rule_type") == "GM_FLW_MGR") & F.col("end_dt").isNull()) \
        .groupBy(*keys).agg(F.min("prfn_nm").alias("prfn_nm"))
    return packets.join(open_rules, keys, "left")


def size_bands(plans: DataFrame, bands: DataFrame, co, as_of=None) -> DataFrame:
    """Add ``sz`` and ``gsz`` codes to the day's plan rows from ``crtwt``; 0 when no band holds it.

    ``bands(co_idn, kind, lo, hi, code)`` are closed, non-overlapping ranges
    per tenant and kind, joined on tenant and unit carat buckets with the
    range as a condition (``range_join``).
    """
    rows = plans.filter(F.col("co_idn") == F.lit(co))
    if as_of is not None:
        rows = rows.filter(F.to_date("created_ts") == F.lit(as_of).cast("timestamp_ntz").cast("date"))
    out = rows
    for kind in ("sz", "gsz"):
        b = bands.filter(F.col("kind") == kind).select("co_idn", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                                                       F.col("code").alias(kind))
        out = range_join(out, b, ["co_idn"], "crtwt", "_lo", "_hi") \
            .withColumn(kind, F.coalesce(F.col(kind), F.lit(0))).drop("_lo", "_hi")
    return out


SNAPSHOT_PLAN_COLUMNS = ("pckt_id", "pln_id", "pln_sqnc_nmbr", "attr_id", "rgh_cnt", "rgh_wt", "prcs_cd", "fnct_cd",
                         "next_prcs_cd", "next_fnct_cd", "block")


def plan_snapshot(packets: DataFrame, classes: DataFrame, plans: DataFrame, finals: DataFrame, eav: DataFrame,
                  rules: DataFrame) -> DataFrame:
    """The manufacturing plan snapshot: active packets with their chosen final plan's ranked rows.

    Packets with ``actv_flg = 'Y'`` outside ``RE`` stages, left-joined to
    their ``GM`` class and to every row of the plan ``latest_final_plan``
    picks; then parent, flow manager, rank, rough weight once and the folded
    attribute bag with ``lot``, ``rough_cts``, ``prcs_cd`` and ``fnct_cd``
    laid over it.  Process and function fall back to the next ones.  The
    packet number shown is ``ref_nmbr``; a null plan value becomes 0 and a
    null manager or block ''.  Every join is on the packet (or plan) id.
    """
    from gemline.functions.bags import bag_merge
    from gemline.operators.attributes import attrs_to_map

    # a parent need not be active itself
    live = parent_packet(packets).filter(
        (F.col("actv_flg") == "Y") & ~F.coalesce(F.col("stage").startswith("RE"), F.lit(False)))
    live = flow_manager_lookup(live, rules)
    gm = classes.filter(F.col("class_type") == "GM").select("pckt_id", F.col("class_cd").alias("gm_class"))
    chosen = latest_final_plan(finals).select("pckt_id", "pln_id")
    rows = plans.select(*SNAPSHOT_PLAN_COLUMNS).join(chosen, ["pckt_id", "pln_id"], "left_semi")
    j = live.join(gm, "pckt_id", "left").join(rows, "pckt_id", "left")
    ranked = rough_weight_once(plan_rank(j))
    bags = attrs_to_map(eav, ["pckt_id", "pln_id"])
    j = ranked.join(bags, ["pckt_id", "pln_id"], "left")
    entries = [("lot", F.col("lot_id").cast("string")), ("rough_cts", F.col("rgh_wt").cast("string")),
               ("prcs_cd", F.coalesce("prcs_cd", "next_prcs_cd")), ("fnct_cd", F.coalesce("fnct_cd", "next_fnct_cd"))]
    overlay = F.map_from_entries(F.filter(F.array(*[F.struct(F.lit(k).alias("k"), v.alias("v")) for k, v in entries]),
                                          lambda e: e["v"].isNotNull()))
    bag = bag_merge(F.coalesce(F.col("attr"), F.create_map().cast("map<string,string>")), overlay)
    return j.select(
        "pckt_id", F.col("ref_nmbr").alias("pckt_nmbr"), "lot_id", "parent_pckt_id", "gm_class",
        F.coalesce("pln_id", F.lit(0)).cast("bigint").alias("pln_id"),
        F.coalesce("pln_sqnc_nmbr", F.lit(0)).alias("pln_sqnc_nmbr"), "cstm_nmbr",
        F.coalesce("rgh_cnt", F.lit(0)).alias("rgh_cnt"), F.coalesce("rgh_wt", F.lit(0)).cast("decimal(12,3)")
        .alias("rgh_wt"), F.coalesce("prfn_nm", F.lit("")).alias("prfn_nm"), F.coalesce("block", F.lit(""))
        .alias("block"), bag.alias("attr"))


FIRST_CHECK_TYPES = ("AS", "MCK")


def first_check_plans(packets: DataFrame, issues: DataFrame, plans: DataFrame, finals: DataFrame,
                      employees: DataFrame, as_of, from_days: int, to_days: int) -> DataFrame:
    """Active rough packets whose first first-check issue came back 'OK' within ``[as_of - from_days, as_of - to_days]``.

    The first issue is the lowest serial among ``AS``/``MCK`` issues
    returned 'OK', found before the date filter.  Each is joined to its
    final plan's rows, its parent and the parent's reference number, and to
    the issue one serial lower with that issue's employee (a self-join on
    ``trns_srno - 1``, so a gap in serials finds nothing).  Only a packet
    that is its own parent keeps its rough carats; the stage is 'MKB'.
    """
    ok = issues.filter(F.col("issue_type").isin(*FIRST_CHECK_TYPES) & (F.col("rtn_status") == "OK"))
    first = ok.groupBy("pckt_id").agg(F.min("trns_srno").alias("trns_srno"))
    first = first.join(ok.select("pckt_id", "trns_srno", "returned_ts"), ["pckt_id", "trns_srno"]) \
        .groupBy("pckt_id", "trns_srno").agg(F.min("returned_ts").alias("returned_ts"))
    today = F.lit(as_of).cast("timestamp_ntz").cast("date")
    first = first.filter(F.to_date("returned_ts").between(F.date_sub(today, int(from_days)),
                                                          F.date_sub(today, int(to_days))))
    prev = issues.select("pckt_id", (F.col("trns_srno") + 1).alias("trns_srno"), F.col("emp_idn").alias("prev_emp_idn"),
                         F.col("trns_srno").alias("prev_srno"))
    emp = employees.select(F.col("emp_idn").alias("prev_emp_idn"), F.col("emp_nm").alias("prev_emp_nm"))
    fam = parent_packet(packets).filter("actv_flg = 'Y'").select("pckt_id", "ref_nmbr", "parent_pckt_id")
    parents = packets.select(F.col("pckt_id").alias("parent_pckt_id"), F.col("ref_nmbr").alias("parent_ref_nmbr"))
    chosen = latest_final_plan(finals).select("pckt_id", "pln_id")
    rows = plans.select("pckt_id", "pln_id", "pln_sqnc_nmbr", "rgh_wt").join(chosen, ["pckt_id", "pln_id"], "left_semi")
    j = (first.join(rows, "pckt_id").join(fam, "pckt_id").join(parents, "parent_pckt_id")
         .join(prev, ["pckt_id", "trns_srno"]).join(emp, "prev_emp_idn"))
    own = F.coalesce(F.col("parent_pckt_id") == F.col("pckt_id"), F.lit(False))
    return j.select("pckt_id", "ref_nmbr", "parent_pckt_id", "parent_ref_nmbr", "pln_id", "pln_sqnc_nmbr",
                    "trns_srno", "returned_ts", "prev_srno", "prev_emp_idn", "prev_emp_nm",
                    F.when(own, F.col("rgh_wt")).otherwise(F.lit(0)).cast("decimal(12,3)").alias("rgh_wt"),
                    F.lit("MKB").alias("stage"))
