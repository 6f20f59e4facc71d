"""Order approval: requested packets checked against stock, quoted, invoiced or returned.

A request ``(req_id, co_idn, nme_idn, req_status, pkt_ids)`` names stones by
stock number (``vnm``) or alias (``tfl3``).  Matching explodes both keys of
each stone and equi-joins them to the exploded request ids, so a request
never scans the stock in a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.functions.bags import bag_value
from gemline.functions.decimals import trunc_to
from gemline.operators.common import sequence_within, set_where

AVAILABLE_STATUSES = ("MKAV", "BRAV", "LB_PRI", "MKIS", "MKWH", "MKEI")
PARCEL_TYPES = ("MIX", "SMX")
INVOICE_STATUSES = ("IS", "CF")
NO_TERMS = "no default terms"


def requested_ids(requests: DataFrame) -> DataFrame:
    """One row per requested id, repeats kept: ``(req_id, co_idn, pos, pkt_id)``."""
    return requests.select("req_id", "co_idn", F.posexplode("pkt_ids").alias("pos", "pkt_id"))


def available_packets(stock: DataFrame, requests: DataFrame, statuses=AVAILABLE_STATUSES) -> DataFrame:
    """One row per request and available stone whose number or alias was requested."""
    keys = stock.filter((F.col("stt") == 1) & F.col("status").isin(*statuses)).select(
        "stock_idn", "co_idn", F.explode(F.array_distinct(F.array(bag_value("attr", "vnm"), bag_value("attr", "tfl3"))))
        .alias("pkt_id")).filter(F.col("pkt_id").isNotNull())
    matched = requested_ids(requests).join(keys, ["co_idn", "pkt_id"])
    return matched.select("req_id", "co_idn", "stock_idn").distinct()


def matched_ids(stock: DataFrame, requests: DataFrame, statuses=AVAILABLE_STATUSES) -> DataFrame:
    """``(req_id, pkt_id)`` of the requested ids that hit an available stone."""
    keys = stock.filter((F.col("stt") == 1) & F.col("status").isin(*statuses)).select(
        "co_idn", F.explode(F.array(bag_value("attr", "vnm"), bag_value("attr", "tfl3"))).alias("pkt_id"))
    return requested_ids(requests).join(keys.filter(F.col("pkt_id").isNotNull()).distinct(),
                                        ["co_idn", "pkt_id"], "left_semi").select("req_id", "pkt_id").distinct()


def invalid_packets(stock: DataFrame, requests: DataFrame, statuses=AVAILABLE_STATUSES) -> DataFrame:
    """Requested ids matching no available stone by number or alias; repeats stay."""
    return requested_ids(requests).join(matched_ids(stock, requests, statuses), ["req_id", "pkt_id"], "left_anti") \
        .select("req_id", "pos", "pkt_id")


def default_terms(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Each request's customer default terms (the lowest default id), or a refusal reason."""
    dflt = terms.filter(F.col("dflt_yn") == "Y").groupBy("nme_idn").agg(F.min("buyer_terms_idn").alias("terms_idn"))
    j = requests.select("req_id", "nme_idn").join(dflt, "nme_idn", "left")
    return j.select("req_id", "nme_idn", "terms_idn",
                    F.when(F.col("terms_idn").isNull(), F.lit(NO_TERMS)).alias("reason"))


def _discount(rate, rap):
    return F.when(rap == 1, F.lit(None)).otherwise(trunc_to(F.try_divide(rate, rap) * 100 - 100, 2))


def quote_lines(available: DataFrame, offers: DataFrame) -> DataFrame:
    """Offer per available stone: parcels offer what is not issued, single stones all; rate ``upr`` else
    ``cmp``; discount against the list rate, null when the list rate is 1."""
    j = available.join(offers, "stock_idn")
    parcel = F.col("stock_type").isin(*PARCEL_TYPES)
    rate = F.coalesce("upr", "cmp")
    return j.select(
        "req_id", "stock_idn",
        F.when(parcel, F.col("qty") - F.coalesce("qty_iss", F.lit(0))).otherwise(F.col("qty")).alias("qty"),
        F.when(parcel, F.col("crtwt") - F.coalesce("crtwt_iss", F.lit(0))).otherwise(F.col("crtwt"))
        .cast("decimal(12,3)").alias("crtwt"),
        rate.alias("rate"), "rap_rte", _discount(rate, F.col("rap_rte")).cast("decimal(14,2)").alias("dis"))


def create_invoices(requests: DataFrame, quotes: DataFrame, terms: DataFrame, last_inv_id: DataFrame,
                    as_of) -> tuple[DataFrame, DataFrame]:
    """Headers and lines for issue or confirm requests with any quoted stone.

    Invoice ids continue after ``last_inv_id`` (one row, ``inv_id``) in
    request order; numbering uses ``sequence_within``, not a one-task window.
    Headers take the default terms, type 'WH', currency USD at rate 1.
    """
    todo = requests.filter(F.col("req_status").isin(*INVOICE_STATUSES)).join(
        quotes.select("req_id").distinct(), "req_id", "left_semi")
    numbered = sequence_within(todo.select("req_id", "co_idn", "req_status"), [], ["req_id"], "seq")
    # a global aggregate: exactly one row, so broadcasting it is bounded
    base = last_inv_id.agg(F.coalesce(F.max("inv_id"), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    heads = numbered.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one").select(
        (F.col("_base") + F.col("seq")).cast("bigint").alias("inv_id"), "req_id", "co_idn", "req_status")
    heads = heads.join(terms.select("req_id", "terms_idn"), "req_id", "left").select(
        "inv_id", "req_id", "co_idn", "req_status", "terms_idn", F.lit("WH").alias("inv_type"),
        F.lit("USD").alias("currency"), F.lit(1).cast("decimal(10,4)").alias("exh_rte"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_ts"))
    lines = quotes.join(heads.select("req_id", "inv_id", "req_status"), "req_id").select(
        "inv_id", "stock_idn", F.col("req_status").alias("status"), "qty", "crtwt", F.col("rate").alias("quot"),
        _discount(F.col("rate"), F.col("rap_rte")).cast("decimal(14,2)").alias("dis"))
    return heads, lines


def latest_invoice(stock: DataFrame, lines: DataFrame, headers: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest invoice per request, stock id and memo among the customer's issued or confirmed lines.

    Stones are matched on stock number only; lines without a memo are skipped.
    """
    wanted = requested_ids(requests).join(requests.select("req_id", "nme_idn"), "req_id")
    stones = stock.select("stock_idn", "co_idn", bag_value("attr", "vnm").alias("pkt_id"))
    hits = wanted.join(stones, ["co_idn", "pkt_id"])
    # a stone sold to one customer many times is one row for each memo before it meets the requests
    own = lines.filter(F.col("status").isin(*INVOICE_STATUSES) & F.col("memo_id").isNotNull()) \
        .join(headers.select("inv_id", "nme_idn"), "inv_id") \
        .groupBy("stock_idn", "nme_idn", "memo_id").agg(F.max("inv_id").alias("inv_id"))
    return hits.join(own, ["stock_idn", "nme_idn"]).groupBy("req_id", "pkt_id", "stock_idn", "memo_id") \
        .agg(F.max("inv_id").alias("inv_id"))


def packets_to_return(requests: DataFrame, stock: DataFrame, lines: DataFrame, headers: DataFrame,
                      memos: DataFrame) -> DataFrame:
    """What a return does to each requested packet: its latest invoice and memo, and which of them get marked.

    A packet on several memos returns the one with the highest invoice id.  Each step needs the one before to have
    matched.
    """
    rt = requests.filter(F.col("req_status") == "RT")
    newest = F.max(F.struct("inv_id", "memo_id", "stock_idn")).alias("_latest")
    inv = latest_invoice(stock, lines, headers, rt).groupBy("req_id", "pkt_id").agg(newest) \
        .select("req_id", "pkt_id", "_latest.*")
    memo_hit = inv.join(memos.filter(F.col("status").isin(*INVOICE_STATUSES)).select("memo_id", "stock_idn"),
                        ["memo_id", "stock_idn"], "left_semi").select("req_id", "pkt_id", F.lit(True).alias("_on_memo"))
    return requested_ids(rt).join(inv, ["req_id", "pkt_id"], "left").join(memo_hit, ["req_id", "pkt_id"], "left").select(
        "req_id", "pkt_id", "stock_idn", "inv_id", "memo_id", F.col("inv_id").isNotNull().alias("invoice_marked"),
        F.coalesce("_on_memo", F.lit(False)).alias("memo_marked"))


def return_lines(lines: DataFrame, returned: DataFrame) -> DataFrame:
    return set_where(lines, returned.where("invoice_marked"), ["inv_id", "stock_idn"], "status", "RT")


def return_memos(memos: DataFrame, returned: DataFrame) -> DataFrame:
    return set_where(memos, returned.where("memo_marked"), ["memo_id", "stock_idn"], "status", "RT")


def release_stock(stock: DataFrame, returned: DataFrame) -> DataFrame:
    return set_where(stock, returned.where("memo_marked"), ["stock_idn"], "status", "MKAV")


def return_packets(requests: DataFrame, stock: DataFrame, lines: DataFrame, headers: DataFrame,
                   memos: DataFrame) -> dict[str, DataFrame]:
    """Returns: the latest invoice line becomes 'RT', then its memo line, then the stone 'MKAV'.

    Gives the next versions of ``lines``, ``memos`` and ``stock`` and one outcome per
    requested packet.
    """
    done = packets_to_return(requests, stock, lines, headers, memos)
    return {"lines": return_lines(lines, done), "memos": return_memos(memos, done), "stock": release_stock(stock, done),
            "outcome": done.drop("memo_id").withColumn("stock_available", F.col("memo_marked"))}


def approve_packets(requests: DataFrame, stock: DataFrame, offers: DataFrame, terms: DataFrame,
                    last_inv_id: DataFrame, as_of) -> dict[str, DataFrame]:
    """The approval job: terms, availability, invalid ids, quotes and invoices, with one outcome per request.

    Requests feed five steps; they are written once to the shared checkpoint
    folder so their source is read once.
    """
    from gemline.runtime import cut_lineage

    requests = cut_lineage(requests, requests.sparkSession)
    dflt = default_terms(requests, terms)
    ok = requests.join(dflt.filter(F.col("reason").isNull()).select("req_id"), "req_id", "left_semi")
    avail = available_packets(stock, ok)
    quotes = quote_lines(avail, offers)
    heads, lines = create_invoices(ok, quotes, dflt, last_inv_id, as_of)
    n_avail = avail.groupBy("req_id").agg(F.count(F.lit(1)).alias("available"))
    n_bad = invalid_packets(stock, requests).groupBy("req_id").agg(F.count(F.lit(1)).alias("invalid"))
    outcome = (requests.select("req_id", "req_status").join(dflt.select("req_id", "reason"), "req_id", "left")
               .join(n_avail, "req_id", "left").join(n_bad, "req_id", "left")
               .join(heads.select("req_id", "inv_id"), "req_id", "left")
               .select("req_id", "req_status", "reason", F.coalesce("available", F.lit(0)).alias("available"),
                       F.coalesce("invalid", F.lit(0)).alias("invalid"), "inv_id"))
    return {"headers": heads, "lines": lines, "outcome": outcome}


def approval_memos(headers: DataFrame, lines: DataFrame, terms: DataFrame, stock: DataFrame) -> DataFrame:
    """The consignment memos of an approval: one row per accepted request and available stone.

    A transaction with confirmed or issued lines requests their stones; without known terms it is refused.  A
    single stone goes to the lowest accepted request only, other stock to every request.  One aggregate does
    both, so a stone that very many requests want is reduced before the shuffle.
    """
    wanted = lines.where(F.col("status").isin(*INVOICE_STATUSES)).select("transaction_sales_idn", "stock_idn")
    accepted = (headers.select("transaction_sales_idn", "buyer_terms_idn")
                .join(terms.select("buyer_terms_idn", "nme_idn"), "buyer_terms_idn"))
    free = stock.where((F.col("stt") == 1) & F.col("status").isin(*AVAILABLE_STATUSES)).select("stock_idn", "stock_type")
    request = F.col("transaction_sales_idn")
    shared = F.when(F.coalesce(F.col("stock_type") != "NR", F.lit(True)), request)
    first = F.min(F.struct(request, "nme_idn")).alias("first")
    return (wanted.distinct().join(accepted, "transaction_sales_idn").join(free, "stock_idn")
            .groupBy("stock_idn", shared.alias("shared")).agg(first)
            .select("first.transaction_sales_idn", "stock_idn", "first.nme_idn"))
