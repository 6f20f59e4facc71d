"""Exchange rates: the quote guard, the versioned rate history, invoice rates and revalued sales.

The guard compares each quote with the last *accepted* rate of its tenant
and currency, so a quote's outcome depends on every earlier outcome of its
group, which rules out ``lag`` or any window formula.  It is still computed in
parallel.  Quotes are cut into ranges of time (slices).  One pass states for every slice
which rate it would end with for each rate it could begin with.  This
table is short, because two different starts end alike once they accept the same quote.
Chaining the tables gives each slice its true first rate, and a second pass judges all slices side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gemline.functions.decimals import trunc_to
from gemline.operators.common import last_within, time_slices
from gemline.runtime import cut_lineage

RATE = DecimalType(10, 4)
RATE_UNITS = 10_000
GUARD_LIMIT_UNITS = 15_000  # 1.50 in rate units: |diff| floored to 2 decimals must stay below it
#: Stands for "no rate accepted yet"; an accepted rate is never zero.
NO_RATE = 0
_FAR = 1 << 50  # beyond any rate

_GROUP = ["_part", "co_idn", "currency"]
SLICE_SCHEMA = "_part int, co_idn int, currency string, lo bigint, hi bigint, rate_u bigint, poll_id bigint"
ENTRY_SCHEMA = "_part int, co_idn int, currency string, first_u bigint, first_poll bigint"
OUTCOME_SCHEMA = ("poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate_u bigint, "
                  "reference_u bigint, outcome string, prev_accepted bigint")


def accepts(rate_u: int, reference_u: int) -> bool:
    """Whether two rates, in rate units, are close enough."""
    return abs(rate_u - reference_u) // 100 * 100 < GUARD_LIMIT_UNITS


class SliceEnds:
    """The last accepted quote of a slice for every rate that the slice can begin with."""

    def __init__(self) -> None:
        self.untouched = [(-_FAR, NO_RATE - 1), (NO_RATE + 1, _FAR)]  # first rates that no quote was close to
        self.unset = True  # without a first rate, none was accepted so far
        self.ends: list[tuple[int, int, list[tuple[int, int]]]] = []  # rate, poll_id, first rates leading to it

    def add(self, rate_u: int, poll_id: int) -> None:
        if rate_u == 0:
            return
        joined = [r for end in self.ends if accepts(rate_u, end[0]) for r in end[2]]
        if self.unset and rate_u > 0:
            joined.append((NO_RATE, NO_RATE))
            self.unset = False
        low, high = rate_u - GUARD_LIMIT_UNITS + 1, rate_u + GUARD_LIMIT_UNITS - 1
        if any(a <= high and low <= b for a, b in self.untouched):
            joined += [(max(a, low), min(b, high)) for a, b in self.untouched if a <= high and low <= b]
            self.untouched = [r for a, b in self.untouched for r in ((a, min(b, low - 1)), (max(a, high + 1), b))
                              if r[0] <= r[1]]
        if joined:
            self.ends = [end for end in self.ends if not accepts(rate_u, end[0])]
            self.ends.append((rate_u, poll_id, _merged(joined)))

    def rows(self) -> list[tuple[int, int, int, int]]:
        """``lo``, ``hi``, ``rate_u`` and ``poll_id``; first rates in no row stay as they are."""
        return [(lo, hi, rate, poll) for rate, poll, firsts in self.ends for lo, hi in firsts] or [(_FAR, _FAR, 0, 0)]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(ranges):
        if out and lo <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _slice_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``SliceEnds`` of each slice; rows come sorted by slice, tenant, currency and time."""
    columns = [*_GROUP, "lo", "hi", "rate_u", "poll_id"]
    group, ends = None, SliceEnds()
    for pdf in batches:
        done = []
        for *at, rate_u, poll_id in zip(*[pdf[c] for c in (*_GROUP, "rate_u", "poll_id")]):
            if at != group:
                done += [(*group, *row) for row in ends.rows()] if group else []
                group, ends = at, SliceEnds()
            ends.add(0 if pd.isna(rate_u) else int(rate_u), int(poll_id))
        yield pd.DataFrame(done, columns=columns)
    if group:
        yield pd.DataFrame([(*group, *row) for row in ends.rows()], columns=columns)


def _chain(slices: pd.DataFrame) -> pd.DataFrame:
    """The first rate of every slice of one tenant and currency; a few rows a slice come in."""
    rate, poll, rows = int(slices["seed_u"].iloc[0]), -1, []
    for part, ends in slices.groupby("_part", sort=True):
        rows.append((part, ends["co_idn"].iloc[0], ends["currency"].iloc[0], rate, poll))
        hit = ends[(ends["lo"] <= rate) & (rate <= ends["hi"])]
        if len(hit):
            rate, poll = int(hit["rate_u"].iloc[0]), int(hit["poll_id"].iloc[0])
    return pd.DataFrame(rows, columns=[*_GROUP, "first_u", "first_poll"])


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Outcomes of quotes sorted by slice, tenant, currency and time; the state is one accepted quote."""
    group, last, last_poll = None, NO_RATE, -1
    for pdf in batches:
        rows = []
        for *at, poll_id, ts, rate_u, first_u, first_poll in zip(
                *[pdf[c] for c in (*_GROUP, "poll_id", "ts", "rate_u", "first_u", "first_poll")]):
            if at != group:
                group, last, last_poll = at, int(first_u), int(first_poll)
            r = None if pd.isna(rate_u) else int(rate_u)
            reference = closes = None
            if last == NO_RATE:
                outcome = "accepted" if r is not None and r > 0 else "no_current"
            elif not r:
                outcome = "missing"
            else:
                outcome, reference = "accepted" if accepts(r, last) else "rejected", last
            if outcome == "accepted":
                closes, last, last_poll = None if last_poll < 0 else last_poll, r, int(poll_id)
            rows.append((poll_id, at[1], at[2], ts, r, reference, outcome, closes))
        out = pd.DataFrame(rows, columns=["poll_id", "co_idn", "currency", "ts", "rate_u", "reference_u", "outcome",
                                          "prev_accepted"])
        yield out.astype({"rate_u": "Int64", "reference_u": "Int64", "prev_accepted": "Int64"})


def _rate(col: str) -> F.Column:
    return (F.col(col).cast(DecimalType(20, 0)) / F.lit(RATE_UNITS)).cast(RATE)


def _units(col: str) -> F.Column:
    return (F.col(col) * F.lit(RATE_UNITS)).cast("bigint")


def _outcomes(quotes: DataFrame, seed: DataFrame | None) -> DataFrame:
    q = quotes.select("poll_id", "co_idn", "currency", "ts", _units("rate").alias("rate_u"))
    order = ["co_idn", "currency", "ts", "poll_id"]
    slices = time_slices(q, order)

    def by_slice(df: DataFrame) -> DataFrame:
        return df.repartition(*_GROUP).sortWithinPartitions("_part", *order)

    ends = by_slice(slices).mapInPandas(_slice_ends, SLICE_SCHEMA)
    if seed is None:
        ends = ends.withColumn("seed_u", F.lit(NO_RATE).cast("bigint"))
    else:
        s = seed.select("co_idn", "currency", _units("rate").alias("seed_u"))
        ends = ends.join(s, ["co_idn", "currency"], "left").fillna({"seed_u": NO_RATE})
    first = ends.groupBy("co_idn", "currency").applyInPandas(_chain, ENTRY_SCHEMA)
    return by_slice(slices.join(first, _GROUP)).mapInPandas(_judge, OUTCOME_SCHEMA)


def fx_guard(quotes: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Outcome of every quote: accepted, rejected, missing or no_current.

    Per ``(co_idn, currency)`` in ``(ts, poll_id)`` order.  ``seed(co_idn,
    currency, rate)`` gives each group's current rate before the first
    quote (the open row of an existing history); without it the first
    positive quote is accepted.  A rejected quote never becomes the reference.
    """
    return _outcomes(quotes, seed).select("poll_id", "co_idn", "currency", "ts", _rate("rate_u").alias("rate"),
                                          _rate("reference_u").alias("reference"), "outcome")


def rate_versions(outcomes: DataFrame) -> DataFrame:
    """Versions of the accepted rates: each valid until the next accepted quote of its group.

    Every accepted quote names the one it closes (``prev_accepted``), so the end of a
    version is an equi-join on ``poll_id``, not a window over one group.
    The open row (``valid_to`` null) has ``stt = 1``; closed rows ``stt = 0``.
    """
    acc = outcomes.filter(F.col("outcome") == "accepted")
    closers = acc.filter(F.col("prev_accepted").isNotNull()).select(
        F.col("prev_accepted").alias("poll_id"), F.col("ts").alias("valid_to"))
    return acc.join(closers, "poll_id", "left").select(
        "co_idn", "currency", "poll_id", "rate", F.col("ts").alias("valid_from"), "valid_to",
        F.when(F.col("valid_to").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("stt"))


def fx_history(quotes: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Versioned rate history: one row per accepted quote; an unchanged rate still adds a row."""
    judged = cut_lineage(_outcomes(quotes, seed), quotes.sparkSession)
    return rate_versions(judged.withColumn("rate", _rate("rate_u")))


def sales_in_currencies(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly sales of each tenant in each of its currencies, at the rate in force when they were sold.

    ``sales(co_idn, trns_ts, lines, valued, dollars)`` sums up the lines of each moment; ``valued`` counts
    those with a dollar value.  ``unrated`` lines have none, or were sold before the first rate.  The rate in
    force is carried forward along time, so no line meets more than one rate a currency.
    """
    rates = history.select("co_idn", "currency", F.col("valid_from").alias("at"), "poll_id", "rate")
    own = rates.select("co_idn", "currency").distinct()
    sold = sales.join(own, "co_idn").withColumnRenamed("trns_ts", "at")
    # at equal times rates come first: a rate is in force from its own moment on
    events = rates.withColumn("sale", F.lit(False)).unionByName(
        sold.withColumn("sale", F.lit(True)), allowMissingColumns=True)
    rated = last_within(events, ["co_idn", "currency"], ["at", "sale", "poll_id"], F.col("rate"), "in_force",
                        itself=True).where("sale")
    known = F.col("in_force").isNotNull()
    value = F.col("dollars").cast(DecimalType(24, 5)) * F.col("in_force")
    return rated.groupBy("co_idn", F.trunc("at", "month").alias("month"), "currency").agg(
        F.sum("lines").alias("lines"),
        (F.sum("lines") - F.sum(F.when(known, F.col("valued")).otherwise(0))).alias("unrated"),
        trunc_to(F.coalesce(F.sum(value), F.lit(0)).cast(DecimalType(38, 9)), 2).cast(DecimalType(38, 2)).alias("vlu"))


def close_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Type-2 update: close every open row of ``history`` at the first new row of its group and append."""
    first_new = new_rows.groupBy("co_idn", "currency").agg(F.min("valid_from").alias("_close_at"))
    h = history.join(first_new, ["co_idn", "currency"], "left")
    closing = (F.col("stt") == 1) & F.col("_close_at").isNotNull()
    h = (h.withColumn("valid_to", F.when(closing, F.col("_close_at")).otherwise(F.col("valid_to")))
         .withColumn("stt", F.when(closing, F.lit(0)).otherwise(F.col("stt"))).drop("_close_at"))
    return h.unionByName(new_rows)


def current_fx_rate(history: DataFrame, co, currency: str) -> DataFrame:
    """The active, open-ended rate of one currency for one tenant."""
    return history.filter((F.col("co_idn") == F.lit(co)) & (F.col("currency") == F.lit(currency))
                          & (F.col("stt") == 1) & F.col("valid_to").isNull())


def invoice_dual_currency(items: DataFrame, start=None, end=None) -> DataFrame:
    """Invoice item rates in dollars (``fe``) and rupees (``rs``) for invoice dates in ``[start, end]``.

    Currency ``RS``: ``fe = trunc2(rate / bank_rate)``, ``rs = rate``; any
    other or null: ``fe = rate``, ``rs = trunc2(rate * bank_rate)``.
    """
    i = items
    if start is not None:
        i = i.filter(F.col("inv_date") >= F.lit(start).cast("date"))
    if end is not None:
        i = i.filter(F.col("inv_date") <= F.lit(end).cast("date"))
    rs = F.coalesce(F.col("currency_prefix") == "RS", F.lit(False))
    return i.select("inv_date", "inv_no", "mstk_idn", "currency_prefix", "rate", "bank_rate",
                    F.when(rs, trunc_to(F.try_divide(F.col("rate"), F.col("bank_rate")), 2))
                    .otherwise(F.col("rate")).cast(DecimalType(14, 2)).alias("fe"),
                    F.when(rs, F.col("rate")).otherwise(trunc_to(F.col("rate") * F.col("bank_rate"), 2))
                    .cast(DecimalType(14, 2)).alias("rs"))


def apply_invoice_rates(stock: DataFrame, rates: DataFrame, as_of, user: str = "SYNC", latest: bool = False
                        ) -> DataFrame:
    """Write each stone's invoice date, number and two-currency rates into its bag, as ``user``.

    ``rates`` is the output of ``invoice_dual_currency``; a stone with
    several invoice items takes the earliest date, then the lowest invoice
    number (``latest`` takes the newest).  The choice is an aggregate with a
    map-side step, so a stone sold many times never gathers in one task.
    Stones match on ``pkt_code = mstk_idn``, for every tenant.
    """
    from gemline.operators.attributes import attr_patch

    order = F.struct("inv_date", "inv_no")
    pick = F.max_by if latest else F.min_by
    per_stone = rates.groupBy(F.col("mstk_idn").cast("string").alias("pkt_code")).agg(
        pick(F.struct("inv_date", "inv_no", "rs", "fe"), order).alias("r"))
    patch = per_stone.select("pkt_code", F.create_map(
        F.lit("acc_inv_date"), F.date_format("r.inv_date", "yyyyMMdd"), F.lit("acc_inv_no"), F.col("r.inv_no"),
        F.lit("acc_per_rs"), F.col("r.rs").cast("string"), F.lit("acc_per_fe"), F.col("r.fe").cast("string"))
        .alias("patch"))
    keyed = stock.select("stock_idn", "pkt_code").join(patch, "pkt_code")
    return attr_patch(stock, keyed.select("stock_idn", "patch"), as_of, user)


def rates_from_pages(pages: DataFrame, start_marker: str, end_marker: str) -> DataFrame:
    """A rate per poll from saved rate pages: the text after the first ``start_marker`` and before
    ``end_marker``, cut to 2 decimals; the page of lowest ``priority`` with a usable (positive) number wins.

    ``pages(poll_id, co_idn, currency, priority, page)``; polls whose pages
    give no usable number come out with a null rate.
    """
    at = F.instr(F.col("page"), start_marker)
    after = F.substr("page", at + F.lit(len(start_marker)))
    text = F.trim(F.substring_index(after, end_marker, 1))
    found = F.when(at > 0, text)
    num = F.regexp_extract(found, r"^-?[0-9]+(\.[0-9]+)?", 0)
    value = trunc_to(F.nullif(num, F.lit("")).try_cast(DecimalType(20, 6)), 2).cast(DecimalType(10, 2))
    usable = pages.select("poll_id", "co_idn", "currency", "priority", value.alias("rate"))
    best = usable.filter(F.col("rate") > 0).groupBy("poll_id").agg(F.min_by("rate", "priority").alias("rate"),
                                                                  F.min("priority").alias("page_used"))
    polls = pages.select("poll_id", "co_idn", "currency").dropDuplicates(["poll_id"])
    return polls.join(best, "poll_id", "left")
