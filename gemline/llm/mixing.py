"""Mixing sources to target weights by balanced (cube-method) sampling.

Every source has a target number of words.  A document is taken as often as
the target holds the source: a whole number of times, plus once more with the fraction that
remains as its chance.  The cube method settles these fractions.  It moves three
undecided documents at a time along the direction that keeps both the expected
words and the expected number of documents, until one of them is in or out.

Each source is cut into slices that are settled side by side, in constant
memory.  A few documents of each slice stay undecided.  They form new slices, until one is left for each source.
The last ones of a source are a small landing problem: all their choices are tried
and the one nearest the expected words is taken.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.rows import WORD, packed, row_key, stored
from gemline.operators.common import sequence_within

SLICE_ROWS = 20_000
#: So many documents of a slice, and two more at most, are left for the landing.
LANDING = 10
_UNITS = "doc_id long, key long, size long, source string, source_size long, target double, whole long, " \
         "slice int, luck double, chance double"


def word_count() -> F.Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_times: float = 3) -> DataFrame:
    """``source``, ``docs``, ``source_size`` and ``target`` from a table of documents with ``source`` and ``size``.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size by weight.  A
    target stops at ``max_times`` the source's size; the excess goes to the others by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    ordered = sequence_within(sources.withColumn("last", F.col("source").isNull()), [], ["last", "source"])
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("seq") - 1) % len(weights) + 1).cast("int"))
    own = stored(ordered.select("source", "docs", "source_size", turn.alias("weight")), "mixing")
    cap = max_times * F.col("source_size")
    share = float("-inf")  # words for each unit of weight
    while True:
        full = F.lit(share) * F.col("weight") >= cap
        capped, weight, total = own.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
                                        F.sum("source_size")).first()
        now = ((total or 0) - (capped or 0)) / weight if weight else share
        if now <= share:
            break
        share = now
    return own.select("source", "docs", "source_size",
                      F.least(F.lit(max(share, 0.0)) * F.col("weight"), cap).cast("double").alias("target"))


class _Flight:
    """Settles chances one document at a time; the last few documents are left for the landing."""

    def __init__(self) -> None:
        self.open: list[list] = []  # [chance, size, luck, row], two at most between steps
        self.last: deque[list] = deque()

    def add(self, unit: list) -> list[tuple]:
        """The rows settled by adding ``unit``, each with 0.0 or 1.0."""
        self.last.append(unit)
        if len(self.last) <= LANDING:
            return []
        settled, luck = [], unit[2]
        self.open.append(self.last.popleft())
        while len(self.open) == 3:
            (p, a, *_), (q, b, *_), (r, c, *_) = self.open
            # keeps the sum of chances and of chance times size
            way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
            up = min(((1 - x) if w > 0 else x) / abs(w) for x, w in zip((p, q, r), way) if w)
            down = min((x if w > 0 else (1 - x)) / abs(w) for x, w in zip((p, q, r), way) if w)
            step = up if luck * (up + down) < down else -down
            for u, w in zip(self.open, way):
                u[0] += step * w
            sure = [u for u in self.open if not 1e-9 < u[0] < 1 - 1e-9]
            sure = sure or [min(self.open, key=lambda u: min(u[0], 1 - u[0]))]  # rounding kept it just open
            settled += [(u[3], float(round(u[0]))) for u in sure]
            self.open = [u for u in self.open if not any(u is s for s in sure)]
        return settled

    def rest(self, land: bool) -> list[tuple]:
        """The undecided rows with their chances, or settled as comes nearest the expected words and documents."""
        units = [*self.open, *self.last]
        self.open, self.last = [], deque()
        if not land or not units:
            return [(u[3], u[0]) for u in units]
        chance, size = (np.array([u[i] for u in units], float) for i in (0, 1))
        takes = (np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1) - chance
        best = takes[np.argmin(np.abs(takes @ size) + np.abs(takes.sum(axis=1)))] + chance
        return [(u[3], float(round(t))) for u, t in zip(units, best)]


def _settle(units: DataFrame, keys: list[str], land: bool) -> DataFrame:
    """``units`` with every ``chance`` of a group settled but the last few; with ``land`` those too."""
    columns = units.columns
    where = [columns.index(k) for k in keys]
    size, luck, chance = (columns.index(c) for c in ("size", "luck", "chance"))

    def fly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flight, group = _Flight(), None
        for batch in batches:
            done = []
            for row in zip(*[batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in columns]):
                at = [row[i] for i in where]
                if at != group:
                    done += flight.rest(land)
                    group = at
                if row[chance] in (0.0, 1.0):
                    done.append((row, row[chance]))
                else:
                    done += flight.add([row[chance], row[size], row[luck], row])
            yield pd.DataFrame([(*r[:chance], p, *r[chance + 1:]) for r, p in done], columns=columns)
        yield pd.DataFrame([(*r[:chance], p, *r[chance + 1:]) for r, p in flight.rest(land)], columns=columns)

    return units.repartition(*keys).sortWithinPartitions(*keys, "luck", "key").mapInPandas(fly, _UNITS)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_times: float = 3, seed: int = 7,
        slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``times`` taken.

    No document is taken more than ``max_times`` times (rounded up).  Null and empty texts have size 0.  The
    choice depends on the rows and ``seed`` alone, so reruns agree.  Repeated rows are drawn one by one.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key(docs.columns).alias("key"),
                               F.col("source").cast("string").alias("source"), word_count().alias("size")), "mixing")
    targets = source_targets(sizes, weights, max_times).withColumnRenamed("source", "_source")
    often = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_times)))) \
        .otherwise(0.0)

    def luck(turn: int) -> F.Column:
        return (F.shiftrightunsigned(F.xxhash64(F.col("key"), F.lit(seed), F.lit(turn)), 11) / F.lit(float(1 << 53))).alias("luck")

    units = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("often", often).withColumn("whole", F.floor("often"))
             .select("doc_id", "key", "size", "source", "source_size", "target", "whole",
                     F.pmod("key", F.ceil(F.col("docs") / slice_rows)).cast("int").alias("slice"), luck(0),
                     (F.col("often") - F.col("whole")).cast("double").alias("chance")))
    whole, joined = F.col("chance").isin(0.0, 1.0), max(2, slice_rows // (LANDING + 2))
    slices = -(-(targets.agg(F.max("docs")).first()[0] or 0) // slice_rows)
    flown = stored(_settle(units, ["source", "slice"], land=False), "mixing")
    settled, turn = flown.where(whole), 1
    while slices > joined:
        slices = -(-slices // joined)
        again = flown.where(~whole).withColumns({"slice": F.pmod("slice", F.lit(slices)), "luck": luck(turn)})
        flown = stored(_settle(again, ["source", "slice"], land=False), "mixing")
        settled, turn = settled.union(flown.where(whole)), turn + 1
    settled = settled.union(_settle(flown.where(~whole).withColumn("luck", luck(turn)), ["source"], land=True))
    return settled.select("doc_id", "key", "source", "size", "source_size", "target",
                          (F.col("whole") + F.col("chance")).cast("long").alias("times"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_times: float = 3) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    one = ["key", "id"]  # the id tells rows apart whose hashes are equal by chance
    times = (mix(docs, weights, max_times).groupBy("key", F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"))
             .agg(F.sum("times").alias("times")).where("times > 0"))
    # rows equal in every column are drawn together, so one of them stands for all
    own = packed(docs, row_key(docs.columns).alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"))
    return (own.join(times, one).dropDuplicates(one)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("n")).select("row.*"))
