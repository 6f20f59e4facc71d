"""Toxic passages by maximum-scoring segment search over token log-odds.

Learning counts the toxic and the clean labelled documents that hold each word,
and sums them up for each four-letter stem.  Dirichlet priors smooth the counts: a stem starts from the
overall class shares, and a word starts from its stem.  So a rare or unseen form of a
known family still counts.  A word that no significant stem or word covers gets the
small negative log-odds of ordinary text.

Scanning a document is linear: Ruzzo and Tompa's method finds every maximal
segment of positive total.  Extreme-value (Karlin-Altschul) statistics state how much
each segment exceeds what a clean text of that length would show by chance.
The excesses add up to the document's evidence.  A logistic curve, fitted on
the labelled documents used for learning, turns evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.rows import packed, stored

STEM = 4
#: The model is fitted on about so many labelled documents, drawn evenly by hash; every document is scored.
SAMPLE_DOCS = 50_000
_WORDS = re.compile(r"[^\W\d_]+")
MODEL_SCHEMA = "token string, toxic long, clean long"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none for null."""
    return _WORDS.findall((text or "").lower())


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(set(words_of(text)))
        tokens = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"token": tokens, "toxic": [counts[1][t] for t in tokens],
                            "clean": [counts[0][t] for t in tokens]})


class Model:
    """Token log-odds with the extreme-value parameters of clean text."""

    def __init__(self, weights: dict[str, float], ordinary: float, rate: float):
        self.weights = weights
        self.ordinary = ordinary  # log-odds of any other word
        self.rate = rate  # lambda: how fast chance scores of clean text fall off

    def of(self, word: str) -> float:
        own = self.weights.get(word)
        return self.weights.get(word[:STEM] + "*", self.ordinary) if own is None else own


def learn(labelled: DataFrame, prior: float = 4.0, least_z: float = 3.0, least_odds: float = 2.0,
          density: float = 0.05) -> Model:
    """A model from ``text`` and ``toxic`` (0 or 1) of all labelled documents.

    ``prior`` is the weight of the Dirichlet priors in words, ``least_z`` the
    significance and ``least_odds`` the log-odds that a word or stem needs,
    ``density`` the share of toxic words that a toxic passage is taken to have.
    """
    words = (labelled.select("text", "toxic").mapInPandas(_counted, MODEL_SCHEMA)
             .groupBy("token").agg(F.sum("toxic").alias("y1"), F.sum("clean").alias("y0")))
    words = stored(words, "toxicity")
    n1, n0 = (float(x or 0) for x in words.agg(F.sum("y1"), F.sum("y0")).first())
    if not n1 or not n0:
        return Model({}, -density, 1.0)
    share = n1 / (n1 + n0)

    def log_odds(y1: Column, y0: Column, expected: Column) -> tuple[Column, Column]:
        a, b = y1 + prior * expected, y0 + prior * (1 - expected)
        return F.log(a / b) - math.log(n1 / n0), F.sqrt(1 / a + 1 / b)

    stems = words.groupBy(F.substring("token", 1, STEM).alias("stem")).agg(F.sum("y1").alias("s1"), F.sum("y0").alias("s0"))
    stem_odds, stem_error = log_odds(F.col("s1"), F.col("s0"), F.lit(share))
    stems = stems.select("stem", "s1", "s0", stem_odds.alias("so"), (stem_odds / stem_error).alias("sz"),
                         ((F.col("s1") + prior * share) / (F.col("s1") + F.col("s0") + prior)).alias("rate"))
    odds, error = log_odds(F.col("y1"), F.col("y0"), F.col("rate"))
    own = words.join(stems, F.substring("token", 1, STEM) == F.col("stem")).select(
        "token", odds.alias("odds"), (odds / error).alias("z"), "so", "sz", "y1", "y0")
    telling = (F.col("sz") >= least_z) & (F.col("so") >= least_odds)
    # a word stands for itself if it tells toxic text or if its stem does, which it may depart from
    chosen = (own.where((F.col("z") >= least_z) & (F.col("odds") >= least_odds) | telling)
              .select("token", "odds", "z", "y1", "y0")
              .union(stems.where(telling).select(F.concat("stem", F.lit("*")), "so", "sz", F.lit(0), F.lit(0))))
    rows = chosen.orderBy("token").collect()  # significant words of a bounded sample
    weights = {r.token: r.odds for r in rows}
    by_chance = [(r.y0 / n0, r.odds) for r in rows if r.y0 and r.odds > 0]
    ordinary = math.log1p(-density) - math.log1p(-min(0.5, sum(p for p, _ in by_chance)))
    return Model(weights, min(ordinary, -density / 2), _decay(by_chance, min(ordinary, -density / 2)))


def _decay(by_chance: Iterable[tuple[float, float]], ordinary: float) -> float:
    """The positive root of sum(p * exp(rate * score)) = 1 over the scores of clean text."""
    pairs = list(by_chance)
    if not pairs:
        return 1.0
    p, s = np.array([*pairs, (1 - sum(x for x, _ in pairs), ordinary)]).T
    low, high = 1e-3, 50 / max(s.max(), 1)
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if np.sum(p * np.exp(mid * s)) < 1 else (low, mid)
    return low


def segments(scores: Iterable[tuple[int, float]], length: int, ordinary: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, total) of a text of ``length`` words, left to right.

    ``scores`` has the position and score of the words that differ from
    ``ordinary``, the negative score of all others.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total at the end
    rising: list[int] = []  # those that a later segment may join; their totals before rise from one to the next
    total, done = 0.0, 0
    for at, score in scores:
        total += ordinary * (at - done)
        done = at + 1
        before, total = total, total + score
        if score <= 0:
            continue
        start, left = at, before
        while True:
            # up to the last segment that began lower than this one does; whatever joins this one passes over the others
            while rising and found[rising[-1]][2] >= left:
                rising.pop()
            if not rising or found[rising[-1]][3] >= total:
                break
            k = rising.pop()
            start, left = found[k][0], found[k][2]
            del found[k:]
        rising.append(len(found))
        found.append((start, at + 1, left, total))
    return [(a, b, t - l) for a, b, l, t in found]


def passages(text: Column, model: Model, context: SparkContext) -> Column:
    """``n`` (words) and ``passages`` (first word, end, score) of ``text``."""
    shared = context.broadcast(model)

    @F.pandas_udf("n long, passages array<struct<start:long,end:long,score:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        heads = {w[:STEM] for w in m.weights}
        counts, found = [], []
        for text in texts:
            words = words_of(text)
            scores = [(i, m.of(w)) for i, w in enumerate(words) if w[:STEM] in heads]
            counts.append(len(words))
            found.append([{"start": a, "end": b, "score": s} for a, b, s in segments(scores, len(words), m.ordinary)])
        return pd.DataFrame({"n": counts, "passages": found})

    return scan(text)


def _fit(points: list[tuple[float, int, int]], ridge: float = 0.5) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (evidence, toxic, clean) counts."""
    if not points:
        return 1.0, -2.0
    x, pos, neg = np.array(points, float).T
    w = np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w[0] * x + w[1], -30, 30)))
        gap = np.array([np.sum((pos + neg) * p * x - pos * x) + ridge * (w[0] - 1), np.sum((pos + neg) * p - pos)])
        v = (pos + neg) * p * (1 - p)
        curve = np.array([[np.sum(v * x * x) + ridge, np.sum(v * x)], [np.sum(v * x), np.sum(v) + 1e-6]])
        step = np.linalg.solve(curve, gap)
        w -= np.clip(step, -2, 2)
    return max(float(w[0]), 1e-3), float(w[1])


def held_out() -> Column:
    """Whether a document is kept out of learning: one in five by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


class Scorer:
    """A fitted model: turns ``text`` into its toxic passages, and those into a score from 0 to 1."""

    def __init__(self, docs: DataFrame, labels: DataFrame, sample_docs: int):
        marks = (labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy(F.col("doc_id").alias("_id"))
                 .agg(F.max("toxic").cast("int").alias("toxic")))
        share = min(1.0, sample_docs / max(marks.count(), 1))
        # the ids drawn are few at any size, so they go to the texts and no text is shuffled
        drawn = marks.where(F.shiftrightunsigned(F.xxhash64("_id", F.lit(3)), 11) / F.lit(float(1 << 53)) < share)
        sample = stored(docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("text", "toxic"), "toxicity")
        self.context = docs.sparkSession.sparkContext
        self.model = learn(sample)
        found = stored(sample.select("toxic", self.passages(F.col("text")).alias("found")), "toxicity")

        # how many segments clean text shows by chance, for each word scanned
        rate = self.model.rate
        chance = found.where("toxic = 0").agg(F.sum(F.aggregate(
            "found.passages", F.lit(0.0), lambda a, s: a + F.exp(F.least(rate * s["score"], F.lit(20.0))))), F.sum("found.n")).first()
        self.scale = ((chance[0] or 0.0) + 1) / ((chance[1] or 0) + 1)
        points = (found.groupBy(self.evidence(F.col("found")).alias("evidence"))
                  .agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect())  # 501 rows at most
        self.slope, self.base = _fit([tuple(p) for p in points])

    def passages(self, text: Column) -> Column:
        return passages(text, self.model, self.context)

    def evidence(self, found: Column) -> Column:
        """How far the passages exceed chance, in tenths up to 50."""
        usual = F.log(F.greatest(self.scale * found["n"], F.lit(1e-9)))
        total = F.aggregate(found["passages"], F.lit(0.0),
                            lambda a, s: a + F.greatest(self.model.rate * s["score"] - usual, F.lit(0.0)))
        return F.round(F.least(total, F.lit(50.0)), 1)

    def score(self, found: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * self.evidence(found) + self.base)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score``, ``predicted`` and its toxic ``passages``.

    The model is fitted on about ``sample_docs`` of the labelled documents that are not held out.  Empty and null
    texts have no evidence and get the lowest score.  Repeated rows stay
    repeated.  Without a usable label every document counts as clean.
    """
    fitted = Scorer(docs, labels, sample_docs)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fitted.passages(F.col("text")).alias("found"))
    score = fitted.score(F.col("found"))
    return found.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                        (score >= 0.5).cast("int").alias("predicted"), "found.passages")


def clean_documents(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` without those predicted toxic.  Each text is judged within its own row, so nothing is shuffled."""
    fitted = Scorer(docs, labels, sample_docs)
    judged = packed(docs, fitted.passages(F.col("text")).alias("found"))
    return judged.where(fitted.score(F.col("found")) < 0.5).select("row.*")
