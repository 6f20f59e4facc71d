"""Document quality learned from heuristic labellers, without labels.

Simple labellers each vote good, bad or nothing on a document.  They overlap and err at
different rates.  Expectation-maximisation estimates how often each one votes each way on good and
on bad documents, and with that the chance that a document with given votes is good.
These posterior labels train a linear scorer on hashed word shapes, which then judges
every document, also where the labellers say nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.rows import row_key

BUCKETS = 512
#: The scorer is fitted on about so many documents, drawn evenly by hash; all documents are voted on and scored.
SAMPLE_DOCS = 10_000
GOOD, BAD, NOTHING = 1, 2, 0
LABELLERS = ("symbols", "capitals", "punctuation", "echo", "vocabulary", "length", "word_length", "ending")
_SHAPES = bytes(ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if b >= 128 or 97 <= b <= 122 else b
                for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.S)
#: First bytes of the characters U+3000 to U+DFFF in UTF-8.
_UNSPACED = bytes(range(0xE3, 0xEE))


def _vote(value: float, good: float, bad: float) -> int:
    """Good up to ``good``, bad from ``bad``, nothing between."""
    return GOOD if value <= good else BAD if value >= bad else NOTHING


def votes(text: bytes | None) -> int:
    """The votes of all ``LABELLERS`` on UTF-8 ``text`` as one base-3 number; null counts as empty."""
    text = text or b""
    words = text.split()
    n = len(words)
    shape = text.translate(_SHAPES)
    small, large, digits = (shape.count(c) for c in b"aA0")
    space = sum(text.count(c) for c in b" \n\t\r\x0b\x0c")
    marks = len(text) - small - large - digits - space
    # Chinese, Japanese and Korean stand without spaces, two characters to a word
    n += (len(text) - len(text.translate(None, _UNSPACED))) // 2
    symbols = sum(text.count(c) for c in b"#*$%&<>{}\\^~")
    per = 1 / max(n, 1)
    said = (
        _vote(symbols * per, 0.05, 0.5),
        _vote(large / max(small + large, 1), 0.1, 0.4),
        _vote(marks * per, 0.4, 1.2),
        _vote(sum(map(eq, words, words[1:])) * per, 0.02, 0.2),
        _vote(-len(set(words)) / len(words) ** 0.75, -1.2, -0.4) if len(words) > 30 else NOTHING,
        _vote(-n, -60, -2),
        _vote(abs((small + large) * per - 6.5), 2.5, 5),
        GOOD if text.rstrip()[-1:] in (b".", b"!", b"?") else NOTHING,
    )
    return sum(v * 3 ** k for k, v in enumerate(said))


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chance of good for each vote pattern, and every labeller's estimated accuracy when it votes."""
    cast = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    one = cast[:, :, None] == np.arange(3)
    good, bad = one[:, :, GOOD].sum(axis=1), one[:, :, BAD].sum(axis=1)
    p = (good + 2.0) / (good + 4 * bad + 3.0)  # one bad vote outweighs several good ones at the start
    for _ in range(rounds):
        mass = np.stack([counts * (1 - p), counts * p])
        share = mass.sum(axis=1) + 1
        rates = np.einsum("cp,pkv->ckv", mass, one) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        log = np.einsum("pkv,ckv->cp", one, np.log(rates)) + np.log(share)[:, None]
        now = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(now - p).max() < 1e-6:
            break
        p = now
    right = np.stack([rates[0, :, BAD] * share[0], rates[1, :, GOOD] * share[1]]).sum(axis=0)
    cast_at_all = (rates[:, :, (GOOD, BAD)].sum(axis=2) * share[:, None]).sum(axis=0)
    return p, right / cast_at_all


class _Buckets(dict):
    """Bucket of each word shape; runs of one class count as one."""

    def __missing__(self, shape: bytes) -> int:
        at = crc32(_RUN.sub(rb"\1", shape)) % (BUCKETS - 3)
        if len(self) < 100_000 and len(shape) <= 64:  # the cache stays small; longer shapes are hashed each time
            self[shape] = at
        return at


def features(text: bytes | None, buckets: _Buckets) -> np.ndarray:
    """Shares of hashed word shapes, then echoed words, shortness and a constant."""
    text = text or b""
    words = text.split()
    n = len(words)
    at = np.fromiter(map(buckets.__getitem__, text.translate(_SHAPES).split()), np.int64, n)
    x = np.bincount(at, minlength=BUCKETS).astype(np.float32) / max(n, 1)
    x[-3:] = sum(map(eq, words, words[1:])) / max(n, 1), min(1.0, 2 / max(n, 1)), 1
    return x


def fit(x: np.ndarray, p: np.ndarray, ridge: float = 0.02, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic scorer for soft labels ``p``, by Newton's method."""
    w = np.zeros(x.shape[1])
    x = x.astype(np.float64)
    for _ in range(rounds if len(x) else 0):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (q * (1 - q))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (q - p) + ridge * w)
    return w


def score_quality(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (chance of good, 0 to 1), ``kept`` (0.5 or more) and ``posterior``.

    ``posterior`` is what the votes alone say.  Null and empty texts are scored like any other, as very short
    ones.  Repeated rows stay repeated.  An empty table gives an empty result.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"),
                      F.col("text").cast("binary").alias("body"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [votes(t) for t in batch["body"]]})

    found = own.select("body").mapInPandas(vote, "votes int").groupBy("votes").count().collect()  # 3 ** 8 rows at most
    patterns, counts = (np.array([r[i] for r in found], np.int64) for i in (0, 1))
    good = dict(zip(patterns.tolist(), posteriors(patterns, counts)[0].tolist())) if len(found) else {}
    share = min(1.0, sample_docs / max(int(counts.sum()), 1))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            yield pd.DataFrame({"x": [features(t, buckets).tobytes() for t in batch["body"]],
                                "p": [good[votes(t)] for t in batch["body"]]})

    drawn = own.where(F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53)) < share)
    sample = drawn.select("body").mapInPandas(examples, "x binary, p double").collect()
    weights = fit(np.array([np.frombuffer(r.x, np.float32) for r in sample]).reshape(-1, BUCKETS),
                  np.array([r.p for r in sample]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            total = [float(features(t, buckets) @ weights) for t in batch["body"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -30, 30))),
                                "posterior": [good[votes(t)] for t in batch["body"]]})

    scored = own.select("doc_id", "body").mapInPandas(score, "doc_id long, score double, posterior double")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"), "posterior")
