"""Benchmark passages inside documents, found by greedy string tiling.

Documents and benchmark items are compared as lower-cased words.  Runs of
``min_match`` words that a document shares with an item are the seeds; a
document without seeds is done after one pass.  An item made of shorter sentences has
shorter seeds, so that moving its sentences about leaves some of them whole.

Two parts of the text are then compared with the item: the words around its seeds, as far as the item is long, and
its sentences wherever they stand whole, however far apart.  The longest common run is
marked again and again until no free run of ``MIN_TILE`` words is left.  The marked runs (tiles) may lie in any
order, so a passage with its sentences moved about is still found.  An item leaks into
a document if tiles cover at least ``min_coverage`` of its words.

The benchmark is the query set.  It is sent to the tasks in blocks of limited
size, and each block meets all documents.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.hashing import spread, windows
from gemline.llm.rows import packed, stored

#: Characters of benchmark text in one block; a longer item is a block of its own.
BLOCK_CHARS = 8_000_000
MIN_MATCH, MIN_COVERAGE = 5, 0.8
#: Words in the shortest tile; single words occur everywhere and prove nothing.
MIN_TILE = 2
_SENTENCE_END = re.compile(r"[.!?\n]+")
_BREAKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
LEAKS = "doc_id long, item_id long, coverage double, tiles int, longest_tile int"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation and white space separate them.  None for null."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BREAKS).split()


def tiles(item: np.ndarray, text: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in ``item``, start in ``text``, length), longest first, leftmost among equals.

    Both are arrays of word numbers; negative numbers match nothing.
    """
    free = [item >= 0, text >= 0]
    mixed = [spread(item), spread(text)]

    def common(size: int) -> tuple[int, int] | None:
        hashes, places = [], []
        for f, m in zip(free, mixed):
            taken = np.concatenate(([0], np.cumsum(~f)))
            places.append(np.flatnonzero(taken[size:] == taken[:-size]) if len(f) >= size else np.empty(0, np.int64))
            hashes.append(windows(m, size)[places[-1]])
        hit = np.flatnonzero(np.isin(hashes[0], hashes[1]))
        if not len(hit):
            return None
        return int(places[0][hit[0]]), int(places[1][np.argmax(hashes[1] == hashes[0][hit[0]])])

    found, longest = [], min(len(item), len(text))
    while longest >= min_match:
        low, best = min_match - 1, None
        while low < longest:  # a common run of one length implies one of every smaller length
            size = (low + longest + 1) // 2
            if at := common(size):
                low, best = size, at
            else:
                longest = size - 1
        if not best:
            break
        for f, at in zip(free, best):
            f[at:at + longest] = False
        found.append((*best, longest))
    return found


def seed_length(text: str, min_match: int, min_coverage: float) -> int:
    """The greatest run length, up to ``min_match``, that whole sentences covering ``min_coverage`` of ``text`` must
    hold.
    """
    lengths = [len(words_of(sentence)) for sentence in _SENTENCE_END.split(text)]
    for size in range(min_match, MIN_TILE, -1):
        if sum(n for n in lengths if n >= size) > (1 - min_coverage) * sum(lengths):
            return size
    return MIN_TILE


def _known_runs(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of ``size`` words without a negative number."""
    if len(ids) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    unknown = np.concatenate(([0], np.cumsum(ids < 0, dtype=np.int32)))
    at = np.flatnonzero(unknown[size:] == unknown[:-size])
    if len(at) * size > 4 * len(ids):
        return at, windows(spread(ids), size)[at]
    return at, windows(spread(ids)[at[:, None] + np.arange(size)].T, size).reshape(-1)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in ``known``, which is sorted and not empty."""
    return known[np.searchsorted(known[:-1], hashes)] == hashes


class Items:
    """A block of benchmark items with an index of their seeds for each seed length."""

    def __init__(self, items: list[tuple[int | None, str]], min_match: int, min_coverage: float):
        self.min_coverage = min_coverage
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        self.items, self.pairs, self.sentences, by_size = [], [], [], {}
        for item_id, text in items:
            ids = np.array([number(w, len(self.vocabulary)) for w in words_of(text)], np.int64)
            if len(ids) < min_match:
                continue
            size = seed_length(text, min_match, min_coverage)
            seeds = np.unique(windows(spread(ids), size))
            by_size.setdefault(size, []).append((len(self.items), seeds))
            self.items.append((item_id, ids, size, seeds))
            runs: dict[int, list[np.uint64]] = {}
            for sentence in _SENTENCE_END.split(text):
                own = np.array([self.vocabulary[w] for w in words_of(sentence)], np.int64)
                if len(own) >= MIN_TILE:
                    runs.setdefault(len(own), []).append(windows(spread(own), len(own))[0])
            self.sentences.append({length: np.unique(hashes) for length, hashes in runs.items()})
            # the pair before and after each word; 0 stands for none
            self.pairs.append(np.pad(windows(spread(ids), 2), 1))
        self.index = {}
        for size, own in by_size.items():
            every = np.concatenate([seeds for _, seeds in own])
            order = np.argsort(every, kind="stable")
            self.index[size] = every[order], np.repeat([k for k, _ in own], [len(seeds) for _, seeds in own])[order]

    def _coverable(self, items: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Those of ``items`` whose word pairs in the text could cover enough."""
        known = np.unique(_known_runs(ids, 2)[1])
        pairs = np.concatenate([self.pairs[k] for k in items])
        found = _among(pairs, known) & (pairs != 0)
        starts = np.cumsum([0] + [len(self.pairs[k]) for k in items[:-1]])
        covered = np.add.reduceat(np.append(found[:-1] | found[1:], False), starts, dtype=np.int64)
        return items[covered >= self.min_coverage * np.array([len(self.items[k][1]) for k in items])]

    def leaks(self, words: list[bytes]) -> Iterator[tuple[int | None, float, int, int]]:
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        places, owners, runs = {}, [], {}
        for size, (seeds, owner) in self.index.items():
            at, hashes = _known_runs(ids, size)
            hit = _among(hashes, seeds)
            places[size] = at[hit], hashes[hit]
            shared = np.unique(hashes[hit])
            first, last = np.searchsorted(seeds, shared), np.searchsorted(seeds, shared, "right")
            owners += [owner[a:b] for a, b in zip(first, last)]
        if not owners:
            return
        for k in self._coverable(np.unique(np.concatenate(owners)), ids):
            item_id, item, size, seeds = self.items[k]
            at, hashes = places[size]
            at = at[_among(hashes, seeds)]
            near = np.zeros(len(ids) + 1, np.int64)
            np.add.at(near, np.maximum(at - len(item), 0), 1)
            np.add.at(near, np.minimum(at + size + len(item), len(ids)), -1)
            for length, whole in self.sentences[k].items():
                if length not in runs:
                    runs[length] = _known_runs(ids, length)
                at = runs[length][0][_among(runs[length][1], whole)]
                np.add.at(near, at, 1)
                np.add.at(near, at + length, -1)
            near = np.cumsum(near)[:-1] > 0
            # one break stands for what lies between the parts compared
            text = np.where(near, ids, -1)[near | np.concatenate(([False], near[:-1]))]
            found = tiles(item, text, MIN_TILE)
            coverage = sum(n for *_, n in found) / len(item)
            if coverage >= self.min_coverage:
                yield item_id, coverage, len(found), found[0][2]


class _Blocks:
    """The benchmark items in blocks, each brought here when its turn comes."""

    def __init__(self, benchmark: DataFrame):
        self.items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
        self.n = 1 + (self.items.agg(F.sum(F.length("text"))).first()[0] or 0) * 2 // BLOCK_CHARS

    def __len__(self) -> int:
        return self.n

    def __iter__(self) -> Iterator[list[tuple[int | None, str]]]:
        for k in range(self.n):
            yield [tuple(r) for r in self.items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(self.n)) == k).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that leaks into it: ``doc_id``,
    ``item_id``, ``coverage`` (share of the item's words), ``tiles`` and ``longest_tile`` (words).

    Null and empty texts hold no leaks.  Items without an id count, with a null ``item_id``.  Items with fewer than
    ``min_match`` words (2 or more) say too little to identify a leak and never match.  Repeated rows give repeated
    results.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    context, found = docs.sparkSession.sparkContext, None
    blocks = _Blocks(benchmark)
    for block in blocks:
        shared = context.broadcast(Items(block, min_match, min_coverage))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(d, *leak) for d, text in zip(batch["doc_id"], batch["text"])
                        for leak in shared.value.leaks(words_of(text))]
                found = pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles", "longest_tile"])
                yield found.assign(item_id=pd.array([r[1] for r in rows], "Int64"))

        part = own.mapInPandas(scan, LEAKS)
        if len(blocks) > 1:  # one block at a time in memory
            part = stored(part, "decontamination")
            shared.unpersist()
        found = part if found is None else found.union(part)
    return found


def _leak_test(shared: Broadcast) -> Callable[[str], Column]:
    """A column function: whether any item of the block ``shared`` leaks into a text."""
    @F.pandas_udf("boolean")
    def leaking(texts: pd.Series) -> pd.Series:
        return pd.Series([any(True for _ in shared.value.leaks(words_of(text))) for text in texts], dtype=bool)

    return leaking


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that a benchmark item leaks into.  Each text is judged within its own row, so nothing is
    shuffled.
    """
    context, blocks = docs.sparkSession.sparkContext, _Blocks(benchmark)
    for block in blocks:
        shared = context.broadcast(Items(block, MIN_MATCH, MIN_COVERAGE))

        docs = packed(docs, _leak_test(shared)("text").alias("leaking")).where("NOT leaking").select("row.*")
        if len(blocks) > 1:
            docs = stored(docs, "decontamination")
            shared.unpersist()
    return docs
