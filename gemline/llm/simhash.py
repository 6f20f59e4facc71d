"""Near-duplicate documents by SimHash, compared in bit-sliced blocks.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  Documents whose fingerprints differ in at most ``radius``
bits are linked, and linked documents form groups.

Two fingerprints within the radius agree on at least ``k - radius`` of any
``k`` bit blocks, so they meet under at least one choice of that many blocks.
That gives candidate buckets which miss no link.  Inside a bucket the
fingerprints lie as 64 vertical bit planes.  One XOR and a few carry-save
operations then update the distances of 64 fingerprints at once, and blocks in
which every distance exceeds the radius are given up early.

A bucket emits links that span its groups, never all pairs.  Equal
fingerprints count as one, and buckets above ``cell_rows`` are cut into cells
that run as tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.components import smallest_reachable
from gemline.llm.rows import packed, row_key, stored

#: Fingerprints in one comparison cell, and the usual size of a bucket.
CELL_ROWS, BUCKET_ROWS = 8192, 512
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The fingerprint of UTF-8 ``text`` as a signed 64-bit integer; 0 when it holds no word.

    Words are separated by ASCII white space and A-Z are lower-cased.  With
    fewer than ``shingle_words`` words the whole sequence is the only shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, seed)]
        return int(np.array(hashes, np.uint64).view(np.int64)[0])
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()][: len(words) - shingle_words + 1]
    ends = [*gaps.tolist(), len(line)][shingle_words - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = [digest(line[a:b], seed) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        lanes = bits.view(np.uint64)  # eight one-byte counters a word
        for j in range(0, len(lanes), 255):
            ones += np.add.reduce(lanes[j:j + 255], axis=0).view(np.uint8)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def near(fps: np.ndarray, radius: int) -> np.ndarray:
    """For uint64 ``fps``, a bit matrix: row i has bit j set if i and j differ in at most ``radius`` bits (under 8)."""
    n = len(fps)
    width = -(-n // 64)
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8), bitorder="little").reshape(n, 64)
    padded = np.zeros((64, width * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    own = np.where(bits.T.astype(bool), _ALL, np.uint64(0))
    found = np.zeros((n, width), np.uint64)
    lanes = np.full(width, _ALL)
    if n % 64:
        lanes[-1] = np.uint64((1 << (n % 64)) - 1)
    start = np.uint64(7 - radius)  # a counter from here overflows at radius + 1 differences
    for top in range(0, n, 1024):
        rows, words = (a.ravel() for a in np.indices((min(1024, n - top), width)))
        rows = rows + top
        c0, c1, c2 = (np.full(len(rows), _ALL if int(start) >> k & 1 else 0, np.uint64) for k in range(3))
        alive = lanes[words]
        for plane in range(64):
            carry = planes[plane][words] ^ own[plane][rows]
            c0, carry = c0 ^ carry, c0 & carry
            c1, carry = c1 ^ carry, c1 & carry
            c2, carry = c2 ^ carry, c2 & carry
            alive &= ~carry
            if plane in (15, 19, 23, 27, 31, 39):
                keep = np.flatnonzero(alive)
                if len(keep) < 0.9 * len(rows):
                    rows, words, alive, c0, c1, c2 = (a[keep] for a in (rows, words, alive, c0, c1, c2))
        found[rows, words] = alive
    return found


def spanning_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first member of its group) that connect what ``near`` links within ``fps``."""
    found = near(fps, radius)
    n = len(fps)
    index = np.arange(n)
    found[index, index // 64] &= ~(np.uint64(1) << (index % 64).astype(np.uint64))
    linked = np.flatnonzero(found.any(axis=1))
    left = np.full(found.shape[1], _ALL)
    members, roots = [], []
    for root in linked.tolist():
        if not int(left[root // 64]) >> (root % 64) & 1:
            continue
        left[root // 64] &= ~np.uint64(1 << (root % 64))
        queue = [root]
        while queue:
            fresh = found[queue.pop()] & left
            if fresh.any():
                left &= ~fresh
                new = np.flatnonzero(np.unpackbits(fresh.view(np.uint8), bitorder="little")).tolist()
                queue += new
                members += new
                roots += [root] * len(new)
    return fps[members], fps[roots]


def block_choices(n: int, radius: int) -> list[list[tuple[int, int]]]:
    """Bit ranges (start, length) to agree on, one list for each candidate table over ``n`` fingerprints.

    More and narrower blocks make more selective buckets at the price of more
    tables.  Every choice finds the same links.
    """
    wanted = max(0, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS)))
    for k in range(radius + 1, 64):
        width = 64 // k
        if (k - radius) * width >= min(wanted - 3, 32):
            break
    each = min(width, -(-wanted // (k - radius)))
    return [[(b * width, each) for b in chosen] for chosen in combinations(range(k), k - radius)]


def _cells_linked(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Spanning links of each cell; rows come sorted by cell, and a cell may run over several batches."""
    held: list[np.ndarray] = []
    at = None

    def links() -> pd.DataFrame:
        fps = np.unique(np.concatenate(held))
        a, b = spanning_links(fps, radius) if len(fps) > 1 else (fps[:0], fps[:0])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    for batch in batches:
        cells = batch[["t", "bucket", "cell"]].to_numpy()
        fps = batch["fp"].to_numpy(np.int64).view(np.uint64)
        cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(cells)]):
            if i == j:
                continue
            if at is not None and at != tuple(cells[i]):
                yield links()
                held = []
            at = tuple(cells[i])
            held.append(fps[i:j])
    if held:
        yield links()


def fingerprint_links(fps: DataFrame, radius: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``radius`` bits of each other."""
    tables = block_choices(fps.count(), radius)

    def bucket(ranges: list[tuple[int, int]]) -> F.Column:
        key = F.lit(0).cast("long")
        for start, length in ranges:
            part = F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << length) - 1))
            key = F.shiftleft(key, length).bitwiseOR(part)
        return key

    keys = F.array(*[F.struct(F.lit(t).alias("t"), bucket(r).alias("bucket")) for t, r in enumerate(tables)])
    met = fps.select("fp", F.inline(keys))
    large = (met.groupBy("t", "bucket").count().where(F.col("count") > cell_rows)
             .select("t", "bucket", F.ceil(2 * F.col("count") / cell_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    cells = (met.join(large, ["t", "bucket"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("t", "bucket", "fp", (F.least("own", "other") * parts + F.greatest("own", "other")).alias("cell")))
    return (cells.repartition("t", "bucket", "cell").sortWithinPartitions("t", "bucket", "cell")
            .mapInPandas(lambda batches: _cells_linked(batches, radius), "a long, b long").distinct())


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``key`` (hash of the row) and ``fp`` of every document."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = [fingerprint(t, shingle_words) for t in batch.pop("body")]
            yield batch.assign(fp=np.array(fp, np.int64))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"),
                        F.col("text").cast("binary").alias("body"))
            .mapInPandas(hashed, "doc_id long, key long, fp long"))


def groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``key``, ``fp`` and ``root`` of every document; documents of one group share a root.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated.  An empty table gives an empty result.
    """
    own = stored(fingerprints(docs, shingle_words), "simhash")
    links = fingerprint_links(own.select("fp").distinct(), radius)
    roots = smallest_reachable(links).select(F.col("node").alias("fp"), "root")
    return own.join(roots, "fp", "left").select("doc_id", "key", "fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links can reach, the
    document itself included; null only where no member has an id.
    """
    found = groups(docs, shingle_words, radius)
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest ``doc_id``, null ids last."""
    order = F.struct(F.col("doc_id").isNull().alias("n"), F.coalesce("doc_id", F.lit(0)).alias("i"), F.col("key").alias("k"))
    kept = groups(docs, shingle_words, radius).groupBy("root").agg(F.min(order).alias("first")).select("first.*")
    # the id tells rows apart whose hashes are equal by chance; rows equal in id, source and text are one document
    own = packed(docs, F.col("doc_id").isNull().alias("n"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("i"), row_key().alias("k"))
    return own.join(kept, ["n", "i", "k"]).dropDuplicates(["n", "i", "k"]).select("row.*")
