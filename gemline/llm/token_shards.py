"""Token ids in training order: fixed-stride binary shards.

Documents are tokenised, each closed by an end token, and packed into sequences of equal length.
A keyed Feistel permutation gives every sequence a slot in the global training
order.  Applied again while its value lies outside the range (cycle-walking), it is one-to-one
on any number of sequences.  Each shard holds one range of slots in order.

A shard is a plain file of records of equal size: ``length`` ids as little-endian
unsigned 16-bit integers, then one line feed.  So slot ``s`` starts at byte
``(s % shard_rows) * (2 * length + 1)`` of shard ``s // shard_rows``, and a trainer
reads on from any slot with one seek.  Spark's own writer commits the files,
on any file system that Spark can write to.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.llm.rows import stored
from gemline.runtime import new_run_dir

#: How the rank files of byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCES = "part int, number long, doc_ids array<long>, n_tokens int, ids binary"


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


def tokenizer(ranks: dict[bytes, int]):
    """A byte-level BPE tokenizer; the id after its last rank ends a document."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def slots(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """The slots of ``index`` under a keyed permutation of 0 .. ``size`` - 1."""
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.SeedSequence(key).generate_state(rounds, np.uint64)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, ranks_path: str, length: int) -> DataFrame:
    """Packed sequences: ``part`` and ``number`` (place), ``doc_ids`` it touches, ``n_tokens`` and ``ids`` (compressed).

    Each task packs its documents one after another; the last sequence of a task is filled up with end tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, small = tokenizer(shared.value).encode_ordinary, zstandard.ZstdCompressor().compress
        end = len(shared.value)
        if end > 0xFFFF:
            raise ValueError("ids of this vocabulary do not fit in 16 bits")
        part, number, size = TaskContext.get().partitionId(), 0, 2 * length
        rest, holds = b"", []  # the open sequence and the documents in it

        def rows(ready: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(ready, columns=["part", "number", "doc_ids", "n_tokens", "ids"])

        for batch in batches:
            ready = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                if not text:
                    continue
                rest += np.array([*encode(text), end], "<u2").tobytes()
                holds.append(None if pd.isna(doc) else int(doc))
                at = 0
                while len(rest) - at >= size:
                    ready.append((part, number, holds, length, small(rest[at:at + size])))
                    number, at = number + 1, at + size
                    holds = holds[-1:]
                if at:
                    rest = rest[at:]
                    holds = holds if rest else []
                if len(ready) >= 2000:
                    yield rows(ready)
                    ready = []
            yield rows(ready)
        if rest:
            fill = np.full(length - len(rest) // 2, end, "<u2").tobytes()
            yield rows([(part, number, holds, len(rest) // 2, small(rest + fill))])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, SEQUENCES)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    read = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        yield batch.assign(ids=[read(x) for x in batch["ids"]])


def write_shards(docs: DataFrame, path: str, ranks_path: str | None = None, length: int = 4096,
                 shard_rows: int = 8192, key: int = 1) -> DataFrame:
    """Write all texts as shards under ``path`` and return where each sequence lies.

    ``ranks_path`` is a rank file, by default the one named ``RANKS`` in the folder TOKENIZER_DIR names.
    Returns ``slot``, ``shard``, ``byte_start`` in the shard's file, ``n_tokens`` (the rest is filled with end
    tokens) and ``doc_ids``.  Null and empty texts hold no tokens and appear nowhere.  Repeated
    rows are written as often as they occur.  An empty table writes no shard.
    """
    spark = docs.sparkSession
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    packed = stored(sequences(docs, ranks_path, length), "token_sequences")
    sizes = packed.groupBy("part").count()  # one row a task
    before = F.coalesce(F.sum("count").over(_earlier()), F.lit(0))
    starts = stored(sizes.select(F.col("part").alias("_part"), "count", before.alias("start")), "token_sequences")
    total = int(starts.agg(F.sum("count")).first()[0] or 0)

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), total, key))

    placed = (packed.join(starts, F.col("part") == F.col("_part"))
              .withColumn("slot", slot_of(F.col("start") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")))
    shards = -(-total // shard_rows)
    if total:
        (placed.select("shard", "slot", "ids").repartitionById(shards, F.col("shard"))
         .mapInPandas(_records, "shard int, slot long, ids binary").sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string").alias("value"))
         .write.partitionBy("shard").option("compression", "none").text(path))
    return placed.select("slot", "shard", (F.col("slot") % shard_rows * (2 * length + 1)).alias("byte_start"),
                         "n_tokens", "doc_ids")


def _earlier():
    from pyspark.sql import Window

    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def shard_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``write_shards`` into a new folder under the cluster's shared checkpoint folder."""
    return write_shards(docs, new_run_dir(spark, "token_shards"), **options)
