"""Exact copies of documents, found by two passes over a Bloom filter.

Texts are equal if they are identical after lower-casing A-Z.  Each text sets a few bits in one word of a Bloom filter.
The first pass counts how many texts claim the same bits, and keeps the bits claimed more than once.
What it shuffles is one small, pre-aggregated row for each distinct claim.

The second pass tests every document against the kept bits.  A document that misses
them is unique and passes straight through.  Only the others, all copies and a few
chance hits, are shuffled and grouped by the SHA-256 digest of their text.

Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.rows import ascii_lower, packed, stored

#: Documents for each 64-bit word of the filter.
DOCS_PER_WORD = 4
#: A filter of so many words (about 50 MB in memory) is sent to every task; a larger one is joined by shuffle.
BROADCAST_WORDS = 1_000_000
#: Groups with more than this share of all documents are joined without a shuffle; there are at most 1 / share of them.
HOT_SHARE = 1e-4


def text_digest() -> Column:
    """SHA-256 of the text with A-Z lower-cased, as binary; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))


def _claim(words: int) -> tuple[Column, Column]:
    """The filter word that a ``digest`` belongs to, and the bits it sets there (up to four)."""
    place = F.pmod(F.xxhash64("digest"), F.lit(words)).alias("word")
    bits = F.lit(0).cast("long")
    for seed in range(4):
        at = F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return place, bits.alias("bits")


def possibly_repeated(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """``rows``, which have a ``digest``, with the column ``repeated``: false only if no two ``digests`` equal it."""
    words = max(1, digests.count() // DOCS_PER_WORD)
    claims = digests.select(*_claim(words)).groupBy("word", "bits").count().where("count > 1")
    kept = stored(claims.groupBy("word").agg(F.bit_or("bits").alias("kept")), "exact_dedup")
    if kept.count() <= BROADCAST_WORDS:
        kept = F.broadcast(kept)
    place, bits = _claim(words)
    hit = F.coalesce(F.col("kept").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    return rows.withColumns({"word": place, "bits": bits}).join(kept, "word", "left").select(
        *rows.columns, hit.alias("repeated"))


def find_copies(docs: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex).

    Of equal texts the row with the largest ``doc_id`` stays, null ids last; of
    repeated rows with that id one stays.  Null and empty texts are equal.  An
    empty table gives an empty result.
    """
    own = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"),
                             F.monotonically_increasing_id().alias("row")), "exact_dedup")
    tested = possibly_repeated(own, own)
    single, several = tested.where("NOT repeated"), tested.where("repeated").drop("repeated")
    groups = stored(several.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                                  F.max(F.struct("doc_id", "row")).alias("keep")), "exact_dedup")
    is_hot = F.col("group_size") > own.count() * hot_share
    hot, usual = F.broadcast(groups.where(is_hot)), groups.where(~is_hot)
    grouped = several.join(hot, "digest").unionByName(several.join(hot, "digest", "left_anti").join(usual, "digest"))
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    return (grouped.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                           (F.col("row") == F.col("keep.row")).alias("kept"), sha)
            .union(single.select("doc_id", "doc_id", F.lit(1).cast("long"), F.lit(True), sha)))


def unique_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest ``doc_id``, null ids last."""
    rows = packed(docs, text_digest().alias("digest"))
    tested = possibly_repeated(rows, rows.select("digest"))
    one = tested.where("repeated").groupBy("digest").agg(F.max_by("row", F.coalesce("row.doc_id", F.lit(-1 << 63))).alias("row"))
    return tested.where("NOT repeated").select("row.*").union(one.select("row.*"))
