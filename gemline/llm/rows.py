"""Shared helpers: keys of whole rows, and tables kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.runtime import new_run_dir

#: One word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)  # ASCII, which the faster function treats alike
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def row_key(columns: Sequence[str] = ()) -> Column:
    """A hash of a document's id, source and text, and of its other ``columns`` if given (nulls differ from empty text)."""
    parts = [F.col("doc_id").cast("string"), F.col("source").cast("string"), F.col("text")]
    others = [F.col(f"`{c}`") for c in columns if c.lower() not in ("doc_id", "source", "text")]
    return F.xxhash64(*[x for p in parts for x in (p.isNull(), p)], *([F.to_json(F.struct(*others))] if others else []))


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """Every column of ``docs`` inside one struct ``row``, so that added columns never clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *more)


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then read files that survive the loss of any executor,
    instead of running the steps before them again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
