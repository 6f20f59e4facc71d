"""Feed file writers and their read-back.

Feeds are DataFrames of string columns.  Writers produce part files in a
folder named like the feed file, in parallel; a reader restores the rows with
null as '' so that a round trip can be compared cell by cell.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DATETIME_TOKEN = "~datetime~"

# CSV options that keep cells exactly: no trimming, quotes doubled, empty text left empty
_CSV_EXACT = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def stamp_file_name(name: str, as_of: dt.datetime, day_only: bool = False) -> str:
    """Replace ``~datetime~`` by ``as_of`` as ``ddMMMyyyy_hmmss`` (or ``yyyymmdd``)."""
    if day_only:
        text = as_of.strftime("%Y%m%d")
    else:
        hour = as_of.hour % 12 or 12
        text = f"{as_of:%d%b%Y}_{hour}{as_of:%M%S}"
    return name.replace(DATETIME_TOKEN, text)


def _as_text(feed: DataFrame) -> DataFrame:
    return feed.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in feed.columns])


def write_csv_quoted(feed: DataFrame, path: str, name: str, as_of: dt.datetime) -> str:
    """CSV with a header and every cell quoted; null written as ``""``.  Returns the folder written."""
    target = os.path.join(path, stamp_file_name(name, as_of))
    (_as_text(feed).write.mode("overwrite").options(**_CSV_EXACT)
     .option("quoteAll", "true").option("emptyValue", '""').csv(target))
    return target


def write_csv_minimal(feed: DataFrame, path: str, mode: str = "replace") -> str:
    """CSV with a header, a cell quoted only when it holds a comma, quote or line break.

    ``replace`` overwrites the previous file set; ``merge`` adds new files.
    """
    if mode not in ("replace", "merge"):
        raise ValueError("mode must be 'replace' or 'merge'")
    (_as_text(feed).write.mode("overwrite" if mode == "replace" else "append").options(**_CSV_EXACT)
     .option("quoteAll", "false").option("emptyValue", "").csv(path))
    return path


def strip_quotes(feed: DataFrame) -> DataFrame:
    """Remove every single and double quote from each cell."""
    return feed.select(*[F.translate(F.col(c).cast("string"), "'\"", "").alias(c) for c in feed.columns])


def write_csv_stripped(feed: DataFrame, path: str) -> str:
    """Legacy CSV: quotes removed from cells; a cell with a comma is still quoted so columns do not shift."""
    return write_csv_minimal(strip_quotes(feed), path, "replace")


def write_json_records(feed: DataFrame, path: str) -> str:
    """One JSON object per row, keys the headings, null as ''."""
    _as_text(feed).write.mode("overwrite").json(path)
    return path


def _schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_feed(spark: SparkSession, path: str, columns) -> DataFrame:
    df = spark.read.options(**_CSV_EXACT).schema(_schema(columns)).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_json_feed(spark: SparkSession, path: str, columns) -> DataFrame:
    df = spark.read.schema(_schema(columns)).json(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
