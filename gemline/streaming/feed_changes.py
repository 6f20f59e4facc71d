"""Stock changes as a stream, routed per stone and 15-minute period to upsert, delete or status.

Lateness is judged per row, in arrival (``change_id``) order: a change is
late when its ``ts`` lies more than ``lateness`` before the greatest ``ts``
of every change that arrived before it.  Spark's own watermark only moves
between micro-batches, which would make the result depend on how the input
was cut into batches; here each micro-batch is scanned in order (a
parallel prefix maximum) starting from the greatest ``ts`` of the batches
before it, so any cut gives the same rows.

Per batch, the kept changes fold into one row per stone and period
(latest change, whether some change left a listed status), together with the periods still open.
A period that ended before the watermark can get no further change.  It is closed: its row is
written once and never folded again.  So the work of a batch depends on its changes and the open periods, however
long the stream has been running.  The batch also writes its late rows and its greatest ``ts``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.operators.common import running_max_before
from gemline.operators.feeds import LISTED_STATUSES
from gemline.runtime import cut_lineage
from gemline.streaming.batches import read_batches, write_batch
from gemline.streaming.sources import file_stream

PERIOD = "15 minutes"
DEFAULT_LATENESS_MINUTES = 60

MARK_SCHEMA = "max_ts timestamp_ntz"
PERIOD_SCHEMA = ("pkt_code string, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "latest struct<ts:timestamp_ntz,change_id:bigint,status:string>, left_listing boolean")
LATE_SCHEMA = "change_id bigint, co_idn int, pkt_code string, ts timestamp_ntz, watermark timestamp_ntz"
_LATEST_KEY = ("latest.ts", "latest.change_id")


class Outputs:
    """The stream's tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        write_batch(df, os.path.join(self.root, name), batch_id)

    def read(self, name: str, schema: str) -> DataFrame:
        return read_batches(self.spark, os.path.join(self.root, name), schema)

    def open_periods(self, before: int | None = None) -> tuple[DataFrame, dt.datetime | None]:
        """The periods still open after the last batch (before ``before``), and the greatest ``ts`` so far."""
        marks = self.read("marks", MARK_SCHEMA)
        if before is not None:
            marks = marks.where(F.col("_batch") < before)
        last, seen = marks.agg(F.max("_batch"), F.max("max_ts")).first()
        return self.read("open", PERIOD_SCHEMA).where(F.col("_batch") == F.lit(last)).drop("_batch"), seen


def _periods(kept: DataFrame, listed) -> DataFrame:
    window = F.window("ts", PERIOD)
    return kept.select(F.trim("pkt_code").alias("pkt_code"), window.start.alias("window_start"), window.end.alias("window_end"),
                       F.struct("ts", "change_id", "status").alias("latest"),
                       F.coalesce(F.col("old_status").isin(*listed), F.lit(False)).alias("left_listing"))


def _folded(periods: DataFrame) -> DataFrame:
    return periods.groupBy("pkt_code", "window_start", "window_end").agg(
        F.max_by("latest", F.struct(*_LATEST_KEY)).alias("latest"), F.bool_or("left_listing").alias("left_listing"))


def route_batch(out: Outputs, batch: DataFrame, batch_id: int, lateness_minutes: int, listed=LISTED_STATUSES):
    """Process one micro-batch of changes: set late rows apart, fold the others, and close the periods that have ended."""
    listed = list(listed)
    still_open, seen = out.open_periods(before=batch_id)
    scanned = running_max_before(batch, "change_id", "ts", "_seen", distinct=True)
    if seen is not None:
        scanned = scanned.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(seen).cast("timestamp_ntz")))
    lateness = F.make_dt_interval(mins=F.lit(int(lateness_minutes)))
    scanned = scanned.withColumn("watermark", F.col("_seen") - lateness).withColumn(
        "_late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)))
    # several outputs read the scanned batch; keep it instead of scanning the files again for each
    scanned = scanned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = scanned.filter(~F.col("_late"))
        latest = scanned.agg(F.max("ts")).first()[0]
        latest = max((t for t in (latest, seen) if t is not None), default=None)
        ended = F.coalesce(F.col("window_end") <= F.lit(latest).cast("timestamp_ntz") - lateness, F.lit(False))
        folded = cut_lineage(_folded(_periods(kept, listed).union(still_open)), out.spark)
        out.write("closed", folded.where(ended), batch_id)
        out.write("open", folded.where(~ended), batch_id)
        out.write("late", scanned.filter("_late").select("change_id", "co_idn", "pkt_code", "ts", "watermark"), batch_id)
        out.write("kept", kept.select("change_id"), batch_id)
        mark = out.spark.createDataFrame([(latest,)], MARK_SCHEMA)
        out.write("marks", mark, batch_id)  # last: a batch counts once it has a mark
    finally:
        scanned.unpersist()


def run(spark: SparkSession, changes_path: str, out_dir: str, lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
        max_files: int | None = None, listed=LISTED_STATUSES) -> Outputs:
    """Run the stream over everything present now, then stop; a later call resumes after it."""
    out = Outputs(spark, os.path.join(out_dir, "out"))
    query = (file_stream(spark, changes_path, max_files).writeStream
             .foreachBatch(lambda df, bid: route_batch(out, df, bid, lateness_minutes, listed))
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def routes(out: Outputs, listed=LISTED_STATUSES) -> DataFrame:
    """One routed row per stone and period: the closed periods, and the open ones as far as they are known."""
    status = F.col("latest.status")
    route = (F.when(status.isin(*listed), F.lit("upsert"))
             .when(F.col("left_listing"), F.lit("delete")).otherwise(F.lit("status")))
    periods = out.read("closed", PERIOD_SCHEMA).drop("_batch").union(out.open_periods()[0])
    return periods.select("pkt_code", "window_start", status.alias("status"), route.alias("route"))


def late_rows(out: Outputs) -> DataFrame:
    """Changes dropped as late, each change once.  A repeated delivery of a change that was kept is not late."""
    late = out.read("late", LATE_SCHEMA).drop("_batch").dropDuplicates(["change_id"])
    return late.join(out.read("kept", "change_id bigint"), "change_id", "left_anti").select(late.columns)
