"""The quote guard over the quote table read as a stream.

Quotes are judged in ``poll_id`` order within their tenant and currency, starting from the
last rate accepted in earlier batches.  A quote older than the group's last accepted quote is
``late`` and changes nothing; every other quote follows the batch guard's rules.

A micro-batch is judged in slices, side by side, so one currency spreads over many tasks.  Each slice needs to know
the quote that was accepted last before it.  At first that is taken to be the one from earlier batches.  Once all
slices are judged, each is told where the slices before it really ended, and judging is repeated until no start
changes.  A slice forgets its start at the first quote it accepts, so two or three passes are enough as a rule; the
first slice is right from the beginning and each pass settles one more at least.

Accepted rows are the rate history's appends, one set per batch; ``rate_versions`` turns them into versions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemline.operators.common import time_slices
from gemline.operators.currency import RATE, RATE_UNITS, accepts
from gemline.runtime import cut_lineage
from gemline.streaming.batches import read_batches, write_batch
from gemline.streaming.sources import file_stream

_SLICE = ["_part", "co_idn", "currency"]
_COLUMNS = ["_part", "poll_id", "co_idn", "currency", "ts", "rate_u", "outcome", "prev_accepted"]
JUDGED_SCHEMA = ("_part int, poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate_u bigint, outcome string, "
                 "prev_accepted bigint")
OUTCOME_SCHEMA = ("poll_id bigint, co_idn int, currency string, ts timestamp_ntz, rate decimal(10,4), outcome string, "
                  "prev_accepted bigint")
LAST_SCHEMA = "co_idn int, currency string, last struct<rate_u:bigint,ts:timestamp_ntz,poll_id:bigint>"


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Outcomes of rows sorted by slice, tenant, currency and ``poll_id``; the state is one accepted quote."""
    group, last_u, last_ts, last_poll = None, None, None, None
    for pdf in batches:
        rows = []
        for part, co, cur, poll_id, ts, rate_u, seed_u, seed_ts, seed_poll in zip(*[pdf[c] for c in pdf.columns]):
            if (part, co, cur) != group:
                group = (part, co, cur)
                last_u, last_ts, last_poll = (None, None, None) if pd.isna(seed_u) else (int(seed_u), seed_ts, int(seed_poll))
            r, closes = None if pd.isna(rate_u) else int(rate_u), None
            if last_u is not None and ts < last_ts:
                outcome = "late"
            elif last_u is None:
                outcome = "accepted" if r is not None and r > 0 else "no_current"
            elif r is None or r == 0:
                outcome = "missing"
            else:
                outcome = "accepted" if accepts(r, last_u) else "rejected"
            if outcome == "accepted":
                closes, last_u, last_ts, last_poll = last_poll, r, ts, int(poll_id)
            rows.append((part, poll_id, co, cur, ts, r, outcome, closes))
        out = pd.DataFrame(rows, columns=_COLUMNS)
        yield out.astype({"rate_u": "Int64", "prev_accepted": "Int64"})


def judge_slices(quotes: DataFrame, last: DataFrame) -> DataFrame:
    """Outcomes of ``quotes`` (``poll_id, co_idn, currency, ts, rate_u``); ``last`` has the quote each group accepted
    before them.
    """
    slices = time_slices(quotes, ["co_idn", "currency", "poll_id"])
    starts = (slices.select(*_SLICE).distinct().join(last.withColumnRenamed("last", "seed"), ["co_idn", "currency"], "left")
              .select(*_SLICE, "seed", F.col("seed").alias("start")))
    starts = cut_lineage(starts, quotes.sparkSession)  # one row per slice and group
    before = Window.partitionBy("co_idn", "currency").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        rows = slices.join(starts, _SLICE).select(*_SLICE, "poll_id", "ts", "rate_u", "start.rate_u", "start.ts", "start.poll_id").toDF(
            *_SLICE, "poll_id", "ts", "rate_u", "seed_u", "seed_ts", "seed_poll")
        judged = cut_lineage(rows.repartition(*_SLICE).sortWithinPartitions(*_SLICE, "poll_id").mapInPandas(_judge, JUDGED_SCHEMA),
                             quotes.sparkSession)
        ends = judged.filter("outcome = 'accepted'").groupBy(*_SLICE).agg(
            F.max_by(F.struct("rate_u", "ts", "poll_id"), "poll_id").alias("end"))
        found = starts.join(ends, _SLICE, "left").withColumn(
            "found", F.coalesce(F.last("end", ignorenulls=True).over(before), F.col("seed")))
        found = cut_lineage(found, quotes.sparkSession)
        if found.where(~F.col("found").eqNullSafe(F.col("start"))).isEmpty():
            return judged.drop("_part")
        starts = found.select(*_SLICE, "seed", F.col("found").alias("start"))


def judge_batch(out_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Judge one micro-batch of quotes; write its outcomes and the rates accepted last."""
    spark, ends = batch.sparkSession, os.path.join(out_dir, "last")
    last = (read_batches(spark, ends, LAST_SCHEMA).where(F.col("_batch") < batch_id).groupBy("co_idn", "currency")
            .agg(F.max_by("last", "_batch").alias("last")))
    judged = judge_slices(batch.select("poll_id", "co_idn", "currency", "ts",
                                       (F.col("rate") * F.lit(RATE_UNITS)).cast("bigint").alias("rate_u")), last)
    accepted = judged.filter("outcome = 'accepted'").groupBy("co_idn", "currency").agg(
        F.max_by(F.struct("rate_u", "ts", "poll_id"), "poll_id").alias("last"))
    outcomes = judged.select("poll_id", "co_idn", "currency", "ts",
                             (F.col("rate_u").cast("decimal(20,0)") / F.lit(RATE_UNITS)).cast(RATE).alias("rate"),
                             "outcome", "prev_accepted")
    write_batch(outcomes, os.path.join(out_dir, "outcomes"), batch_id)
    write_batch(accepted, ends, batch_id)


def run(spark: SparkSession, quotes_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the guard over every quote present now, then stop; a later call resumes after it.

    Returns the outcomes of all batches so far.
    """
    out = os.path.join(out_dir, "out")
    query = (file_stream(spark, quotes_path, max_files).writeStream
             .foreachBatch(lambda df, bid: judge_batch(out, df, bid))
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, os.path.join(out, "outcomes"), OUTCOME_SCHEMA).drop("_batch")
