"""Web requests as a stream: each request emitted once when its response did not come in time.

A request's row carries its own ``response_ts`` (null while unanswered), so
the rule needs no state: it is judged by the row's own times, late rows
included.  Spark's Parquet file sink and the checkpoint make every id
appear once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.streaming.sources import file_stream

DEFAULT_TIMEOUT_MINUTES = 15
#: Requests reach the log up to two hours late.
DEFAULT_LATENESS_MINUTES = 150


def overdue(requests: DataFrame, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Requests without a response by ``request_ts + timeout``, with that due time."""
    due = F.col("request_ts") + F.make_dt_interval(mins=F.lit(int(timeout_minutes)))
    return (requests.withColumn("due", due)
            .filter(F.col("response_ts").isNull() | (F.col("response_ts") > F.col("due")))
            .select("access_log_idn", "form_nme", "request_method", "request_ts", "due"))


def run(spark: SparkSession, requests_path: str, out_dir: str, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
        max_files: int | None = None) -> str:
    """Run over every request present now, then stop; a later call resumes after it."""
    sink = os.path.join(out_dir, "overdue")
    query = (overdue(file_stream(spark, requests_path, max_files), timeout_minutes).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return sink


def without_response(requests: DataFrame, responses: DataFrame, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                     lateness_minutes: int = DEFAULT_LATENESS_MINUTES) -> DataFrame:
    """Requests of one stream that no response of another answers in time, each once, with the due time.

    Both streams have ``access_log_idn``; requests have ``request_ts`` and responses ``response_ts``.  Rows may arrive
    up to ``lateness_minutes`` after newer ones.  A request comes out once both streams have passed its due time by
    that much, and its state is dropped then.
    """
    wait = f"INTERVAL {int(timeout_minutes)} MINUTES"
    late = f"{int(lateness_minutes)} minutes"
    asked = requests.withColumn("asked", F.col("request_ts").cast("timestamp")).withWatermark("asked", late)
    answers = responses.select(F.col("access_log_idn").alias("answers"), F.col("response_ts").cast("timestamp").alias("answered"))
    both = asked.join(answers.withWatermark("answered", late), F.expr(
        f"access_log_idn = answers AND answered >= asked AND answered <= asked + {wait}"), "left_outer")
    return both.where("answers IS NULL").select(*requests.columns, (F.col("request_ts") + F.expr(wait)).alias("due"))


def match(spark: SparkSession, requests_path: str, responses_path: str, out_dir: str, timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
          lateness_minutes: int = DEFAULT_LATENESS_MINUTES, max_files: int | None = None) -> str:
    """Match the requests and responses present now, then stop; a later call resumes after them."""
    requests = file_stream(spark, requests_path, max_files).select("access_log_idn", "form_nme", "request_method", "request_ts")
    responses = file_stream(spark, responses_path, max_files).where("response_ts IS NOT NULL")
    sink = os.path.join(out_dir, "unanswered")
    query = (without_response(requests, responses, timeout_minutes, lateness_minutes).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return sink
