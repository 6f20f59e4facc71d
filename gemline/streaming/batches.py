"""Outputs of ``foreachBatch``: one partition per micro-batch.

A batch that Spark repeats after a failure writes the same partition again and so
replaces what it left behind.  Nothing shows twice, and readers need no bookkeeping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.runtime import exists

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows at ``path`` with the column ``_batch``; none if nothing was written yet."""
    schema = f"{schema}, {BATCH} long"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
