"""File-stream sources over the table layout.

A table is either one Parquet file or a folder of Parquet files that new
files land in, on any file system that Spark reads.  Spark's file source
needs a folder, so a single file is read through its folder with a
file-name filter.  A micro-batch takes everything that has landed since the
last one, unless ``max_files`` bounds it.  With a bound, batches follow the
order in which files arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet rows of ``path`` (a file or a folder), schema taken from the data."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
