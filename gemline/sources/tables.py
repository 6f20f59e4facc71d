"""Reading the back-office tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a root
folder.  Readers are lazy; Catalyst prunes columns and pushes filters into the
scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "stock_process",
    "stock_m",
    "buyer_terms",
    "transaction_sales",
    "transaction_d_sales",
    "stock_changes",
    "fx_quotes",
    "appl_access_log",
    "lab_responses",
    "pkt_fnlpln_t",
    "bid_alloc",
    "bid_alloc_d",
    "mail_format",
    "employee",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).stock_m`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
