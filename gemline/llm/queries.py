"""Jobs over a folder of Parquet tables, one for each operator: ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemline.llm import (decontamination, exact_dedup, licenses, mixing, pii, quality_model, repetition, simhash,
                         token_shards, toxicity, whitening)
from gemline.sources.tables import read_table


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.find_licences(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that a document holds."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token shards in training order; returns where each sequence lies."""
    return token_shards.shard_documents(spark, read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from heuristic labellers."""
    return quality_model.score_quality(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mixing.mix(read_table(spark, root, "documents"))
    return mixed.selectExpr("doc_id", "size", "source_size", "target", "size * times AS taken", "source")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_table(spark, root, "documents"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and whether it passes the rules."""
    return repetition.check_repetition(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading components of every embedding, with variance one."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    return exact_dedup.find_copies(read_table(spark, root, "documents"))
