"""Prepares a training corpus: quality rules, repeated lines, near duplicates, benchmark leaks, source mix.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pretlake.llm import decontamination, line_dedup, mixing, quality_rules, simhash


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.good_documents(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.with_length(line_dedup.remove_repeated_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.one_of_each(docs, shingle=4, distance=4)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents in ``folder`` that pass every stage.

    Each stage is written to a new folder in the session's checkpoint directory
    and read from there, so a lost executor costs at most one stage.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    work = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
