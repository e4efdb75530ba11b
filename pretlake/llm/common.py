"""Helpers shared by the corpus operators: shuffle parts, recoverable intermediate results, document keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents without an id come after all others.
NO_ID = (1 << 63) - 1


def parts(spark: SparkSession) -> int:
    """How many groups packed rows are dealt into: follows the session's shuffle
    partitions, which are set to the size of the data. Each group may send a
    packed row to every other, so there are no more groups than that."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the session's checkpoint folder and read from there.

    A lost executor then costs no recomputation of what led to them, and plans
    built on the result start from it.
    """
    _shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, but as Parquet: for wide rows that are read again a few columns at a time."""
    path = f"{_shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; set here only where the session has none."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(f"{root.rstrip('/')}/checkpoints-{uuid.uuid4().hex}")
    return context.getCheckpointDir()


def document_order(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
