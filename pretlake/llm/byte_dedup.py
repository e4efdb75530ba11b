"""Removes passages that earlier documents already hold, byte for byte.

Documents are cut into phrases where the smallest rolling hash among neighbouring
bytes changes, so repeated text is cut alike wherever it stands. Phrases are
compared by hashes of their content first; only those that share a cutting point
but differ are compared string by string. See :mod:`pretlake.llm.repeats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of
from pretlake.llm.repeats import Windows, without_repeats


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Removes each byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Matches never cross documents. See :func:`without_repeats` for the columns
    and for null, empty and repeated rows.
    """
    return without_repeats(documents, Windows(size=length, trigger=max(1, length // 2 - 1), of_words=False, within_documents=False))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier documents, in how many runs, and the digest of the rest."""
    found = remove_repeated_passages(documents_of(spark, folder))
    return found.select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        (F.col("size") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
