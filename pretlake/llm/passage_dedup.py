"""Removes word passages that already occurred earlier in the corpus.

Windows of consecutive words that share their smallest word hash travel as one
phrase. Phrases are compared by hashes of their content first; only those that
share this word run but differ are read back from the documents and compared
window by window. See :mod:`pretlake.llm.repeats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of
from pretlake.llm.repeats import Windows, without_repeats


def remove_repeated_word_passages(documents: DataFrame, words: int = 20) -> DataFrame:
    """Removes each word covered by a window of ``words`` words that also starts earlier:
    in a document with a smaller id, or before it in the same document.

    See :func:`without_repeats` for the columns and for null, empty and repeated rows.
    """
    return without_repeats(documents, Windows(size=words, trigger=max(1, words * 2 // 5), of_words=True, within_documents=True))


def repeated_word_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and the digest of the rest."""
    found = remove_repeated_word_passages(documents_of(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", F.col("size").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
