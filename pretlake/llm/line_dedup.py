"""Removes lines that repeat, together with their neighbours, what stands earlier in the corpus.

One repeated line is often legitimate; three in a row are copied text. Every
window of three consecutive lines is hashed. Windows found more than once keep
their first occurrence; in all others the covered lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of, stored


def _windows(documents: DataFrame, lines: int) -> DataFrame:
    """One row per window: document key, the positions of its lines, and two hashes of their texts."""
    split = F.transform(F.split("text", "\n"), lambda text, at: F.struct(at.alias("at"), text.alias("text")))
    with_words = F.filter(split, lambda line: line["text"].rlike(r"[^\x20\x09-\x0D]"))

    def window(own: Column) -> Column:
        texts = F.transform(own, lambda line: line["text"])
        return F.struct(
            F.transform(own, lambda line: line["at"]).alias("covered"), F.xxhash64(texts).alias("key"), F.xxhash64(F.lit("second"), texts).alias("check")
        )

    # The array of one element gives the lines a name, so that they are split once and not once for each window.
    listed = F.transform(
        F.array(with_words),
        lambda own: F.when(
            F.size(own) >= lines, F.transform(F.sequence(F.lit(1), F.size(own) - (lines - 1)), lambda first: window(F.slice(own, first, lines)))
        ),
    )[0]
    found = documents.select("doc_id", F.xxhash64("text").alias("content"), F.explode(listed).alias("window"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content", F.col("window.covered")[0].alias("first"))
    return found.select(place.alias("place"), "window.*")


def remove_repeated_lines(documents: DataFrame, lines: int = 3) -> DataFrame:
    """Removes every line covered by a window of ``lines`` lines that already occurred.

    Earlier means in a document with a smaller id, or higher up in the same
    one; rows without an id come last. Lines without a word are not part of
    windows and stay. All columns are returned, with ``text`` shortened; null
    texts stay null, and repeated rows all get the same result.
    """
    windows = _windows(documents, lines)
    first = stored(
        windows.groupBy("key", "check").agg(F.min("place").alias("origin"), F.count("*").alias("times")).where("times > 1").drop("times")
    )
    later = windows.join(first, ["key", "check"]).where(F.col("place") > F.col("origin"))
    # Adjacent windows overlap: a line is listed once for each that covers it.
    gone = stored(later.groupBy("place.doc_id", "place.content").agg(F.array_distinct(F.flatten(F.collect_list("covered"))).alias("gone")))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    same = rows["doc_id"].eqNullSafe(gone["doc_id"]) & (rows["content"] == gone["content"])
    joined = rows.join(gone, same, "left").select("row", "gone")
    split = F.split("row.text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("gone"))
    short = F.transform(F.array(split), lambda all_lines: F.array_join(F.transform(rest, lambda at: F.get(all_lines, at)), "\n"))[0]
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(short)
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def with_length(documents: DataFrame) -> DataFrame:
    """The same documents with ``n_chars`` set to the length of their text."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones."""
    return with_length(remove_repeated_lines(documents_of(spark, folder)))
