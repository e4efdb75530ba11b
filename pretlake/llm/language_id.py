"""Tells the language of texts by prediction by partial matching.

For each language, a tree of byte contexts counts which byte follows the last
one, two or three. A byte that never followed the longest context escapes to the
next shorter one, whose probabilities are scaled up by what the bytes that did
follow would have taken, so that each context predicts all 256 bytes with total
probability one. A text belongs to the language that needs the fewest bits for
it. Statistics are frozen after learning: the bits of a byte depend only on the
three bytes before it, so those of all sequences seen in learning are tabulated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm import text_arrays as ta
from pretlake.llm.common import documents_of

#: Bytes of the longest context.
CONTEXT = 3
#: Documents of each language to learn from, on average.
EXAMPLES = 1_000
UNKNOWN = "und"
_GRAMS_AT_ONCE = 1 << 22


def _sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it as one number; spaces stand before a text."""
    found = data.astype(np.uint32)
    for back in range(1, CONTEXT + 1):
        before = np.full(len(data), 32, np.uint32)
        before[back:] = data[:-back]
        for place in range(back):
            at = offsets[:-1] + place
            before[at[at < offsets[1:]]] = 32
        found |= before << np.uint32(8 * back)
    return found


class _Context:
    """What follows the contexts of one length, and the next shorter contexts."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, length: int):
        self.mask = np.uint32((1 << 8 * (length + 1)) - 1)
        self.sequences, group = np.unique(sequences & self.mask, return_inverse=True)
        seen = np.bincount(group, counts)
        self.shorter = _Context(sequences, counts, length - 1) if length else None
        self.contexts, first, size = np.unique(self.sequences >> np.uint32(8), return_index=True, return_counts=True)
        total = np.add.reduceat(seen, first)
        self.likely = seen / np.repeat(total + size, size)
        ruled_out = np.add.reduceat(self._below(self.sequences), first)
        # Once all bytes have followed a context, nothing escapes from it.
        self.escape = size / (total + size) / np.maximum(1 - ruled_out, 1e-9)

    def _below(self, sequences: np.ndarray) -> np.ndarray:
        return self.shorter.probability(sequences) if self.shorter else np.full(len(sequences), 1 / 256)

    def probability(self, sequences: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each sequence after the bytes before it."""
        at, known = _found(self.sequences, sequences & self.mask)
        result = np.where(known, self.likely[at], 0.0)
        new = sequences[~known]
        at, known_context = _found(self.contexts, (new & self.mask) >> np.uint32(8))
        result[~known] = np.where(known_context, self.escape[at], 1.0) * self._below(new)
        return result


def _found(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value among ordered ones, and whether it is there."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


class Languages:
    """Context trees of several languages, and the bits that each needs for every sequence seen in learning."""

    def __init__(self, counted: pa.Table):
        names, group = np.unique(counted["lang"].to_numpy().astype(str), return_inverse=True)
        self.names = names.tolist()
        sequences, counts = counted["sequence"].to_numpy().astype(np.uint32), counted["n"].to_numpy()
        self.trees = [_Context(sequences[group == k], counts[group == k], CONTEXT) for k in range(len(names))]
        self.sequences = np.unique(sequences)
        self.bits = self._bits(self.sequences)

    def _bits(self, sequences: np.ndarray) -> np.ndarray:
        return -np.log2(np.array([tree.probability(sequences) for tree in self.trees]).reshape(len(self.trees), len(sequences)).T)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that every language needs for each text, of texts that lie one after the other in ``data``."""
        sums = np.zeros((len(offsets) - 1, len(self.names)))
        sequences = _sequences(data, offsets)
        filled = np.flatnonzero(np.diff(offsets))
        for a in range(0, len(sequences), _GRAMS_AT_ONCE):
            own = sequences[a : a + _GRAMS_AT_ONCE]
            at, known = _found(self.sequences, own)
            bits = self.bits[at]
            bits[~known] = self._bits(own[~known])
            texts = filled[(offsets[filled] < a + len(own)) & (offsets[filled + 1] > a)]
            sums[texts] += np.add.reduceat(bits, np.maximum(offsets[texts] - a, 0))
        return sums

    def told(self, text: Column) -> Column:
        """``lang`` and ``score`` of a text column: the language that needs the fewest bits, and its
        probability if all are equally likely beforehand. Texts without a letter have no language."""

        @F.arrow_udf("lang string, score double")
        def tell(texts: pa.Array) -> pa.Array:
            data, offsets = ta.text_buffer(texts)
            bits = np.concatenate([np.empty((0, len(self.names)))] + [self.code_lengths(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in ta.slices(offsets)])
            least = bits.argmin(axis=1)
            score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            return pa.StructArray.from_arrays([pa.array(np.array(self.names, object)[least], pa.string()), pa.array(score)], ["lang", "score"])

        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not self.names:
            return unknown
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), tell(text)).otherwise(unknown)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_buffer(batch["text"])
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for i, j in ta.slices(offsets):
            sequences = _sequences(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            of = np.repeat(langs[i:j], np.diff(offsets[i : j + 1]))
            for lang in set(langs[i:j]):
                found, n = np.unique(sequences[of == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["lang", "sequence", "n"])


def learn_languages(documents: DataFrame, examples: int = EXAMPLES) -> Languages:
    """Learns from the ``text`` and ``lang`` of about ``examples`` documents of each language.

    Documents are chosen by a hash of their text, so reruns and repeated rows
    choose alike; rows without a text or language are ignored. The trees hold
    only byte sequences of these examples, which bounds what every task receives.
    """
    usable = documents.where("lang is not null and text != ''").select("lang", "text")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Languages(pa.table({"lang": pa.array([], pa.string()), "sequence": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}))
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, examples / n)))[F.col("lang")]
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = chosen.mapInArrow(_counted, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    return Languages(counted.toArrow())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the others are ``held_out``."""
    documents = documents_of(spark, folder).withColumn("held_out", F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0)
    languages = learn_languages(documents.where("not held_out"))
    told = documents.select("doc_id", "held_out", languages.told(F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")
